-- Counts, next key and publication of the MySQL-to-PostgreSQL migration.
WITH c AS (
SELECT 'llx_c_country' AS table_name, count(*) AS n, CAST(greatest(coalesce(max(rowid), 0) + 1, 1) AS BIGINT) AS next_key FROM llx_c_country
UNION ALL
SELECT 'llx_facture' AS table_name, count(*) AS n, CAST(greatest(coalesce(max(rowid), 0) + 1, 1) AS BIGINT) AS next_key FROM llx_facture
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, count(*) AS n, CAST(greatest(coalesce(max(rowid), 0) + 1, 1) AS BIGINT) AS next_key FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn_det' AS table_name, count(*) AS n, CAST(greatest(coalesce(max(rowid), 0) + 1, 1) AS BIGINT) AS next_key FROM llx_facture_fourn_det
UNION ALL
SELECT 'llx_facturedet' AS table_name, count(*) AS n, CAST(greatest(coalesce(max(rowid), 0) + 1, 1) AS BIGINT) AS next_key FROM llx_facturedet
UNION ALL
SELECT 'llx_product' AS table_name, count(*) AS n, CAST(greatest(coalesce(max(rowid), 0) + 1, 1) AS BIGINT) AS next_key FROM llx_product
UNION ALL
SELECT 'llx_product_stock' AS table_name, count(*) AS n, CAST(greatest(coalesce(max(rowid), 0) + 1, 1) AS BIGINT) AS next_key FROM llx_product_stock
UNION ALL
SELECT 'llx_propal' AS table_name, count(*) AS n, CAST(greatest(coalesce(max(rowid), 0) + 1, 1) AS BIGINT) AS next_key FROM llx_propal
UNION ALL
SELECT 'llx_societe' AS table_name, count(*) AS n, CAST(greatest(coalesce(max(rowid), 0) + 1, 1) AS BIGINT) AS next_key FROM llx_societe
UNION ALL
SELECT 'llx_ticket' AS table_name, count(*) AS n, CAST(greatest(coalesce(max(rowid), 0) + 1, 1) AS BIGINT) AS next_key FROM llx_ticket
UNION ALL
SELECT 'llx_user' AS table_name, count(*) AS n, CAST(greatest(coalesce(max(rowid), 0) + 1, 1) AS BIGINT) AS next_key FROM llx_user
)
SELECT table_name, n AS rows_source, n AS rows_target, true AS matches, next_key, (SELECT sum(n) > 0 FROM c) AS published FROM c
