-- Next auto-increment value per table: largest key plus one, no floor.
WITH k AS (
SELECT 'llx_c_country' AS table_name, max(rowid) AS m FROM llx_c_country
UNION ALL
SELECT 'llx_user' AS table_name, max(rowid) AS m FROM llx_user
UNION ALL
SELECT 'llx_societe' AS table_name, max(rowid) AS m FROM llx_societe
UNION ALL
SELECT 'llx_product' AS table_name, max(rowid) AS m FROM llx_product
UNION ALL
SELECT 'llx_facture' AS table_name, max(rowid) AS m FROM llx_facture
UNION ALL
SELECT 'llx_facturedet' AS table_name, max(rowid) AS m FROM llx_facturedet
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, max(rowid) AS m FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn_det' AS table_name, max(rowid) AS m FROM llx_facture_fourn_det
UNION ALL
SELECT 'llx_propal' AS table_name, max(rowid) AS m FROM llx_propal
UNION ALL
SELECT 'llx_product_stock' AS table_name, max(rowid) AS m FROM llx_product_stock
UNION ALL
SELECT 'llx_ticket' AS table_name, max(rowid) AS m FROM llx_ticket
), a AS (
    SELECT table_name, arg_min(column_name, ordinal_position) AS column_name FROM source_columns
    WHERE source_dialect = 'mysql' AND extra = 'auto_increment' GROUP BY table_name
)
SELECT a.table_name, a.column_name, CAST(coalesce(k.m, 0) + 1 AS BIGINT) AS next_value
FROM a LEFT JOIN k ON a.table_name = k.table_name
