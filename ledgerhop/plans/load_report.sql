-- Rows written per table and in total.
WITH c AS (
SELECT 'llx_c_country' AS table_name, count(*) AS rows FROM llx_c_country
UNION ALL
SELECT 'llx_facture' AS table_name, count(*) AS rows FROM llx_facture
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, count(*) AS rows FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn_det' AS table_name, count(*) AS rows FROM llx_facture_fourn_det
UNION ALL
SELECT 'llx_facturedet' AS table_name, count(*) AS rows FROM llx_facturedet
UNION ALL
SELECT 'llx_product' AS table_name, count(*) AS rows FROM llx_product
UNION ALL
SELECT 'llx_product_stock' AS table_name, count(*) AS rows FROM llx_product_stock
UNION ALL
SELECT 'llx_propal' AS table_name, count(*) AS rows FROM llx_propal
UNION ALL
SELECT 'llx_societe' AS table_name, count(*) AS rows FROM llx_societe
UNION ALL
SELECT 'llx_ticket' AS table_name, count(*) AS rows FROM llx_ticket
UNION ALL
SELECT 'llx_user' AS table_name, count(*) AS rows FROM llx_user
)
SELECT table_name, rows, CASE WHEN rows > 0 THEN 'ok' ELSE 'empty' END AS status FROM c
UNION ALL
SELECT 'TOTAL', CAST(sum(rows) AS BIGINT), CASE WHEN sum(rows) > 0 THEN 'ok' ELSE 'failed' END FROM c
