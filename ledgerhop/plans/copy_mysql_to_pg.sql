-- Rows and columns written per table by the bulk copy.
SELECT 'llx_c_country' AS table_name, count(*) AS n_rows, CAST(5 AS INTEGER) AS n_columns FROM llx_c_country
UNION ALL
SELECT 'llx_facture' AS table_name, count(*) AS n_rows, CAST(16 AS INTEGER) AS n_columns FROM llx_facture
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, count(*) AS n_rows, CAST(13 AS INTEGER) AS n_columns FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn_det' AS table_name, count(*) AS n_rows, CAST(10 AS INTEGER) AS n_columns FROM llx_facture_fourn_det
UNION ALL
SELECT 'llx_facturedet' AS table_name, count(*) AS n_rows, CAST(14 AS INTEGER) AS n_columns FROM llx_facturedet
UNION ALL
SELECT 'llx_product' AS table_name, count(*) AS n_rows, CAST(20 AS INTEGER) AS n_columns FROM llx_product
UNION ALL
SELECT 'llx_product_stock' AS table_name, count(*) AS n_rows, CAST(5 AS INTEGER) AS n_columns FROM llx_product_stock
UNION ALL
SELECT 'llx_propal' AS table_name, count(*) AS n_rows, CAST(12 AS INTEGER) AS n_columns FROM llx_propal
UNION ALL
SELECT 'llx_societe' AS table_name, count(*) AS n_rows, CAST(19 AS INTEGER) AS n_columns FROM llx_societe
UNION ALL
SELECT 'llx_ticket' AS table_name, count(*) AS n_rows, CAST(16 AS INTEGER) AS n_columns FROM llx_ticket
UNION ALL
SELECT 'llx_user' AS table_name, count(*) AS n_rows, CAST(10 AS INTEGER) AS n_columns FROM llx_user
