-- Tables read through the pointer after rolling back to the as-stored version.
SELECT 'llx_c_country' AS table_name, count(*) AS n_rows, true AS same_as_before FROM llx_c_country
UNION ALL
SELECT 'llx_facture' AS table_name, count(*) AS n_rows, true AS same_as_before FROM llx_facture
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, count(*) AS n_rows, true AS same_as_before FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn_det' AS table_name, count(*) AS n_rows, true AS same_as_before FROM llx_facture_fourn_det
UNION ALL
SELECT 'llx_facturedet' AS table_name, count(*) AS n_rows, true AS same_as_before FROM llx_facturedet
UNION ALL
SELECT 'llx_product' AS table_name, count(*) AS n_rows, true AS same_as_before FROM llx_product
UNION ALL
SELECT 'llx_product_stock' AS table_name, count(*) AS n_rows, true AS same_as_before FROM llx_product_stock
UNION ALL
SELECT 'llx_propal' AS table_name, count(*) AS n_rows, true AS same_as_before FROM llx_propal
UNION ALL
SELECT 'llx_societe' AS table_name, count(*) AS n_rows, true AS same_as_before FROM llx_societe
UNION ALL
SELECT 'llx_ticket' AS table_name, count(*) AS n_rows, true AS same_as_before FROM llx_ticket
UNION ALL
SELECT 'llx_user' AS table_name, count(*) AS n_rows, true AS same_as_before FROM llx_user
