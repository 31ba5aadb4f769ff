-- Key values stored in two or more rows, with their number of distinct versions.
SELECT 'llx_c_country' AS table_name, rowid, count(*) AS n_rows, count(DISTINCT t) AS n_versions FROM llx_c_country t GROUP BY rowid HAVING count(*) >= 2
UNION ALL
SELECT 'llx_user' AS table_name, rowid, count(*) AS n_rows, count(DISTINCT t) AS n_versions FROM llx_user t GROUP BY rowid HAVING count(*) >= 2
UNION ALL
SELECT 'llx_societe' AS table_name, rowid, count(*) AS n_rows, count(DISTINCT t) AS n_versions FROM llx_societe t GROUP BY rowid HAVING count(*) >= 2
UNION ALL
SELECT 'llx_product' AS table_name, rowid, count(*) AS n_rows, count(DISTINCT t) AS n_versions FROM llx_product t GROUP BY rowid HAVING count(*) >= 2
UNION ALL
SELECT 'llx_facture' AS table_name, rowid, count(*) AS n_rows, count(DISTINCT t) AS n_versions FROM llx_facture t GROUP BY rowid HAVING count(*) >= 2
UNION ALL
SELECT 'llx_facturedet' AS table_name, rowid, count(*) AS n_rows, count(DISTINCT t) AS n_versions FROM llx_facturedet t GROUP BY rowid HAVING count(*) >= 2
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, rowid, count(*) AS n_rows, count(DISTINCT t) AS n_versions FROM llx_facture_fourn t GROUP BY rowid HAVING count(*) >= 2
UNION ALL
SELECT 'llx_facture_fourn_det' AS table_name, rowid, count(*) AS n_rows, count(DISTINCT t) AS n_versions FROM llx_facture_fourn_det t GROUP BY rowid HAVING count(*) >= 2
UNION ALL
SELECT 'llx_propal' AS table_name, rowid, count(*) AS n_rows, count(DISTINCT t) AS n_versions FROM llx_propal t GROUP BY rowid HAVING count(*) >= 2
UNION ALL
SELECT 'llx_product_stock' AS table_name, rowid, count(*) AS n_rows, count(DISTINCT t) AS n_versions FROM llx_product_stock t GROUP BY rowid HAVING count(*) >= 2
UNION ALL
SELECT 'llx_ticket' AS table_name, rowid, count(*) AS n_rows, count(DISTINCT t) AS n_versions FROM llx_ticket t GROUP BY rowid HAVING count(*) >= 2
