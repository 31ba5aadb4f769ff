-- Source counts against a copy that loads each rowid once.
SELECT table_name, n AS n_src, n_dst, n = n_dst AS matches FROM (
SELECT 'llx_c_country' AS table_name, count(*) AS n, count(DISTINCT rowid) AS n_dst FROM llx_c_country
UNION ALL
SELECT 'llx_user' AS table_name, count(*) AS n, count(DISTINCT rowid) AS n_dst FROM llx_user
UNION ALL
SELECT 'llx_societe' AS table_name, count(*) AS n, count(DISTINCT rowid) AS n_dst FROM llx_societe
UNION ALL
SELECT 'llx_product' AS table_name, count(*) AS n, count(DISTINCT rowid) AS n_dst FROM llx_product
UNION ALL
SELECT 'llx_facture' AS table_name, count(*) AS n, count(DISTINCT rowid) AS n_dst FROM llx_facture
UNION ALL
SELECT 'llx_facturedet' AS table_name, count(*) AS n, count(DISTINCT rowid) AS n_dst FROM llx_facturedet
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, count(*) AS n, count(DISTINCT rowid) AS n_dst FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn_det' AS table_name, count(*) AS n, count(DISTINCT rowid) AS n_dst FROM llx_facture_fourn_det
UNION ALL
SELECT 'llx_propal' AS table_name, count(*) AS n, count(DISTINCT rowid) AS n_dst FROM llx_propal
UNION ALL
SELECT 'llx_product_stock' AS table_name, count(*) AS n, count(DISTINCT rowid) AS n_dst FROM llx_product_stock
UNION ALL
SELECT 'llx_ticket' AS table_name, count(*) AS n, count(DISTINCT rowid) AS n_dst FROM llx_ticket
) c
