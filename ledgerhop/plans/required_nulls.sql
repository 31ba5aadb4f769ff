-- NULL counts in the columns the MySQL catalogue declares NOT NULL; columns without NULLs give no row.
SELECT * FROM (
SELECT 'llx_c_country' AS table_name, 'rowid' AS column_name, count(*) FILTER (WHERE rowid IS NULL) AS n_nulls FROM llx_c_country
UNION ALL
SELECT 'llx_c_country' AS table_name, 'code' AS column_name, count(*) FILTER (WHERE code IS NULL) AS n_nulls FROM llx_c_country
UNION ALL
SELECT 'llx_c_country' AS table_name, 'active' AS column_name, count(*) FILTER (WHERE active IS NULL) AS n_nulls FROM llx_c_country
UNION ALL
SELECT 'llx_facture' AS table_name, 'rowid' AS column_name, count(*) FILTER (WHERE rowid IS NULL) AS n_nulls FROM llx_facture
UNION ALL
SELECT 'llx_facture' AS table_name, 'ref' AS column_name, count(*) FILTER (WHERE ref IS NULL) AS n_nulls FROM llx_facture
UNION ALL
SELECT 'llx_facture' AS table_name, 'entity' AS column_name, count(*) FILTER (WHERE entity IS NULL) AS n_nulls FROM llx_facture
UNION ALL
SELECT 'llx_facture' AS table_name, 'fk_soc' AS column_name, count(*) FILTER (WHERE fk_soc IS NULL) AS n_nulls FROM llx_facture
UNION ALL
SELECT 'llx_facture' AS table_name, 'paye' AS column_name, count(*) FILTER (WHERE paye IS NULL) AS n_nulls FROM llx_facture
UNION ALL
SELECT 'llx_facture' AS table_name, 'fk_statut' AS column_name, count(*) FILTER (WHERE fk_statut IS NULL) AS n_nulls FROM llx_facture
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, 'rowid' AS column_name, count(*) FILTER (WHERE rowid IS NULL) AS n_nulls FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, 'ref' AS column_name, count(*) FILTER (WHERE ref IS NULL) AS n_nulls FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, 'entity' AS column_name, count(*) FILTER (WHERE entity IS NULL) AS n_nulls FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, 'fk_soc' AS column_name, count(*) FILTER (WHERE fk_soc IS NULL) AS n_nulls FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, 'paye' AS column_name, count(*) FILTER (WHERE paye IS NULL) AS n_nulls FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, 'fk_statut' AS column_name, count(*) FILTER (WHERE fk_statut IS NULL) AS n_nulls FROM llx_facture_fourn
UNION ALL
SELECT 'llx_facture_fourn_det' AS table_name, 'rowid' AS column_name, count(*) FILTER (WHERE rowid IS NULL) AS n_nulls FROM llx_facture_fourn_det
UNION ALL
SELECT 'llx_facture_fourn_det' AS table_name, 'fk_facture_fourn' AS column_name, count(*) FILTER (WHERE fk_facture_fourn IS NULL) AS n_nulls FROM llx_facture_fourn_det
UNION ALL
SELECT 'llx_facturedet' AS table_name, 'rowid' AS column_name, count(*) FILTER (WHERE rowid IS NULL) AS n_nulls FROM llx_facturedet
UNION ALL
SELECT 'llx_facturedet' AS table_name, 'fk_facture' AS column_name, count(*) FILTER (WHERE fk_facture IS NULL) AS n_nulls FROM llx_facturedet
UNION ALL
SELECT 'llx_product' AS table_name, 'rowid' AS column_name, count(*) FILTER (WHERE rowid IS NULL) AS n_nulls FROM llx_product
UNION ALL
SELECT 'llx_product' AS table_name, 'ref' AS column_name, count(*) FILTER (WHERE ref IS NULL) AS n_nulls FROM llx_product
UNION ALL
SELECT 'llx_product' AS table_name, 'entity' AS column_name, count(*) FILTER (WHERE entity IS NULL) AS n_nulls FROM llx_product
UNION ALL
SELECT 'llx_product' AS table_name, 'label' AS column_name, count(*) FILTER (WHERE label IS NULL) AS n_nulls FROM llx_product
UNION ALL
SELECT 'llx_product' AS table_name, 'pmp' AS column_name, count(*) FILTER (WHERE pmp IS NULL) AS n_nulls FROM llx_product
UNION ALL
SELECT 'llx_product_stock' AS table_name, 'rowid' AS column_name, count(*) FILTER (WHERE rowid IS NULL) AS n_nulls FROM llx_product_stock
UNION ALL
SELECT 'llx_product_stock' AS table_name, 'fk_product' AS column_name, count(*) FILTER (WHERE fk_product IS NULL) AS n_nulls FROM llx_product_stock
UNION ALL
SELECT 'llx_product_stock' AS table_name, 'fk_entrepot' AS column_name, count(*) FILTER (WHERE fk_entrepot IS NULL) AS n_nulls FROM llx_product_stock
UNION ALL
SELECT 'llx_propal' AS table_name, 'rowid' AS column_name, count(*) FILTER (WHERE rowid IS NULL) AS n_nulls FROM llx_propal
UNION ALL
SELECT 'llx_propal' AS table_name, 'ref' AS column_name, count(*) FILTER (WHERE ref IS NULL) AS n_nulls FROM llx_propal
UNION ALL
SELECT 'llx_propal' AS table_name, 'entity' AS column_name, count(*) FILTER (WHERE entity IS NULL) AS n_nulls FROM llx_propal
UNION ALL
SELECT 'llx_propal' AS table_name, 'fk_statut' AS column_name, count(*) FILTER (WHERE fk_statut IS NULL) AS n_nulls FROM llx_propal
UNION ALL
SELECT 'llx_societe' AS table_name, 'rowid' AS column_name, count(*) FILTER (WHERE rowid IS NULL) AS n_nulls FROM llx_societe
UNION ALL
SELECT 'llx_societe' AS table_name, 'entity' AS column_name, count(*) FILTER (WHERE entity IS NULL) AS n_nulls FROM llx_societe
UNION ALL
SELECT 'llx_ticket' AS table_name, 'rowid' AS column_name, count(*) FILTER (WHERE rowid IS NULL) AS n_nulls FROM llx_ticket
UNION ALL
SELECT 'llx_ticket' AS table_name, 'ref' AS column_name, count(*) FILTER (WHERE ref IS NULL) AS n_nulls FROM llx_ticket
UNION ALL
SELECT 'llx_ticket' AS table_name, 'track_id' AS column_name, count(*) FILTER (WHERE track_id IS NULL) AS n_nulls FROM llx_ticket
UNION ALL
SELECT 'llx_user' AS table_name, 'rowid' AS column_name, count(*) FILTER (WHERE rowid IS NULL) AS n_nulls FROM llx_user
UNION ALL
SELECT 'llx_user' AS table_name, 'entity' AS column_name, count(*) FILTER (WHERE entity IS NULL) AS n_nulls FROM llx_user
UNION ALL
SELECT 'llx_user' AS table_name, 'login' AS column_name, count(*) FILTER (WHERE login IS NULL) AS n_nulls FROM llx_user
) n WHERE n_nulls > 0
