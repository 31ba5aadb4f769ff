-- Source rows not matched in a key-preserving copy, and copy rows not in the source.
SELECT table_name, rows_missing, rows_extra, rows_missing = 0 AND rows_extra = 0 AS identical FROM (
SELECT 'llx_c_country' AS table_name, (SELECT count(*) FROM (SELECT * FROM llx_c_country EXCEPT ALL (SELECT DISTINCT * FROM llx_c_country))) AS rows_missing, (SELECT count(*) FROM ((SELECT DISTINCT * FROM llx_c_country) EXCEPT ALL SELECT * FROM llx_c_country)) AS rows_extra
UNION ALL
SELECT 'llx_user' AS table_name, (SELECT count(*) FROM (SELECT * FROM llx_user EXCEPT ALL (SELECT DISTINCT * FROM llx_user))) AS rows_missing, (SELECT count(*) FROM ((SELECT DISTINCT * FROM llx_user) EXCEPT ALL SELECT * FROM llx_user)) AS rows_extra
UNION ALL
SELECT 'llx_societe' AS table_name, (SELECT count(*) FROM (SELECT * FROM llx_societe EXCEPT ALL (SELECT DISTINCT * FROM llx_societe))) AS rows_missing, (SELECT count(*) FROM ((SELECT DISTINCT * FROM llx_societe) EXCEPT ALL SELECT * FROM llx_societe)) AS rows_extra
UNION ALL
SELECT 'llx_product' AS table_name, (SELECT count(*) FROM (SELECT * FROM llx_product EXCEPT ALL (SELECT DISTINCT * FROM llx_product))) AS rows_missing, (SELECT count(*) FROM ((SELECT DISTINCT * FROM llx_product) EXCEPT ALL SELECT * FROM llx_product)) AS rows_extra
UNION ALL
SELECT 'llx_facture' AS table_name, (SELECT count(*) FROM (SELECT * FROM llx_facture EXCEPT ALL (SELECT * FROM llx_facture QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY tms) = 1))) AS rows_missing, (SELECT count(*) FROM ((SELECT * FROM llx_facture QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY tms) = 1) EXCEPT ALL SELECT * FROM llx_facture)) AS rows_extra
UNION ALL
SELECT 'llx_facturedet' AS table_name, (SELECT count(*) FROM (SELECT * FROM llx_facturedet EXCEPT ALL (SELECT DISTINCT * FROM llx_facturedet))) AS rows_missing, (SELECT count(*) FROM ((SELECT DISTINCT * FROM llx_facturedet) EXCEPT ALL SELECT * FROM llx_facturedet)) AS rows_extra
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, (SELECT count(*) FROM (SELECT * FROM llx_facture_fourn EXCEPT ALL (SELECT DISTINCT * FROM llx_facture_fourn))) AS rows_missing, (SELECT count(*) FROM ((SELECT DISTINCT * FROM llx_facture_fourn) EXCEPT ALL SELECT * FROM llx_facture_fourn)) AS rows_extra
UNION ALL
SELECT 'llx_facture_fourn_det' AS table_name, (SELECT count(*) FROM (SELECT * FROM llx_facture_fourn_det EXCEPT ALL (SELECT DISTINCT * FROM llx_facture_fourn_det))) AS rows_missing, (SELECT count(*) FROM ((SELECT DISTINCT * FROM llx_facture_fourn_det) EXCEPT ALL SELECT * FROM llx_facture_fourn_det)) AS rows_extra
UNION ALL
SELECT 'llx_propal' AS table_name, (SELECT count(*) FROM (SELECT * FROM llx_propal EXCEPT ALL (SELECT DISTINCT * FROM llx_propal))) AS rows_missing, (SELECT count(*) FROM ((SELECT DISTINCT * FROM llx_propal) EXCEPT ALL SELECT * FROM llx_propal)) AS rows_extra
UNION ALL
SELECT 'llx_product_stock' AS table_name, (SELECT count(*) FROM (SELECT * FROM llx_product_stock EXCEPT ALL (SELECT DISTINCT * FROM llx_product_stock))) AS rows_missing, (SELECT count(*) FROM ((SELECT DISTINCT * FROM llx_product_stock) EXCEPT ALL SELECT * FROM llx_product_stock)) AS rows_extra
UNION ALL
SELECT 'llx_ticket' AS table_name, (SELECT count(*) FROM (SELECT * FROM llx_ticket EXCEPT ALL (SELECT DISTINCT * FROM llx_ticket))) AS rows_missing, (SELECT count(*) FROM ((SELECT DISTINCT * FROM llx_ticket) EXCEPT ALL SELECT * FROM llx_ticket)) AS rows_extra
) d
