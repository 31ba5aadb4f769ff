-- Distinct child rows per declared foreign key whose non-NULL key has no parent. A constraint that names
-- no parent table declares no foreign key; one that names no parent column has no parent keys.
WITH fk AS (
    SELECT DISTINCT constraint_name, table_name, column_name, referenced_table_name, referenced_column_name
    FROM source_columns WHERE source_dialect = 'mysql' AND constraint_name IS NOT NULL AND referenced_table_name IS NOT NULL
), checks AS (
    SELECT 'llx_facture' AS t, 'fk_soc' AS c, 'llx_societe' AS p, 'rowid' AS pc,
           (SELECT count(DISTINCT x.rowid) FROM llx_facture x WHERE x.fk_soc IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM llx_societe y WHERE y.rowid = x.fk_soc)) AS n,
           (SELECT count(DISTINCT x.rowid) FROM llx_facture x WHERE x.fk_soc IS NOT NULL) AS n_all
    UNION ALL
    SELECT 'llx_facture' AS t, 'fk_user_author' AS c, 'llx_user' AS p, 'rowid' AS pc,
           (SELECT count(DISTINCT x.rowid) FROM llx_facture x WHERE x.fk_user_author IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM llx_user y WHERE y.rowid = x.fk_user_author)) AS n,
           (SELECT count(DISTINCT x.rowid) FROM llx_facture x WHERE x.fk_user_author IS NOT NULL) AS n_all
    UNION ALL
    SELECT 'llx_facture_fourn_det' AS t, 'fk_facture_fourn' AS c, 'llx_facture_fourn' AS p, 'rowid' AS pc,
           (SELECT count(DISTINCT x.rowid) FROM llx_facture_fourn_det x WHERE x.fk_facture_fourn IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM llx_facture_fourn y WHERE y.rowid = x.fk_facture_fourn)) AS n,
           (SELECT count(DISTINCT x.rowid) FROM llx_facture_fourn_det x WHERE x.fk_facture_fourn IS NOT NULL) AS n_all
    UNION ALL
    SELECT 'llx_facture_fourn' AS t, 'fk_soc' AS c, 'llx_societe' AS p, 'rowid' AS pc,
           (SELECT count(DISTINCT x.rowid) FROM llx_facture_fourn x WHERE x.fk_soc IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM llx_societe y WHERE y.rowid = x.fk_soc)) AS n,
           (SELECT count(DISTINCT x.rowid) FROM llx_facture_fourn x WHERE x.fk_soc IS NOT NULL) AS n_all
    UNION ALL
    SELECT 'llx_facturedet' AS t, 'fk_facture' AS c, 'llx_facture' AS p, 'rowid' AS pc,
           (SELECT count(DISTINCT x.rowid) FROM llx_facturedet x WHERE x.fk_facture IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM llx_facture y WHERE y.rowid = x.fk_facture)) AS n,
           (SELECT count(DISTINCT x.rowid) FROM llx_facturedet x WHERE x.fk_facture IS NOT NULL) AS n_all
    UNION ALL
    SELECT 'llx_product_stock' AS t, 'fk_product' AS c, 'llx_product' AS p, 'rowid' AS pc,
           (SELECT count(DISTINCT x.rowid) FROM llx_product_stock x WHERE x.fk_product IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM llx_product y WHERE y.rowid = x.fk_product)) AS n,
           (SELECT count(DISTINCT x.rowid) FROM llx_product_stock x WHERE x.fk_product IS NOT NULL) AS n_all
    UNION ALL
    SELECT 'llx_propal' AS t, 'fk_soc' AS c, 'llx_societe' AS p, 'rowid' AS pc,
           (SELECT count(DISTINCT x.rowid) FROM llx_propal x WHERE x.fk_soc IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM llx_societe y WHERE y.rowid = x.fk_soc)) AS n,
           (SELECT count(DISTINCT x.rowid) FROM llx_propal x WHERE x.fk_soc IS NOT NULL) AS n_all
    UNION ALL
    SELECT 'llx_propal' AS t, 'fk_user_author' AS c, 'llx_user' AS p, 'rowid' AS pc,
           (SELECT count(DISTINCT x.rowid) FROM llx_propal x WHERE x.fk_user_author IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM llx_user y WHERE y.rowid = x.fk_user_author)) AS n,
           (SELECT count(DISTINCT x.rowid) FROM llx_propal x WHERE x.fk_user_author IS NOT NULL) AS n_all
    UNION ALL
    SELECT 'llx_societe' AS t, 'fk_pays' AS c, 'llx_c_country' AS p, 'rowid' AS pc,
           (SELECT count(DISTINCT x.rowid) FROM llx_societe x WHERE x.fk_pays IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM llx_c_country y WHERE y.rowid = x.fk_pays)) AS n,
           (SELECT count(DISTINCT x.rowid) FROM llx_societe x WHERE x.fk_pays IS NOT NULL) AS n_all
)
SELECT fk.constraint_name, fk.table_name, fk.column_name,
       CASE WHEN fk.referenced_column_name IS NULL THEN k.n_all ELSE k.n END AS n_orphans
FROM fk JOIN checks k ON fk.table_name = k.t AND fk.column_name = k.c
 AND fk.referenced_table_name = k.p
 AND (fk.referenced_column_name IS NULL OR fk.referenced_column_name = k.pc)
