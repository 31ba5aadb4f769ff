-- Counts, lost keys and dangling foreign keys of a key-preserving copy (first version per rowid);
-- a constraint that names no parent table declares no foreign key.
WITH c_llx_c_country AS (SELECT DISTINCT * FROM llx_c_country),
c_llx_facture AS (SELECT * FROM llx_facture QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY tms) = 1),
c_llx_facture_fourn AS (SELECT DISTINCT * FROM llx_facture_fourn),
c_llx_facture_fourn_det AS (SELECT DISTINCT * FROM llx_facture_fourn_det),
c_llx_facturedet AS (SELECT DISTINCT * FROM llx_facturedet),
c_llx_product AS (SELECT DISTINCT * FROM llx_product),
c_llx_product_stock AS (SELECT DISTINCT * FROM llx_product_stock),
c_llx_propal AS (SELECT DISTINCT * FROM llx_propal),
c_llx_societe AS (SELECT DISTINCT * FROM llx_societe),
c_llx_ticket AS (SELECT DISTINCT * FROM llx_ticket),
c_llx_user AS (SELECT DISTINCT * FROM llx_user),
fk AS (SELECT DISTINCT table_name, column_name, referenced_table_name, referenced_column_name
       FROM source_columns WHERE source_dialect = 'mysql' AND constraint_name IS NOT NULL AND referenced_table_name IS NOT NULL),
checks AS (
    SELECT 'llx_facture' AS t, 'fk_soc' AS c, x.rowid,
           NOT EXISTS (SELECT 1 FROM c_llx_societe p WHERE p.rowid = x.fk_soc) AS no_parent
    FROM c_llx_facture x WHERE x.fk_soc IS NOT NULL
    UNION ALL
    SELECT 'llx_facture' AS t, 'fk_user_author' AS c, x.rowid,
           NOT EXISTS (SELECT 1 FROM c_llx_user p WHERE p.rowid = x.fk_user_author) AS no_parent
    FROM c_llx_facture x WHERE x.fk_user_author IS NOT NULL
    UNION ALL
    SELECT 'llx_facture_fourn_det' AS t, 'fk_facture_fourn' AS c, x.rowid,
           NOT EXISTS (SELECT 1 FROM c_llx_facture_fourn p WHERE p.rowid = x.fk_facture_fourn) AS no_parent
    FROM c_llx_facture_fourn_det x WHERE x.fk_facture_fourn IS NOT NULL
    UNION ALL
    SELECT 'llx_facture_fourn' AS t, 'fk_soc' AS c, x.rowid,
           NOT EXISTS (SELECT 1 FROM c_llx_societe p WHERE p.rowid = x.fk_soc) AS no_parent
    FROM c_llx_facture_fourn x WHERE x.fk_soc IS NOT NULL
    UNION ALL
    SELECT 'llx_facturedet' AS t, 'fk_facture' AS c, x.rowid,
           NOT EXISTS (SELECT 1 FROM c_llx_facture p WHERE p.rowid = x.fk_facture) AS no_parent
    FROM c_llx_facturedet x WHERE x.fk_facture IS NOT NULL
    UNION ALL
    SELECT 'llx_product_stock' AS t, 'fk_product' AS c, x.rowid,
           NOT EXISTS (SELECT 1 FROM c_llx_product p WHERE p.rowid = x.fk_product) AS no_parent
    FROM c_llx_product_stock x WHERE x.fk_product IS NOT NULL
    UNION ALL
    SELECT 'llx_propal' AS t, 'fk_soc' AS c, x.rowid,
           NOT EXISTS (SELECT 1 FROM c_llx_societe p WHERE p.rowid = x.fk_soc) AS no_parent
    FROM c_llx_propal x WHERE x.fk_soc IS NOT NULL
    UNION ALL
    SELECT 'llx_propal' AS t, 'fk_user_author' AS c, x.rowid,
           NOT EXISTS (SELECT 1 FROM c_llx_user p WHERE p.rowid = x.fk_user_author) AS no_parent
    FROM c_llx_propal x WHERE x.fk_user_author IS NOT NULL
    UNION ALL
    SELECT 'llx_societe' AS t, 'fk_pays' AS c, x.rowid,
           NOT EXISTS (SELECT 1 FROM c_llx_c_country p WHERE p.rowid = x.fk_pays) AS no_parent
    FROM c_llx_societe x WHERE x.fk_pays IS NOT NULL
),
dangling AS (
    SELECT k.t, k.rowid FROM checks k JOIN fk ON fk.table_name = k.t AND fk.column_name = k.c
    WHERE fk.referenced_table_name IS NULL OR fk.referenced_column_name IS NULL OR k.no_parent
),
r AS (
SELECT 'llx_c_country' AS table_name, (SELECT count(*) FROM llx_c_country) AS rows_source, (SELECT count(*) FROM c_llx_c_country) AS rows_target, CAST(0 AS BIGINT) AS keys_lost, (SELECT count(*) FROM llx_c_country) = (SELECT count(*) FROM c_llx_c_country) AS matches, CAST((SELECT count(DISTINCT rowid) FROM dangling d WHERE d.t = 'llx_c_country') AS BIGINT) AS orphans
UNION ALL
SELECT 'llx_facture' AS table_name, (SELECT count(*) FROM llx_facture) AS rows_source, (SELECT count(*) FROM c_llx_facture) AS rows_target, CAST(0 AS BIGINT) AS keys_lost, (SELECT count(*) FROM llx_facture) = (SELECT count(*) FROM c_llx_facture) AS matches, CAST((SELECT count(DISTINCT rowid) FROM dangling d WHERE d.t = 'llx_facture') AS BIGINT) AS orphans
UNION ALL
SELECT 'llx_facture_fourn' AS table_name, (SELECT count(*) FROM llx_facture_fourn) AS rows_source, (SELECT count(*) FROM c_llx_facture_fourn) AS rows_target, CAST(0 AS BIGINT) AS keys_lost, (SELECT count(*) FROM llx_facture_fourn) = (SELECT count(*) FROM c_llx_facture_fourn) AS matches, CAST((SELECT count(DISTINCT rowid) FROM dangling d WHERE d.t = 'llx_facture_fourn') AS BIGINT) AS orphans
UNION ALL
SELECT 'llx_facture_fourn_det' AS table_name, (SELECT count(*) FROM llx_facture_fourn_det) AS rows_source, (SELECT count(*) FROM c_llx_facture_fourn_det) AS rows_target, CAST(0 AS BIGINT) AS keys_lost, (SELECT count(*) FROM llx_facture_fourn_det) = (SELECT count(*) FROM c_llx_facture_fourn_det) AS matches, CAST((SELECT count(DISTINCT rowid) FROM dangling d WHERE d.t = 'llx_facture_fourn_det') AS BIGINT) AS orphans
UNION ALL
SELECT 'llx_facturedet' AS table_name, (SELECT count(*) FROM llx_facturedet) AS rows_source, (SELECT count(*) FROM c_llx_facturedet) AS rows_target, CAST(0 AS BIGINT) AS keys_lost, (SELECT count(*) FROM llx_facturedet) = (SELECT count(*) FROM c_llx_facturedet) AS matches, CAST((SELECT count(DISTINCT rowid) FROM dangling d WHERE d.t = 'llx_facturedet') AS BIGINT) AS orphans
UNION ALL
SELECT 'llx_product' AS table_name, (SELECT count(*) FROM llx_product) AS rows_source, (SELECT count(*) FROM c_llx_product) AS rows_target, CAST(0 AS BIGINT) AS keys_lost, (SELECT count(*) FROM llx_product) = (SELECT count(*) FROM c_llx_product) AS matches, CAST((SELECT count(DISTINCT rowid) FROM dangling d WHERE d.t = 'llx_product') AS BIGINT) AS orphans
UNION ALL
SELECT 'llx_product_stock' AS table_name, (SELECT count(*) FROM llx_product_stock) AS rows_source, (SELECT count(*) FROM c_llx_product_stock) AS rows_target, CAST(0 AS BIGINT) AS keys_lost, (SELECT count(*) FROM llx_product_stock) = (SELECT count(*) FROM c_llx_product_stock) AS matches, CAST((SELECT count(DISTINCT rowid) FROM dangling d WHERE d.t = 'llx_product_stock') AS BIGINT) AS orphans
UNION ALL
SELECT 'llx_propal' AS table_name, (SELECT count(*) FROM llx_propal) AS rows_source, (SELECT count(*) FROM c_llx_propal) AS rows_target, CAST(0 AS BIGINT) AS keys_lost, (SELECT count(*) FROM llx_propal) = (SELECT count(*) FROM c_llx_propal) AS matches, CAST((SELECT count(DISTINCT rowid) FROM dangling d WHERE d.t = 'llx_propal') AS BIGINT) AS orphans
UNION ALL
SELECT 'llx_societe' AS table_name, (SELECT count(*) FROM llx_societe) AS rows_source, (SELECT count(*) FROM c_llx_societe) AS rows_target, CAST(0 AS BIGINT) AS keys_lost, (SELECT count(*) FROM llx_societe) = (SELECT count(*) FROM c_llx_societe) AS matches, CAST((SELECT count(DISTINCT rowid) FROM dangling d WHERE d.t = 'llx_societe') AS BIGINT) AS orphans
UNION ALL
SELECT 'llx_ticket' AS table_name, (SELECT count(*) FROM llx_ticket) AS rows_source, (SELECT count(*) FROM c_llx_ticket) AS rows_target, CAST(0 AS BIGINT) AS keys_lost, (SELECT count(*) FROM llx_ticket) = (SELECT count(*) FROM c_llx_ticket) AS matches, CAST((SELECT count(DISTINCT rowid) FROM dangling d WHERE d.t = 'llx_ticket') AS BIGINT) AS orphans
UNION ALL
SELECT 'llx_user' AS table_name, (SELECT count(*) FROM llx_user) AS rows_source, (SELECT count(*) FROM c_llx_user) AS rows_target, CAST(0 AS BIGINT) AS keys_lost, (SELECT count(*) FROM llx_user) = (SELECT count(*) FROM c_llx_user) AS matches, CAST((SELECT count(DISTINCT rowid) FROM dangling d WHERE d.t = 'llx_user') AS BIGINT) AS orphans
)
SELECT *, (SELECT bool_and(matches) FROM r) AS passed FROM r
