-- Invoices (latest version) whose header net total differs from the sum of their distinct lines.
WITH lines AS (
    SELECT fk_facture, count(*) AS n, CAST(coalesce(sum(total_ht), 0) AS DECIMAL(28, 4)) AS s
    FROM (SELECT DISTINCT rowid, fk_facture, total_ht FROM llx_facturedet) d GROUP BY fk_facture
), h AS (
    SELECT * FROM llx_facture QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY tms DESC) = 1
)
SELECT h.rowid AS facture_id, h.ref AS ref_facture, h.fk_soc AS client_id, h.fk_statut AS statut,
       h.total_ht AS total_entete, coalesce(l.s, CAST(0 AS DECIMAL(28, 4))) AS total_lignes,
       coalesce(l.n, 0) AS n_lignes, CAST(h.total_ht - coalesce(l.s, 0) AS DECIMAL(29, 4)) AS ecart
FROM h LEFT JOIN lines l ON h.rowid = l.fk_facture
WHERE h.total_ht IS DISTINCT FROM coalesce(l.s, 0)
