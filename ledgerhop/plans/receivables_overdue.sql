-- Validated, unpaid invoices (latest version) past their due date on 2026-06-30.
WITH h AS (
    SELECT * FROM llx_facture QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY tms DESC) = 1
), d AS (
    SELECT *, CASE WHEN date_lim_reglement > TIMESTAMP '1900-01-01 00:00:00'
                   THEN CAST(date_lim_reglement AS DATE) END AS date_echeance
    FROM h WHERE fk_statut = 1 AND paye = 0
)
SELECT rowid AS facture_id, ref AS ref_facture, fk_soc AS client_id, date_echeance,
       CAST(DATE '2026-06-30' - date_echeance AS INTEGER) AS jours_retard, total_ttc AS montant_ttc
FROM d
WHERE date_echeance < DATE '2026-06-30'
