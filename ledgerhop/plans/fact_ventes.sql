-- Sales fact: distinct invoice lines joined to the latest version of their invoice header.
WITH lines AS (
    SELECT DISTINCT rowid, fk_facture, fk_product, qty, subprice, tva_tx, total_ht, total_tva,
           total_ttc, buy_price_ht
    FROM llx_facturedet
), headers AS (
    SELECT * FROM llx_facture
    QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY tms DESC) = 1
)
SELECT l.rowid AS ligne_id, h.rowid AS facture_id, h.ref AS ref_facture, h.fk_soc AS client_id,
       l.fk_product AS produit_id,
       CASE WHEN h.datef > TIMESTAMP '1900-01-01 00:00:00' THEN CAST(h.datef AS DATE) END AS date_facture,
       CASE WHEN h.date_valid > TIMESTAMP '1900-01-01 00:00:00' THEN CAST(h.date_valid AS DATE) END AS date_validation,
       CASE WHEN h.date_lim_reglement > TIMESTAMP '1900-01-01 00:00:00' THEN CAST(h.date_lim_reglement AS DATE) END AS date_echeance,
       CASE h.fk_statut WHEN 0 THEN 'Brouillon' WHEN 1 THEN 'Validée' WHEN 2 THEN 'Payée'
                        WHEN 3 THEN 'Abandonnée' ELSE 'Autre' END AS statut_facture,
       CASE WHEN h.paye = 1 THEN 'Payée' ELSE 'Non payée' END AS statut_paiement,
       l.qty AS quantite, l.subprice AS prix_unitaire_ht, l.tva_tx AS taux_tva, l.total_ht AS montant_ht,
       l.total_tva AS montant_tva, l.total_ttc AS montant_ttc, l.buy_price_ht AS prix_achat_ht,
       CAST(COALESCE(l.total_ht, 0) - COALESCE(l.buy_price_ht, 0) * COALESCE(l.qty, 0) AS DECIMAL(32, 6)) AS marge_brute,
       u.lastname AS nom_commercial, h.entity AS entite
FROM lines l
JOIN headers h ON l.fk_facture = h.rowid
LEFT JOIN llx_user u ON h.fk_user_author = u.rowid
