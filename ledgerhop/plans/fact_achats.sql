-- Purchase fact: supplier invoice lines with their header and derived VAT.
SELECT d.rowid AS ligne_id, h.rowid AS facture_id, h.ref AS ref_facture, h.fk_soc AS fournisseur_id,
       d.fk_product AS produit_id,
       CASE WHEN h.datef > TIMESTAMP '1900-01-01 00:00:00' THEN CAST(h.datef AS DATE) END AS date_facture,
       CASE h.fk_statut WHEN 0 THEN 'Brouillon' WHEN 1 THEN 'Validée' WHEN 2 THEN 'Payée' ELSE 'Autre' END AS statut_facture,
       CASE WHEN h.paye = 1 THEN 'Payée' ELSE 'Non payée' END AS statut_paiement,
       d.qty AS quantite, d.pu_ht AS prix_unitaire_ht, d.tva_tx AS taux_tva, d.total_ht AS montant_ht,
       CAST(COALESCE(d.total_ttc, 0) - COALESCE(d.total_ht, 0) AS DECIMAL(19, 4)) AS montant_tva,
       d.total_ttc AS montant_ttc, h.entity AS entite
FROM llx_facture_fourn_det d
JOIN llx_facture_fourn h ON d.fk_facture_fourn = h.rowid
