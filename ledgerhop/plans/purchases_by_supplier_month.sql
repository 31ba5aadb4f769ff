-- Purchase invoices and amounts per supplier and month over validated and paid supplier invoices.
SELECT fournisseur_id, strftime(date_facture, '%Y-%m') AS annee_mois,
       count(DISTINCT facture_id) AS n_invoices,
       CAST(coalesce(sum(montant_ht), 0) AS DECIMAL(28, 4)) AS montant_ht,
       CAST(coalesce(sum(montant_ttc), 0) AS DECIMAL(28, 4)) AS montant_ttc
FROM @fact_achats@ a
WHERE statut_facture IN ('Validée', 'Payée') AND date_facture IS NOT NULL
GROUP BY 1, 2
