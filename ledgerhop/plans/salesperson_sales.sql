-- Invoices, net revenue and gross margin per salesperson name.
SELECT nom_commercial, count(DISTINCT facture_id) AS n_invoices,
       CAST(coalesce(sum(montant_ht), 0) AS DECIMAL(28, 4)) AS montant_ht,
       CAST(coalesce(sum(marge_brute), 0) AS DECIMAL(38, 6)) AS marge_brute
FROM @fact_ventes@ f
WHERE statut_facture IN ('Validée', 'Payée')
GROUP BY nom_commercial
