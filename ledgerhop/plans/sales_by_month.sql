-- Monthly invoices, lines, net revenue and gross margin of validated and paid invoices.
SELECT strftime(date_facture, '%Y-%m') AS annee_mois, count(DISTINCT facture_id) AS n_invoices,
       count(*) AS n_lines, CAST(coalesce(sum(montant_ht), 0) AS DECIMAL(28, 4)) AS montant_ht,
       CAST(coalesce(sum(marge_brute), 0) AS DECIMAL(38, 6)) AS marge_brute
FROM @fact_ventes@ f
WHERE statut_facture IN ('Validée', 'Payée') AND date_facture IS NOT NULL
GROUP BY 1
