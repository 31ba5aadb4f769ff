-- Sales lines and net revenue per weekday (1 Sunday to 7 Saturday) for invoice dates of 2020 to 2030.
SELECT CAST(dayofweek(date_facture) + 1 AS INTEGER) AS num_jour_semaine,
       ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'][dayofweek(date_facture) + 1] AS jour_semaine,
       count(*) AS n_lines, CAST(coalesce(sum(montant_ht), 0) AS DECIMAL(28, 4)) AS montant_ht
FROM @fact_ventes@ f
WHERE statut_facture IN ('Validée', 'Payée') AND date_facture BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2
