-- VAT collected on sales, deductible on purchases, and the balance due, per month.
WITH c AS (
    SELECT strftime(date_facture, '%Y-%m') AS annee_mois, sum(montant_tva) AS v
    FROM @fact_ventes@ f
    WHERE statut_facture IN ('Validée', 'Payée') AND date_facture IS NOT NULL GROUP BY 1
), d AS (
    SELECT strftime(date_facture, '%Y-%m') AS annee_mois, sum(montant_tva) AS v
    FROM @fact_achats@ a
    WHERE statut_facture IN ('Validée', 'Payée') AND date_facture IS NOT NULL GROUP BY 1
)
SELECT coalesce(c.annee_mois, d.annee_mois) AS annee_mois,
       CAST(coalesce(c.v, 0) AS DECIMAL(28, 4)) AS tva_collectee,
       CAST(coalesce(d.v, 0) AS DECIMAL(29, 4)) AS tva_deductible,
       CAST(coalesce(c.v, 0) - coalesce(d.v, 0) AS DECIMAL(30, 4)) AS solde
FROM c FULL JOIN d ON c.annee_mois = d.annee_mois
