-- Cost of each sale from overlapping running totals of sold and bought quantities.
WITH s AS (SELECT *, sum(quantite) OVER (PARTITION BY produit_id ORDER BY date_facture, ligne_id) AS e FROM @fact_ventes@ f
           WHERE statut_facture IN ('Validée', 'Payée') AND produit_id IS NOT NULL AND date_facture IS NOT NULL AND quantite > 0),
b AS (SELECT *, sum(quantite) OVER (PARTITION BY produit_id ORDER BY date_facture, ligne_id) AS e FROM @fact_achats@ f
      WHERE statut_facture IN ('Validée', 'Payée') AND produit_id IS NOT NULL AND date_facture IS NOT NULL AND quantite > 0 AND prix_unitaire_ht IS NOT NULL),
c AS (SELECT s.ligne_id, sum(least(s.e, b.e) - greatest(s.e - s.quantite, b.e - b.quantite)) AS q,
             sum((least(s.e, b.e) - greatest(s.e - s.quantite, b.e - b.quantite)) * b.prix_unitaire_ht) AS cost
      FROM s JOIN b ON s.produit_id = b.produit_id AND s.e - s.quantite < b.e AND b.e - b.quantite < s.e GROUP BY 1)
SELECT ligne_id, produit_id, quantite, coalesce(q, 0) AS quantite_couverte, coalesce(cost, 0) AS cout_fifo,
       CASE WHEN q = quantite THEN coalesce(montant_ht, 0) - cost END AS marge_fifo
FROM s LEFT JOIN c USING (ligne_id)
