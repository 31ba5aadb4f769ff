-- Quantities and amounts sold and bought per product.
WITH s AS (
    SELECT produit_id, sum(quantite) AS q, sum(montant_ht) AS m FROM @fact_ventes@ f
    WHERE statut_facture IN ('Validée', 'Payée') AND produit_id IS NOT NULL GROUP BY 1
), b AS (
    SELECT produit_id, sum(quantite) AS q, sum(montant_ht) AS m FROM @fact_achats@ a
    WHERE statut_facture IN ('Validée', 'Payée') AND produit_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.produit_id, b.produit_id) AS produit_id,
       CAST(coalesce(s.q, 0) AS DECIMAL(22, 2)) AS qte_vendue, CAST(coalesce(s.m, 0) AS DECIMAL(28, 4)) AS montant_vente,
       CAST(coalesce(b.q, 0) AS DECIMAL(22, 2)) AS qte_achetee, CAST(coalesce(b.m, 0) AS DECIMAL(28, 4)) AS montant_achat
FROM s FULL JOIN b ON s.produit_id = b.produit_id
