-- Quantity, net revenue, gross margin and lines per product over validated and paid sales.
SELECT f.produit_id, p.ref AS reference,
       CAST(coalesce(sum(f.quantite), 0) AS DECIMAL(22, 2)) AS quantite,
       CAST(coalesce(sum(f.montant_ht), 0) AS DECIMAL(28, 4)) AS montant_ht,
       CAST(coalesce(sum(f.marge_brute), 0) AS DECIMAL(38, 6)) AS marge_brute,
       count(*) AS n_lines
FROM @fact_ventes@ f
LEFT JOIN llx_product p ON f.produit_id = p.rowid
WHERE f.statut_facture IN ('Validée', 'Payée') AND f.produit_id IS NOT NULL
GROUP BY f.produit_id, p.ref
