-- Sales totals over every choice of month, client country and product type.
SELECT (CASE WHEN m THEN 4 ELSE 0 END + CASE WHEN c THEN 2 ELSE 0 END + CASE WHEN t THEN 1 ELSE 0 END)::INT AS niveau,
       CASE WHEN NOT m THEN strftime(date_facture, '%Y-%m') END AS annee_mois, CASE WHEN NOT c THEN code_pays END AS code_pays,
       CASE WHEN NOT t THEN type_produit END AS type_produit, coalesce(sum(montant_ht), 0) AS montant_ht, coalesce(sum(marge_brute), 0) AS marge_brute,
       count(*) AS n_lignes, count(DISTINCT client_id) AS n_clients
FROM (SELECT * FROM @fact_ventes@ f WHERE statut_facture IN ('Validée', 'Payée')) f
LEFT JOIN (SELECT s.rowid AS client_id, code AS code_pays FROM llx_societe s LEFT JOIN llx_c_country y ON y.rowid = fk_pays WHERE client IN (1, 2, 3)) USING (client_id)
LEFT JOIN @dim_produit@ p USING (produit_id), (VALUES (true), (false)) x(m), (VALUES (true), (false)) y(c), (VALUES (true), (false)) z(t)
GROUP BY m, c, t, 2, 3, 4
