-- Net revenue and buying clients per client country; a buyer who is no client has no country.
SELECT y.code AS code_pays, y.label AS pays, count(DISTINCT f.client_id) AS n_clients,
       CAST(coalesce(sum(f.montant_ht), 0) AS DECIMAL(28, 4)) AS montant_ht
FROM @fact_ventes@ f
LEFT JOIN llx_societe s ON s.rowid = f.client_id AND s.client BETWEEN 1 AND 3
LEFT JOIN llx_c_country y ON y.rowid = s.fk_pays
WHERE f.statut_facture IN ('Validée', 'Payée')
GROUP BY ALL
