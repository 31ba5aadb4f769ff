-- The twenty clients with the highest net revenue, ties to the smaller client id.
WITH revenue AS (
    SELECT client_id, CAST(sum(montant_ht) AS DECIMAL(28, 4)) AS montant_ht
    FROM @fact_ventes@ f
    WHERE statut_facture IN ('Validée', 'Payée')
    GROUP BY client_id
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY montant_ht DESC NULLS LAST, client_id) AS INTEGER) AS rang,
           client_id, montant_ht
    FROM revenue
)
SELECT r.rang, r.client_id, s.nom AS nom_client, r.montant_ht
FROM ranked r
LEFT JOIN llx_societe s ON r.client_id = s.rowid
WHERE r.rang <= 20
