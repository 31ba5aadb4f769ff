-- First and last invoice date and invoice count per client over validated and paid invoices.
SELECT client_id, min(date_facture) AS premiere_facture, max(date_facture) AS derniere_facture,
       count(DISTINCT facture_id) AS n_factures
FROM @fact_ventes@ f
WHERE statut_facture IN ('Validée', 'Payée') AND date_facture IS NOT NULL
GROUP BY client_id
