-- The product found on the most invoices together with each product.
WITH b AS (SELECT DISTINCT facture_id, produit_id FROM @fact_ventes@ f JOIN llx_product p ON p.rowid = produit_id AND fk_product_type = 0
           WHERE statut_facture IN ('Validée', 'Payée')),
c AS (SELECT a.produit_id AS p, b.produit_id AS q, count(*) AS n FROM b a JOIN b USING (facture_id) WHERE a.produit_id <> b.produit_id GROUP BY ALL)
SELECT p AS produit_id, q AS produit_associe, n AS n_factures_communes, (SELECT count(*) FROM b WHERE b.produit_id = p) AS n_factures
FROM c QUALIFY row_number() OVER (PARTITION BY p ORDER BY n DESC, q) = 1
