-- Stock at the end of each month of the first half of 2027, every quantity computed from all movements up to then.
WITH m AS (SELECT DISTINCT rowid, datem, fk_product AS p, fk_entrepot AS e, coalesce(value, 0) AS v FROM llx_stock_mouvement),
k AS (SELECT DISTINCT p, e FROM (SELECT p, e FROM m UNION SELECT fk_product, fk_entrepot FROM llx_product_stock)
      WHERE p IN (SELECT rowid FROM llx_product) AND e IN (SELECT rowid FROM llx_entrepot WHERE statut = 1)),
g AS (SELECT p, e, unnest(generate_series(DATE '2027-01-01', DATE '2027-06-01', INTERVAL 1 MONTH)) AS d FROM k)
SELECT g.p AS produit_id, g.e AS entrepot_id, strftime(d, '%Y-%m') AS annee_mois,
       coalesce(sum(v) FILTER (WHERE v > 0 AND datem >= d), 0) AS entrees, coalesce(-sum(v) FILTER (WHERE v < 0 AND datem >= d), 0) AS sorties,
       coalesce(sum(v), 0) + coalesce((SELECT sum(reel) FROM llx_product_stock s WHERE s.fk_product = g.p AND s.fk_entrepot = g.e), 0) AS quantite_fin_mois
FROM g LEFT JOIN m ON m.p = g.p AND m.e = g.e AND datem < d + INTERVAL 1 MONTH GROUP BY g.p, g.e, d
