-- Stock per product and open warehouse after all movements, each counted once.
WITH changes AS (
    SELECT fk_product, fk_entrepot, reel AS q FROM llx_product_stock
    UNION ALL
    SELECT fk_product, fk_entrepot, value FROM (SELECT DISTINCT rowid, fk_product, fk_entrepot, value FROM llx_stock_mouvement)
), positions AS (SELECT fk_product, fk_entrepot, sum(q) AS q FROM changes GROUP BY ALL)
SELECT p.rowid AS produit_id, w.rowid AS entrepot_id, w.ref AS nom_entrepot, w.town AS ville_entrepot, q AS quantite_reelle,
       CASE WHEN q <= 0 THEN 'Rupture' WHEN q <= coalesce(seuil_stock_alerte, 0) THEN 'Alerte' ELSE 'OK' END AS statut_stock,
       coalesce(price, 0) * q AS valeur_stock_vente,
       CASE WHEN pmp <> 0 THEN pmp ELSE coalesce(cost_price, 0) END * q AS valeur_stock_cout,
       p.ref AS ref_produit, p.label AS nom_produit
FROM positions JOIN llx_product p ON p.rowid = fk_product JOIN llx_entrepot w ON w.rowid = fk_entrepot AND w.statut = 1
