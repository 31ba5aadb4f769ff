-- Stock positions out of stock or at or below their alert threshold; region 4 is a closed warehouse.
SELECT s.rowid AS stock_id, s.fk_product AS produit_id, s.fk_entrepot AS entrepot_id, p.ref AS ref_produit,
       s.reel AS quantite_reelle, p.seuil_stock_alerte AS seuil_alerte, if(s.reel <= 0, 'Rupture', 'Alerte') AS statut_stock
FROM llx_product_stock s, llx_product p
WHERE p.rowid = s.fk_product AND s.fk_entrepot IN (SELECT r_regionkey + 1 FROM region WHERE r_regionkey <> 4)
  AND s.reel <= greatest(0, p.seuil_stock_alerte)
