-- Stock quantity and valuations per open warehouse; region 4 is a closed one.
SELECT CAST(r_regionkey + 1 AS BIGINT) AS entrepot_id, r_name AS nom_entrepot, count(DISTINCT p.rowid) AS n_produits,
       sum(reel) AS quantite, sum(reel * ifnull(price, 0)) AS valeur_vente,
       sum(reel * if(pmp <> 0, pmp, ifnull(cost_price, 0))) AS valeur_cout
FROM region, llx_product_stock s, llx_product p
WHERE r_regionkey <> 4 AND fk_entrepot = r_regionkey + 1 AND fk_product = p.rowid
GROUP BY ALL
