-- Product and service dimension.
SELECT rowid AS produit_id, ref AS reference, label AS nom_produit,
       CASE fk_product_type WHEN 0 THEN 'Produit' WHEN 1 THEN 'Service' ELSE 'Autre' END AS type_produit,
       price AS prix_ht, price_ttc, cost_price AS prix_revient, pmp, tva_tx AS taux_tva,
       stock AS stock_actuel, desiredstock AS stock_souhaite, seuil_stock_alerte AS seuil_alerte,
       CASE WHEN tosell = 1 THEN 'Oui' ELSE 'Non' END AS en_vente,
       CASE WHEN tobuy = 1 THEN 'Oui' ELSE 'Non' END AS achetable,
       accountancy_code_sell AS compte_vente, accountancy_code_buy AS compte_achat,
       CASE WHEN datec > TIMESTAMP '1900-01-01 00:00:00' THEN CAST(datec AS DATE) END AS date_creation
FROM llx_product
