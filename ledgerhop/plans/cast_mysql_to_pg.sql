-- Products cast to the Spark types of their MySQL catalogue types.
SELECT rowid, ref, entity, label, description, fk_product_type,
       CAST(price AS DOUBLE) AS price, CAST(price_ttc AS DOUBLE) AS price_ttc, CAST(cost_price AS DOUBLE) AS cost_price,
       CAST(pmp AS DOUBLE) AS pmp, CAST(tva_tx AS DOUBLE) AS tva_tx,
       CAST(tosell AS SMALLINT) AS tosell, CAST(tobuy AS SMALLINT) AS tobuy,
       CAST(stock AS DOUBLE) AS stock, CAST(desiredstock AS DOUBLE) AS desiredstock,
       CAST(seuil_stock_alerte AS DOUBLE) AS seuil_stock_alerte,
       accountancy_code_sell, accountancy_code_buy, datec, tms
FROM llx_product
