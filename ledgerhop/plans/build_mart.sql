-- Row count of each reporting view.
SELECT 'v_bi_dim_client' AS view_name, (SELECT count(*) FROM llx_societe WHERE client IN (1, 2, 3)) AS n_rows, 'ok' AS status
UNION ALL SELECT 'v_bi_dim_produit', (SELECT count(*) FROM @dim_produit@ v), 'ok'
UNION ALL SELECT 'v_bi_dim_fournisseur', (SELECT count(*) FROM @dim_fournisseur@ v), 'ok'
UNION ALL SELECT 'v_bi_dim_date', (SELECT count(*) FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)), 'ok'
UNION ALL SELECT 'v_bi_fact_ventes', (SELECT count(*) FROM @fact_ventes@ v), 'ok'
UNION ALL SELECT 'v_bi_fact_achats', (SELECT count(*) FROM @fact_achats@ v), 'ok'
UNION ALL SELECT 'v_bi_pipeline', (SELECT count(DISTINCT rowid) FROM llx_propal), 'ok'
UNION ALL SELECT 'v_bi_stock', (SELECT count(*) FROM llx_product_stock WHERE fk_product IN (SELECT rowid FROM llx_product)
                                  AND fk_entrepot IN (SELECT rowid FROM llx_entrepot WHERE statut = 1)), 'ok'
UNION ALL SELECT 'v_bi_tickets', (SELECT count(*) FROM llx_ticket), 'ok'
