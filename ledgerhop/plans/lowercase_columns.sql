-- Lower-cased table and column names of the eleven ERP tables with their positions.
SELECT lower(table_name) AS table_name, lower(column_name) AS column_name,
       CAST(ordinal_position AS INTEGER) AS ordinal_position
FROM information_schema.columns
WHERE table_name IN ('llx_c_country', 'llx_user', 'llx_societe', 'llx_product', 'llx_facture', 'llx_facturedet',
                     'llx_facture_fourn', 'llx_facture_fourn_det', 'llx_propal', 'llx_product_stock', 'llx_ticket')
