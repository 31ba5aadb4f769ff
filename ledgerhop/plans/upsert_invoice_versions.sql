-- Each invoice in its latest version.
SELECT * FROM llx_facture QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY tms DESC) = 1
