-- One invoice header per rowid: the version with the smallest change stamp.
SELECT * FROM llx_facture QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY tms) = 1
