-- Countries with the boolean flag as 1, 0 or NULL.
SELECT rowid, code, code_iso, label, CAST(active AS TINYINT) AS active FROM llx_c_country
