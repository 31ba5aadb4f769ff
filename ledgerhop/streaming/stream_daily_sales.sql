-- Lines and net amount per invoice day over distinct lines of validated or paid invoices (latest version).
WITH lines AS (SELECT DISTINCT * FROM llx_facturedet),
h AS (SELECT * FROM llx_facture QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY tms DESC) = 1)
SELECT CAST(h.datef AS DATE) AS jour, count(*) AS n_lines, CAST(coalesce(sum(l.total_ht), 0) AS DECIMAL(28, 4)) AS montant_ht
FROM lines l JOIN h ON l.fk_facture = h.rowid
WHERE h.fk_statut IN (1, 2) AND h.datef > TIMESTAMP '1900-01-01 00:00:00'
GROUP BY 1
