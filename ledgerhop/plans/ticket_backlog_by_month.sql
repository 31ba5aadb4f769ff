-- Tickets opened, closed and still open at month end, for each month of 2018 to 2026.
WITH months AS (
    SELECT strftime(m, '%Y-%m') AS annee_mois, m AS first_day, m + INTERVAL 1 MONTH AS next_first
    FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) r(m)
)
SELECT annee_mois,
       (SELECT count(*) FROM llx_ticket t WHERE t.datec >= first_day AND t.datec < next_first) AS ouverts,
       (SELECT count(*) FROM llx_ticket t WHERE t.date_close >= first_day AND t.date_close < next_first) AS fermes,
       (SELECT count(*) FROM llx_ticket t
         WHERE t.datec < next_first AND (t.date_close IS NULL OR t.date_close >= next_first)) AS en_cours_fin
FROM months
