-- Tickets that are neither resolved nor closed, per client, with the day on which the oldest one was opened.
SELECT t.fk_soc AS client_id, s.nom AS nom_client, count(*) AS n_ouverts,
       min(t.datec::DATE) FILTER (WHERE t.datec > '1900-01-01') AS plus_ancien
FROM llx_ticket t LEFT JOIN llx_societe s ON s.rowid = t.fk_soc
WHERE t.fk_statut < 8 OR t.fk_statut > 9
GROUP BY ALL
