-- Proposals won, lost and open per month, and the won share of decided proposals.
WITH months AS (
    SELECT strftime(datep, '%Y-%m') AS annee_mois, count(*) AS n_proposals,
           count(*) FILTER (WHERE fk_statut IN (2, 4)) AS n_won,
           count(*) FILTER (WHERE fk_statut = 3) AS n_lost,
           count(*) FILTER (WHERE fk_statut = 1) AS n_open
    FROM (SELECT DISTINCT rowid, datep, fk_statut FROM llx_propal)
    WHERE datep > TIMESTAMP '1900-01-01 00:00:00'
    GROUP BY 1
)
SELECT *, n_won / nullif(n_won + n_lost, 0) AS won_rate FROM months
