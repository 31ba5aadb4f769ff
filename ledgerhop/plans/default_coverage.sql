-- Non-serial columns carrying a default, and their distinct tables, per dialect.
SELECT source_dialect, count(*) AS n_columns, count(DISTINCT table_name) AS n_tables
FROM source_columns
WHERE column_default IS NOT NULL
  AND NOT ((source_dialect = 'mysql' AND coalesce(extra, '') LIKE '%auto_increment%')
           OR (source_dialect = 'postgres' AND column_default LIKE '%nextval%'))
GROUP BY source_dialect
