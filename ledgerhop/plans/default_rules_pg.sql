-- MySQL default written for each PostgreSQL column default; rule 8 marks a dropped expression.
WITH c AS (
    SELECT *, trim(regexp_replace(column_default, '::[A-Za-z0-9_ ]+(\[\])?', '', 'g')) AS b
    FROM source_columns WHERE source_dialect = 'postgres'
)
SELECT table_name, column_name,
       CASE WHEN coalesce(column_default LIKE '%nextval%', false) THEN 1
            WHEN column_default IS NULL OR column_default = '' THEN 2
            WHEN lower(b) IN ('now()', 'current_timestamp') THEN 3
            WHEN lower(b) = 'current_date' THEN 4
            WHEN lower(b) IN ('true', 'false', 'null') THEN 5
            WHEN regexp_matches(b, '^-?[0-9]+(\.[0-9]+)?$') THEN 6
            WHEN length(b) >= 2 AND starts_with(b, '''') AND ends_with(b, '''') THEN 7
            ELSE 8 END AS rule,
       CASE WHEN coalesce(column_default LIKE '%nextval%', false) THEN NULL
            WHEN column_default IS NULL OR column_default = '' THEN NULL
            WHEN lower(b) IN ('now()', 'current_timestamp') THEN 'CURRENT_TIMESTAMP'
            WHEN lower(b) = 'current_date' THEN 'CURRENT_DATE'
            WHEN lower(b) = 'true' THEN '1'
            WHEN lower(b) = 'false' THEN '0'
            WHEN lower(b) = 'null' THEN NULL
            WHEN regexp_matches(b, '^-?[0-9]+(\.[0-9]+)?$') THEN b
            WHEN length(b) >= 2 AND starts_with(b, '''') AND ends_with(b, '''') THEN replace(b[2:length(b) - 1], '''''', '''')
            ELSE NULL END AS value
FROM c
