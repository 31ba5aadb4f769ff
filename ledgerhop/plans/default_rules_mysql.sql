-- PostgreSQL default set for each MySQL column default, by the first rule that applies.
WITH c AS (
    SELECT *, trim(column_default) AS t, lower(trim(column_default)) AS low,
           regexp_matches(trim(column_default), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS num
    FROM source_columns WHERE source_dialect = 'mysql'
)
SELECT table_name, column_name,
       CASE WHEN coalesce(extra LIKE '%auto_increment%', false) OR column_default IS NULL THEN 1
            WHEN low = 'null' THEN 2
            WHEN data_type = 'tinyint' AND num THEN 3
            WHEN data_type IN ('int', 'bigint', 'smallint', 'mediumint', 'decimal', 'numeric', 'float', 'double', 'real', 'year') AND num THEN 4
            WHEN low = 'now()' OR starts_with(low, 'current_timestamp') THEN 5
            WHEN low IN ('current_date', 'current_time') THEN 6
            WHEN column_default IN ('0000-00-00', '0000-00-00 00:00:00') THEN 7
            WHEN starts_with(column_default, 'nextval(') THEN 8
            ELSE 9 END AS rule,
       CASE WHEN coalesce(extra LIKE '%auto_increment%', false) OR column_default IS NULL THEN NULL
            WHEN low = 'null' THEN 'NULL'
            WHEN data_type = 'tinyint' AND num THEN CAST(trunc(CAST(t AS DOUBLE)) AS BIGINT)::VARCHAR
            WHEN data_type IN ('int', 'bigint', 'smallint', 'mediumint', 'decimal', 'numeric', 'float', 'double', 'real', 'year') AND num THEN column_default
            WHEN low = 'now()' OR starts_with(low, 'current_timestamp') THEN 'now()'
            WHEN low IN ('current_date', 'current_time') THEN upper(t)
            WHEN column_default IN ('0000-00-00', '0000-00-00 00:00:00') THEN 'NULL'
            WHEN starts_with(column_default, 'nextval(') THEN NULL
            ELSE '''' || replace(column_default, '''', '''''') || '''' END AS default_sql
FROM c
