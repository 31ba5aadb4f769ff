-- PostgreSQL and Spark type of every MySQL catalogue column.
SELECT table_name, column_name, ordinal_position,
       CASE data_type WHEN 'bigint' THEN 'bigint' WHEN 'int' THEN 'integer'
            WHEN 'smallint' THEN 'smallint' WHEN 'tinyint' THEN 'smallint'
            WHEN 'datetime' THEN 'timestamp' WHEN 'timestamp' THEN 'timestamptz' WHEN 'date' THEN 'date'
            WHEN 'double' THEN 'double precision' WHEN 'float' THEN 'double precision'
            WHEN 'decimal' THEN 'numeric' WHEN 'blob' THEN 'bytea'
            ELSE CASE WHEN data_type IN ('varchar', 'char', 'text', 'tinytext', 'mediumtext', 'longtext', 'enum', 'set')
                      THEN 'text' END END AS pg_type,
       CASE data_type WHEN 'bigint' THEN 'bigint' WHEN 'int' THEN 'int'
            WHEN 'smallint' THEN 'smallint' WHEN 'tinyint' THEN 'smallint'
            WHEN 'datetime' THEN 'timestamp_ntz' WHEN 'timestamp' THEN 'timestamp_ntz' WHEN 'date' THEN 'date'
            WHEN 'double' THEN 'double' WHEN 'float' THEN 'double' WHEN 'blob' THEN 'binary'
            WHEN 'decimal' THEN CASE WHEN numeric_precision <= 38
                 THEN 'decimal(' || numeric_precision || ',' || coalesce(numeric_scale, 0) || ')' END
            ELSE CASE WHEN data_type IN ('varchar', 'char', 'text', 'tinytext', 'mediumtext', 'longtext', 'enum', 'set')
                      THEN 'string' END END AS spark_type
FROM source_columns
WHERE source_dialect = 'mysql'
