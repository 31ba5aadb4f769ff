-- MySQL column type, nullability and auto-increment flag of every PostgreSQL catalogue column.
SELECT table_name, column_name, ordinal_position,
       CASE WHEN column_default LIKE '%nextval%' THEN 'BIGINT'
            WHEN data_type = 'character varying' THEN 'VARCHAR(' || least(coalesce(character_maximum_length, 255), 16383) || ')'
            WHEN data_type = 'character' THEN 'CHAR(' || least(character_maximum_length, 255) || ')'
            ELSE CASE data_type WHEN 'integer' THEN 'INT' WHEN 'bigint' THEN 'BIGINT' WHEN 'smallint' THEN 'SMALLINT'
                 WHEN 'boolean' THEN 'TINYINT(1)' WHEN 'text' THEN 'LONGTEXT'
                 WHEN 'timestamp without time zone' THEN 'DATETIME' WHEN 'timestamp with time zone' THEN 'DATETIME'
                 WHEN 'date' THEN 'DATE' WHEN 'time without time zone' THEN 'TIME'
                 WHEN 'double precision' THEN 'DOUBLE' WHEN 'real' THEN 'FLOAT' WHEN 'numeric' THEN 'DECIMAL(20,8)'
                 WHEN 'bytea' THEN 'LONGBLOB' WHEN 'json' THEN 'LONGTEXT' WHEN 'jsonb' THEN 'LONGTEXT'
                 WHEN 'uuid' THEN 'VARCHAR(36)' WHEN 'inet' THEN 'VARCHAR(45)' WHEN 'interval' THEN 'VARCHAR(64)'
                 ELSE 'LONGTEXT' END END AS mysql_type,
       is_nullable = 'YES' AND coalesce(column_default NOT LIKE '%nextval%', true) AS nullable,
       coalesce(column_default LIKE '%nextval%', false) AS auto_increment
FROM source_columns
WHERE source_dialect = 'postgres'
