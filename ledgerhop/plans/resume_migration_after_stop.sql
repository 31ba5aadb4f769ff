-- The report of one uninterrupted MySQL-to-PostgreSQL migration.
SELECT * FROM @migrate_mysql_to_postgres@ m
