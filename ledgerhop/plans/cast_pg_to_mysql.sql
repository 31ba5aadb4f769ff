-- Tickets cast to the Spark types their PostgreSQL columns take on the MySQL side (already those types).
SELECT * FROM llx_ticket
