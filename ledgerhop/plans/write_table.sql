-- Tickets read back from the sink: the stored rows unchanged.
SELECT * FROM llx_ticket
