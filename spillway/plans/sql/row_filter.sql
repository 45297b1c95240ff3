-- Rows whose user_id is at least 18; NULL user_id is dropped.
SELECT * FROM event_outbox WHERE user_id >= 18
