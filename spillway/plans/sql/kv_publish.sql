-- 'key:value' with NULL printed as 'null'.
SELECT message_id, coalesce(key, 'null') || ':' || coalesce(value, 'null') AS value FROM text_outbox
