-- Keys and values as their UTF-8 bytes; NULL stays NULL.
SELECT message_id, encode(key) AS key, encode(value) AS value FROM text_outbox
