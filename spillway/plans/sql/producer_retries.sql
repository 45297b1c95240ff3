-- Per topic partition: payloads (same key and value) occupying more than one offset.
WITH logs AS (
    SELECT topic, "partition", "offset", key, value FROM topic_event_store
    UNION ALL SELECT topic, "partition", "offset", key, value FROM topic_processed_data
    UNION ALL SELECT topic, "partition", "offset", key, value FROM topic_people_protobuf
), positions AS (
    SELECT DISTINCT topic, "partition", "offset", key, value FROM logs WHERE value IS NOT NULL
), per_payload AS (
    SELECT topic, "partition", key, value, count(*) AS copies
    FROM positions GROUP BY topic, "partition", key, value
)
SELECT topic, "partition", sum(copies) AS messages, sum(copies - 1) AS retried_messages,
       count(*) FILTER (WHERE copies > 1) AS retried_payloads, max(copies) AS max_copies
FROM per_payload GROUP BY topic, "partition"
