-- Per topic, the ten keys holding the most messages (ties by key bytes).
WITH logs AS (
    SELECT topic, "partition", key FROM topic_event_store
    UNION ALL SELECT topic, "partition", key FROM topic_processed_data
    UNION ALL SELECT topic, "partition", key FROM topic_people_protobuf
), keyed AS (
    SELECT * FROM logs WHERE key IS NOT NULL
), per_key AS (
    SELECT topic, key, count(*) AS messages, count(DISTINCT "partition") AS partitions FROM keyed GROUP BY topic, key
), totals AS (
    SELECT topic, count(*) AS total FROM logs GROUP BY topic
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key) AS rank FROM per_key
)
SELECT r.topic, r.rank, decode(r.key) AS key, r.messages, r.messages / t.total AS share, r.partitions
FROM ranked r JOIN totals t USING (topic)
WHERE r.rank <= 10
