-- Messages of the three smallest partition numbers only.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_event_store
WHERE "partition" IN (SELECT DISTINCT "partition" FROM topic_event_store ORDER BY 1 LIMIT 3)
