-- Started at the end of every partition, with nothing appended since: no rows.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_event_store WHERE false
