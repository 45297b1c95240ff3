-- Every message of the topic, envelope unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM topic_event_store
