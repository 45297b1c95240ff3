"""Topic sources: Kafka or a file-backed topic log, in batch or streaming."""
