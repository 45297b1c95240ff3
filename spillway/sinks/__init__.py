"""Sinks: JDBC tables, the console, topic logs and Kafka, and a
position-keyed table that takes each message exactly once."""
