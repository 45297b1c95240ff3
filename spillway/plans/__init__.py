"""End-to-end ingest jobs composed from sources, operators and sinks."""
