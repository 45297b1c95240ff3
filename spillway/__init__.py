"""spillway: streaming ingestion of message topics on Spark.

Topics are read as envelope DataFrames (Kafka or a file-backed topic log),
their text, JSON or Protobuf payloads become typed columns, malformed
messages stop the job or are set aside, and rows are delivered to JDBC
tables, other topics or the console. The same operators serve batch and
streaming DataFrames.
"""

__version__ = "0.1.0"
