"""Publishing table rows as messages: Protobuf records, keyed text, and
``key:value`` lines.

The destination is either a file-backed topic log, which reports where each
record landed, or a Kafka cluster (``kafka`` options), where positions are
read back only on request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.functions.protobuf import MessageType, to_protobuf_column
from spillway.functions.text import kv_join
from spillway.sinks.topic_log import FileTopicLog, publish_kafka


@dataclass
class TopicDestination:
    """Where messages go: ``log`` (a :class:`FileTopicLog`) or ``kafka`` options."""

    log: FileTopicLog | None = None
    kafka: dict | None = None
    num_partitions: int = 1
    acks: str = "all"

    def publish(self, df: DataFrame, topic: str, keep: list[str] | tuple = ()) -> DataFrame | None:
        """Publish ``key``/``value`` rows; with a file log, returns them positioned."""
        if self.log is not None:
            return self.log.append(df, topic, self.num_partitions, keep)
        if self.kafka is None:
            raise ValueError("a destination needs a file log or Kafka options")
        publish_kafka(df, topic, self.kafka, self.acks)
        return None


def encode_rows(df: DataFrame, message: MessageType, columns: list[str] | None = None) -> DataFrame:
    """Adds ``value``: each row's chosen columns as one Protobuf message.

    Columns bind to message fields by name; NULL means unset.
    """
    names = columns or [f.name for f in message.spark_schema().fields if f.name in df.columns]
    return df.withColumn("value", to_protobuf_column(F.struct(*names), message))


def publish_protobuf(
    df: DataFrame,
    message: MessageType,
    topic: str,
    dest: TopicDestination,
    keep: list[str] | tuple = (),
    columns: list[str] | None = None,
) -> DataFrame | None:
    """Encode rows as ``message`` and publish them without a key."""
    encoded = encode_rows(df, message, columns).select(F.lit(None).cast("binary").alias("key"), "value", *keep)
    return dest.publish(encoded, topic, keep)


def publish_keyed_text(
    df: DataFrame, topic: str, dest: TopicDestination, keep: list[str] | tuple = (), key: str = "key", value: str = "value"
) -> DataFrame | None:
    """Publish string keys and values as their UTF-8 bytes; NULL stays NULL."""
    rows = df.select(
        F.col(key).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"), *keep
    )
    return dest.publish(rows, topic, keep)


def publish_kv_lines(
    df: DataFrame,
    input_topic: str,
    output_topic: str,
    dest: TopicDestination,
    keep: list[str] | tuple = (),
    key: str = "key",
    value: str = "value",
) -> DataFrame | None:
    """Publish ``key:value`` text (NULL printed ``null``) without a key.

    The output topic must differ from the input topic, or the job would
    read its own output.
    """
    if not output_topic or output_topic == input_topic:
        raise ValueError("the output topic must be given and differ from the input topic")
    rows = df.select(
        F.lit(None).cast("binary").alias("key"),
        kv_join(F.col(key), F.col(value)).cast("binary").alias("value"),
        *keep,
    )
    return dest.publish(rows, output_topic, keep)
