"""What the shared topics really carry: formats, rejects and routing.

Each topic is written by two producers with different payload formats, so
a topic name does not imply a format. These operators classify every
message with the same decoders the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.functions.json_bind import bind_json_object, is_null_literal
from spillway.functions.protobuf import MessageType, decode_errors_by_key
from spillway.functions.text import kv_key, kv_malformed, kv_value, utf8_text
from spillway.records import EVENT_STORE, PEOPLE, PERSON_JSON_FIELDS


def _json_ok(line):
    return is_null_literal(line) | bind_json_object(line, PERSON_JSON_FIELDS, True)["error"].isNull()


def classify_formats(log: DataFrame, binary_formats: dict[str, tuple[str, MessageType]] | None = None) -> DataFrame:
    """Adds ``format`` to every message, first match wins.

    ``tombstone`` (NULL value), ``json_person`` (a strict JSON person or the
    literal null), the topic's own Protobuf type from ``binary_formats``
    (``topic -> (format name, message type)``; by default ``event`` on
    event_store and ``person`` on people_protobuf), ``text`` (a key/value
    line on processed_data), else ``malformed``. One pass: each message is
    checked against its own topic's type in a single Arrow-batched step.
    """
    binary_formats = binary_formats or {"event_store": ("event", EVENT_STORE), "people_protobuf": ("person", PEOPLE)}
    names = F.create_map(*[x for t, (name, _) in binary_formats.items() for x in (F.lit(t), F.lit(name))])
    pb_error = decode_errors_by_key(F.col("topic"), F.col("value"), {t: mt for t, (_, mt) in binary_formats.items()})
    staged = log.withColumn("_line", utf8_text(F.col("value"))).withColumn("_pb_error", pb_error)
    fmt = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(_json_ok(F.col("_line")), F.lit("json_person"))
        .when(F.col("_pb_error").isNull(), names[F.col("topic")])
        .when((F.col("topic") == "processed_data") & ~kv_malformed(F.col("_line")), F.lit("text"))
        .otherwise(F.lit("malformed"))
    )
    return staged.withColumn("format", fmt).drop("_line", "_pb_error")


def topic_format_census(log: DataFrame) -> DataFrame:
    """Messages and payload bytes per topic, partition and format."""
    return (
        classify_formats(log)
        .groupBy("topic", "partition", "format")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("long").alias("bytes"),
        )
    )


def reject_summary(decoded: DataFrame) -> DataFrame:
    """Per partition with rejects: how many, how many tombstones, first and last offset, total."""
    bad = F.col("error").isNotNull()
    out = decoded.groupBy("partition").agg(
        F.count(F.when(bad, 1)).alias("rejected"),
        F.count(F.when(bad & F.col("value").isNull(), 1)).alias("tombstones"),
        F.min(F.when(bad, F.col("offset"))).alias("first_offset"),
        F.max(F.when(bad, F.col("offset"))).alias("last_offset"),
        F.count(F.lit(1)).alias("total"),
    )
    return out.where(F.col("rejected") > 0)


ROUTE_COLUMNS = ["route", "partition", "offset", "key", "value", "name", "timestamp", "country", "job", "image"]


def route_by_format(log: DataFrame) -> DataFrame:
    """Routes each message of a text/JSON topic: ``person``, ``pair`` or ``reject``.

    A strict JSON person takes the ``person`` route; otherwise a line that
    splits into a key and value takes ``pair``; anything else (NULL values,
    lines of only colons) is a ``reject``. The literal null takes no route.
    """
    line = utf8_text(F.col("value"))
    staged = log.withColumn("_line", line).where(~is_null_literal(F.col("_line")))
    staged = staged.withColumn("_json", bind_json_object(F.col("_line"), PERSON_JSON_FIELDS, True))
    person = F.col("_json.error").isNull()
    pair = ~person & ~kv_malformed(F.col("_line"))
    route = F.when(person, F.lit("person")).when(pair, F.lit("pair")).otherwise(F.lit("reject"))
    staged = staged.withColumn("route", route)
    is_person = F.col("route") == "person"
    is_pair = F.col("route") == "pair"
    return staged.select(
        "route", "partition", "offset",
        F.when(is_pair, kv_key(F.col("_line"))).alias("key"),
        F.when(is_pair, kv_value(F.col("_line"))).alias("value"),
        *[F.when(is_person, F.col("_json")[f]).alias(f) for f in PERSON_JSON_FIELDS[1:]],
    )
