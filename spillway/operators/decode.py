"""Envelope DataFrames to typed rows, for batch and streaming alike.

Each decoder keeps the columns that name a message (key, value, topic,
partition, offset) and adds the decoded fields plus an
``error`` column (NULL when the message decoded). What happens to malformed
messages is then a separate, explicit step:

* :func:`fail_on_error` stops the query at the first one, naming its topic,
  partition and offset;
* :func:`good_rows` / :func:`rejects` split the two outcomes, so a bad
  message never hides the good ones around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.functions.elements import holds_any_field, messages_inside
from spillway.functions.json_bind import bind_json_object, is_null_literal
from spillway.functions.protobuf import MessageType, decoded_schema, from_protobuf_column
from spillway.functions.text import kv_key, kv_malformed, kv_value, utf8_text
from spillway.records import EVENT_ONLY_FIELDS, EVENT_STORE, PEOPLE, PERSON_JSON_FIELDS

REJECT_COLUMNS = ["topic", "partition", "offset", "value", "error"]
# Envelope columns decoders keep: what names a message and its payload. The
# broker time is left out, so a decoded field may be called ``timestamp``.
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset"]


def _envelope_cols(df: DataFrame) -> list[str]:
    return [c for c in MESSAGE_COLUMNS if c in df.columns]


def decode_text(df: DataFrame) -> DataFrame:
    """Adds ``line``: the value as UTF-8, invalid bytes replaced."""
    return df.select(*_envelope_cols(df), utf8_text(F.col("value")).alias("line"))


def decode_kv(df: DataFrame) -> DataFrame:
    """Adds ``line``, ``key``, ``value_text`` and ``malformed``/``error``.

    A NULL value or a line made only of colons is malformed.
    """
    out = decode_text(df)
    bad = kv_malformed(F.col("line"))
    return out.select(
        *out.columns,
        kv_key(F.col("line")).alias("key_text"),
        kv_value(F.col("line")).alias("value_text"),
        bad.alias("malformed"),
        F.when(F.col("line").isNull(), F.lit("null value (tombstone)"))
        .when(bad, F.lit("line holds only ':'"))
        .alias("error"),
    )


def decode_json(df: DataFrame, fields: list[str] = PERSON_JSON_FIELDS, strict: bool = True) -> DataFrame:
    """Adds the JSON fields and ``error``; rows holding the literal null are dropped."""
    line = utf8_text(F.col("value"))
    staged = df.withColumn("_line", line).where(~is_null_literal(F.col("_line")))
    bound = bind_json_object(F.col("_line"), fields, strict)
    return staged.withColumn("_json", bound).select(
        *_envelope_cols(df), *[F.col("_json")[f].alias(f) for f in fields], F.col("_json.error").alias("error")
    )


def decode_protobuf(
    df: DataFrame, message: MessageType, fields: list[str] | None = None, raw_timestamps: bool = False
) -> DataFrame:
    """Adds the message's fields and ``error``.

    ``fields`` decodes only some top-level fields. The decode runs once per
    row in an Arrow-batched Python stage; filters on envelope columns should
    come before it.
    """
    names = [f.name for f in decoded_schema(message, raw_timestamps, fields).fields]
    msg = from_protobuf_column(F.col("value"), message, raw_timestamps, fields)
    return df.withColumn("_msg", msg).select(*_envelope_cols(df), *[F.col("_msg")[n].alias(n) for n in names])


def decode_batches(df: DataFrame, element: MessageType, number: int, label: int, label_name: str) -> DataFrame:
    """One row per message in the repeated field ``number`` of each value: its ``position``, fields and ``error``.

    A malformed message inside has an error and leaves its neighbours alone.
    A value that is malformed as a whole gives one row at position -1; a sound
    one without messages gives none. ``label_name`` is the value's text field
    ``label``.
    """
    split = df.withColumn("_batch", messages_inside(F.col("value"), element, number, label))
    whole = F.col("_batch.error")
    each = F.posexplode(F.coalesce("_batch.messages", F.array(F.lit(None)))).alias("position", "_message")
    rows = split.select(*_envelope_cols(df), F.col("_batch.label").alias(label_name), whole.alias("_whole"), each)
    names = [f.name for f in decoded_schema(element).fields if f.name != "error"]
    return rows.select(
        *_envelope_cols(df), F.when(F.col("_whole").isNull(), F.col("position")).otherwise(-1).alias("position"), label_name,
        *[F.col("_message")[n].alias(n) for n in names], F.coalesce("_whole", "_message.error").alias("error"),
    )


def split_events_from_people(df: DataFrame) -> DataFrame:
    """Decodes a people topic that also gets events: adds ``kind`` (event, person or NULL), structs of both and ``error``.

    An event decodes as a person without error. It is told by fields that only
    events have; numbers that neither type knows prove nothing.
    """
    event, person = (from_protobuf_column(F.col("value"), mt) for mt in (EVENT_STORE, PEOPLE))
    read = df.withColumns({"event": event, "person": person, "_telling": holds_any_field(F.col("value"), EVENT_ONLY_FIELDS)})
    is_event = F.col("event.error").isNull() & F.col("_telling")
    kind = F.when(is_event, "event").when(F.col("person.error").isNull(), "person")
    return read.select(*_envelope_cols(df), kind.alias("kind"), "event", "person", F.when(kind.isNull(), F.col("person.error")).alias("error"))


def malformed_message(topic: Column, partition: Column, offset: Column, error: Column) -> Column:
    return F.concat(
        F.lit("malformed message in topic "), F.coalesce(topic, F.lit("?")),
        F.lit(" partition "), F.coalesce(partition.cast("string"), F.lit("?")),
        F.lit(" offset "), F.coalesce(offset.cast("string"), F.lit("?")),
        F.lit(": "), F.coalesce(error, F.lit("")),
    )


def fail_on_error(df: DataFrame) -> DataFrame:
    """Rows pass through until one carries an error; that one fails the query.

    The check is a filter, so it cannot be pruned away with the error column.
    """
    check = F.when(
        F.col("error").isNotNull(),
        F.raise_error(malformed_message(F.col("topic"), F.col("partition"), F.col("offset"), F.col("error"))),
    ).otherwise(F.lit(True))
    return df.where(check)


def good_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("error").isNull())


def rejects(df: DataFrame) -> DataFrame:
    """``topic, partition, offset, value, error`` of each malformed message."""
    return df.where(F.col("error").isNotNull()).select(*REJECT_COLUMNS)


def first_error(df: DataFrame) -> str | None:
    """The description of one malformed message in ``df``, or None."""
    # One aggregate: a limit would look through a clean batch in several growing jobs.
    message = malformed_message(F.col("topic"), F.col("partition"), F.col("offset"), F.col("error"))
    return df.agg(F.min(F.when(F.col("error").isNotNull(), message))).first()[0]


class MalformedMessageError(RuntimeError):
    """A message could not be decoded and the job was told to stop."""
