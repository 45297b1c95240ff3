"""Erasing one user from topics that carry events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway import storage
from spillway.functions.elements import without_messages
from spillway.operators.decode import decode_protobuf, good_rows
from spillway.records import BATCH_EVENTS_FIELD, BATCH_ID_FIELD, EVENT_STORE

PLACE = ["topic", "partition", "offset"]
# Most bytes of message keys that are broadcast.
BROADCAST_KEYS_LIMIT = 64 << 20


def places_of_user(log: DataFrame, user_id: int) -> DataFrame:
    """Where the user's messages lie: events of that ``user_id``, and whatever shares a key with one of them.

    So the user's tombstones and malformed messages are found too. Empty and
    missing keys name nobody. Payloads are decoded once; the search by key reads
    keys and places only.
    """
    storage.checkpoint_root(log.sparkSession)
    # The time is read too: one out of range makes a message malformed.
    events = good_rows(decode_protobuf(log, EVENT_STORE, fields=["user_id", "created_at"])).where(F.col("user_id") == user_id).select("key", *PLACE).checkpoint()
    keys = events.where("length(key) > 0").select("key").distinct()
    if (keys.agg(F.sum(F.length("key"))).first()[0] or 0) <= BROADCAST_KEYS_LIMIT:
        keys = F.broadcast(keys)
    return events.select(*PLACE).union(log.join(keys, "key", "left_semi").select(*PLACE)).distinct()


def without_places(log: DataFrame, places: DataFrame) -> DataFrame:
    """The messages that lie elsewhere, once each."""
    return log.join(places, PLACE, "left_anti").dropDuplicates(PLACE)


def without_user_in_batches(log: DataFrame, user_id: int) -> DataFrame:
    """Event batches, once each, without the user's events; adds ``cut``, their number, and ``error``, why a batch was not searched."""
    searched = without_messages(F.col("value"), EVENT_STORE, BATCH_EVENTS_FIELD, BATCH_ID_FIELD, "user_id", user_id)
    cleaned = log.dropDuplicates(PLACE).withColumn("_left", searched)
    return cleaned.withColumns({"value": F.coalesce("_left.value", "value"), "cut": F.col("_left.cut"), "error": F.col("_left.error")}).drop("_left")
