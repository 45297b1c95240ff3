"""Checking a loaded table against the topic that it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_differences(messages: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that the table holds more or less often than the topic: ``columns``, in_topic, in_table.

    ``messages`` has partition, offset and the columns of each decoded message; a
    position counts once, however often the log repeats it. Both sides are added
    up together, so nothing is joined and each side is reduced before it is sent.
    Nulls equal each other.
    """
    sent = messages.select(*columns, "partition", "offset", F.lit(0).cast("long").alias("rows"))
    stored = table.select(*columns, F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), F.lit(1).cast("long").alias("rows"))
    once = sent.union(stored).groupBy(*columns, "partition", "offset").agg(F.sum("rows").alias("rows"))
    counted = once.groupBy(*columns).agg(F.count("offset").alias("in_topic"), F.sum("rows").alias("in_table"))
    return counted.where("in_topic <> in_table")
