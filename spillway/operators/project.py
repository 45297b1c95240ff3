"""Projections, filters and renderings of decoded rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.functions import render
from spillway.records import EVENT_TABLE_COLUMNS, PEOPLE_TABLE_COLUMNS


def people_project(df: DataFrame) -> DataFrame:
    """name, timestamp, country, job, image; id is dropped, NULLs pass."""
    return df.select(*PEOPLE_TABLE_COLUMNS)


def event_project(df: DataFrame) -> DataFrame:
    """The first eight event fields; created_at is dropped."""
    return df.select(*EVENT_TABLE_COLUMNS)


def kv_project(df: DataFrame) -> DataFrame:
    """The key/value table's two columns from :func:`decode_kv` output."""
    return df.select(F.col("key_text").alias("key_column"), F.col("value_text").alias("value_column"))


def row_filter(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where the predicate is true; false or unknown rows are dropped."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def with_people_sentence(df: DataFrame, into: str = "line") -> DataFrame:
    return df.withColumn(into, render.people_sentence(F.col("name"), F.col("job")))


def with_people_received(df: DataFrame, into: str = "line") -> DataFrame:
    return df.withColumn(
        into,
        render.people_received(F.col("name"), F.col("timestamp"), F.col("country"), F.col("job"), F.col("image")),
    )


def with_event_received(df: DataFrame, into: str = "line") -> DataFrame:
    """Event line; ``created_at`` may be a timestamp or a raw ``struct<seconds, nanos>``."""
    created = df.schema["created_at"].dataType
    if created.typeName() == "struct":
        ts_text = F.when(
            F.col("created_at").isNotNull(),
            render.timestamp_text(F.col("created_at.seconds"), F.col("created_at.nanos")),
        )
    else:
        ts_text = render.timestamp_text_of(F.col("created_at"))
    return df.withColumn(
        into,
        render.event_received(
            F.col("event_store_id"), F.col("event_name"), F.col("item_number"), F.col("item_type"),
            F.col("user_id"), F.col("user_login"), F.col("node_code"), ts_text,
        ),
    )
