"""Sessions: a user's events without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``user_id, session_start, session_end, events`` per session.

    An event more than the gap after the user's one before it starts a new
    session. Events without a user (NULL or 0) or without ``created_at`` belong
    to none. Events of one gap-long stretch of time always share a session, so
    they are counted first: what is then put in order for a user grows with the
    time covered, not with the number of events.
    """
    gap = gap_minutes * 60_000_000
    timed = events.where("user_id <> 0 AND created_at IS NOT NULL").select("user_id", F.unix_micros("created_at").alias("at"))
    stretch = F.col("at") - F.pmod("at", F.lit(gap))
    parts = timed.groupBy("user_id", stretch.alias("stretch")).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("at").alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    starts = F.when(F.col("first") - F.lag("last").over(in_order) <= gap, 0).otherwise(1)
    numbered = parts.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"), F.sum("n").alias("events")
    ).drop("session")
