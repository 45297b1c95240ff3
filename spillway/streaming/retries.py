"""Leaving out messages that their producer has already sent a short while ago.

Times of messages are not in order, so each partition has a clock: the latest
time among its messages so far. Of equal messages the last one has the latest
clock, so one row per message, with its last clock, is all that has to be
remembered, and only while a retry of it could still count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway import storage

PARTITION = ["topic", "partition"]
REMEMBERED = "topic string, partition int, message binary, clock long"


def _identity(key: str, value: str):
    """Equal for equal keys and values only: both are hashed by themselves, and NULL differs from empty."""
    hashes = [F.coalesce(F.sha2(column, 256), F.lit("none")) for column in (key, value)]
    return F.unhex(F.sha2(F.concat_ws(" ", *hashes), 256))


@dataclass
class RecentMessages:
    """The messages of the last ``seconds`` by partition, kept in ``path`` as they were after each round.

    Rounds are numbered one after another and bring each partition's next messages,
    once each. A round that failed can be run again, also with more messages than
    before: it starts from what the round before it left.
    """

    path: str
    seconds: int = 3600

    def marked(self, batch: DataFrame, number: int) -> DataFrame:
        """The messages of a round with ``clock``, in microseconds, and ``retry``, beside what is remembered, which has no ``offset``."""
        spark, before = batch.sparkSession, f"{self.path}/round={number - 1}"
        known = spark.read.schema(REMEMBERED).parquet(before) if storage.exists(spark, before) else spark.createDataFrame([], REMEMBERED)
        known = known.groupBy(*PARTITION, "message").agg(F.max("clock").alias("clock"))
        new = batch.withColumns({"message": _identity("key", "value"), "clock": F.unix_micros("timestamp")})
        so_far = Window.partitionBy(*PARTITION).orderBy(F.asc_nulls_first("offset"))
        equal = Window.partitionBy(*PARTITION, "message").orderBy(F.asc_nulls_first("offset"))
        clock = F.when(F.col("offset").isNull(), F.col("clock")).otherwise(F.max("clock").over(so_far))
        both = new.unionByName(known, allowMissingColumns=True).withColumn("clock", clock)
        since = F.col("clock") - F.lag("clock").over(equal)
        return both.withColumn("retry", F.coalesce(since <= self.seconds * 1_000_000, F.lit(False)))

    def remember(self, marked: DataFrame, number: int) -> None:
        """Keep what later rounds need of :meth:`marked`, and forget the rest."""
        self.needed_later(marked).write.mode("append").parquet(f"{self.path}/round={number}")

    def needed_later(self, marked: DataFrame) -> DataFrame:
        """The last clock of each message that can still have a retry; older ones are left out before messages are grouped."""
        now = marked.groupBy(*PARTITION).agg(F.max("clock").alias("_now"))  # one row per partition
        recent = marked.join(F.broadcast(now), PARTITION).where(F.col("clock") >= F.col("_now") - self.seconds * 1_000_000)
        return recent.groupBy(*PARTITION, "message").agg(F.max("clock").alias("clock"))
