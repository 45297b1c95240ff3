"""Bringing a consumer group up to date in rounds of bounded size, in offset order.

A file-backed log gives its messages file by file, in any order. Here the
backlog is put in order once, by a shuffle that spreads a busy partition over
tasks, and filed by round; each round then reads only its own files. A round's
messages are delivered before they are committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway import storage
from spillway.records import ENVELOPE_COLUMNS
from spillway.sinks.topic_log import place_in_order
from spillway.sources.topics import TopicSource
from spillway.streaming.runner import GroupCommits


def catch_up(
    spark: SparkSession, source: TopicSource, commits: GroupCommits, deliver: Callable[[DataFrame, int], None], per_round: int = 2_000
) -> DataFrame:
    """Deliver what the group of ``source`` has not read, at most ``per_round`` messages of each partition at a time.

    ``source`` starts at the group's commits and at those of earlier runs in
    ``commits``, so a run that stopped goes on where its last commit is, and
    counts its rounds on. Messages that the log repeats come once. Returns the
    rounds of this run by partition: first_offset, last_offset, messages and
    committed, the next offset to read.
    """
    path, earlier = storage.work_dir(spark, "catch-up"), commits.read(spark)
    done, committed = earlier.agg(F.max(F.regexp_extract("metadata", r"batch (\d+)", 1).cast("int")), F.count("*")).first()
    done = done or 0
    if committed or source.commits is not None:
        start = {"starting": "committed", "commits": _history(source, earlier)}
    else:  # nothing to look up in the log
        start = {"starting": "earliest"}
    # Start offsets are kept in the folder: each step below would otherwise read the log once more to find them.
    waiting = TopicSource(**{**vars(source), **start}).log_to_read(spark, path)
    rows = waiting.withColumnsRenamed({"offset": "source_offset"}).withColumn("source_partition", F.col("partition"))
    placed = place_in_order(rows).withColumn("round", (F.expr(f"offset div {per_round}") + done + 1).cast("int"))
    placed.drop("offset", "source_partition").withColumnRenamed("source_offset", "offset").write.partitionBy("round").parquet(f"{path}/rounds")

    filed = spark.read.schema(placed.select(*ENVELOPE_COLUMNS, "round").schema).parquet(f"{path}/rounds")
    # One row per partition and round, for the commits too.
    rounds = filed.groupBy("topic", "partition", "round").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count("*").alias("messages"), (F.max("offset") + 1).alias("committed"),
    ).checkpoint()
    last = rounds.agg(F.max("round")).first()[0] or 0
    for n in range(done + 1, last + 1):
        deliver(spark.read.schema(placed.select(*ENVELOPE_COLUMNS).schema).parquet(f"{path}/rounds/round={n}"), n)
        commits.commit(rounds.where(F.col("round") == n).select("topic", "partition", F.col("last_offset").alias("offset")), n)
    return rounds.drop("topic")


def _history(source: TopicSource, earlier: DataFrame) -> DataFrame:
    columns = ["group_id", "topic", "partition", "offset", "committed_at"]
    return earlier.select(*columns) if source.commits is None else source.commits.select(*columns).union(earlier.select(*columns))
