"""Reports over topic logs and consumer-group commit histories.

All of them are aggregations whose output has one row per topic partition
(or per group and partition). Every aggregation is partial on the map side,
so a partition holding a third of all messages still spreads over all scan
tasks; counting distinct offsets first groups by the offset itself, which
spreads a busy partition over the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway import storage
from spillway.sources.topics import BROADCAST_PARTITIONS_LIMIT, last_commits, partition_bounds, resume_offsets


def _distinct_offsets(log: DataFrame) -> DataFrame:
    """``topic, partition, offset, copies``: one row per used position."""
    return log.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))


def partition_offset_ranges(log: DataFrame) -> DataFrame:
    """Per topic partition: offsets, messages, repeats, gaps and time range."""
    # One scan: first per position (spreads a busy partition), then per partition.
    per_offset = log.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    out = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("log_end"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )
    return out.select(
        "topic", "partition", "earliest", "log_end", "messages", "repeated_rows",
        (F.col("log_end") - F.col("earliest") - F.col("messages")).alias("skipped"),
        "first_time", "last_time",
    )


def latest_committed_offsets(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Each group's resume point per partition it committed, and whether it is usable."""
    last = last_commits(commits)
    bounds = partition_bounds(log)
    out = last.join(bounds, ["topic", "partition"], "left")
    usable = F.coalesce(F.col("committed").between(F.col("earliest"), F.col("log_end")), F.lit(False))
    return out.select("group_id", "topic", "partition", "committed", "committed_at", "commits", usable.alias("usable"))


# Offsets per block of the lag count; a group reads single offsets of one block only.
LAG_BLOCK = 1 << 16


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Messages each group still has to read in every partition of its topics.

    ``lag`` counts distinct offsets at or after the resume point, so skipped
    offsets do not count. The log is reduced once to counts of distinct
    offsets per block of ``LAG_BLOCK`` offsets (with each block's least and
    greatest offset); that small table is checkpointed and gives the
    partition bounds too. A group's lag is the sum of the blocks after its
    resume block plus the distinct offsets at or after the resume point
    inside that block, read from the log for those blocks only: each group
    touches one block, however many groups read a topic.
    """
    spark = log.sparkSession
    storage.checkpoint_root(spark)
    block = F.floor(F.col("offset") / F.lit(LAG_BLOCK)).cast("long")
    positions = log.select("topic", "partition", "offset").distinct()
    blocks = (
        positions.groupBy("topic", "partition", block.alias("block"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi"))
        .checkpoint(eager=True)
    )
    bounds = blocks.groupBy("topic", "partition").agg(
        F.min("lo").alias("earliest"), (F.max("hi") + 1).alias("log_end")
    )
    resume = resume_offsets(commits, log, bounds=bounds).select("group_id", "topic", "partition", "resume", "log_end")
    starts = resume.select(
        "group_id", "topic", "partition", "resume", F.floor(F.col("resume") / F.lit(LAG_BLOCK)).cast("long").alias("block")
    )
    small = starts.count() <= BROADCAST_PARTITIONS_LIMIT
    s = F.broadcast(starts) if small else starts
    # A running total from the end of each partition, with the groups' resume blocks as rows of their own.
    marks = blocks.select(F.lit(None).cast("string").alias("group_id"), "topic", "partition", "block", "n")
    marks = marks.unionByName(starts.select("group_id", "topic", "partition", "block", F.lit(0).cast("long").alias("n")))
    later = Window.partitionBy("topic", "partition").orderBy(F.desc("block")).rangeBetween(Window.unboundedPreceding, -1)
    whole_blocks = marks.withColumn("_after", F.sum("n").over(later)).where("group_id IS NOT NULL").drop("block", "n")
    in_block = (
        log.select("topic", "partition", "offset", block.alias("block"))
        .join(s, ["topic", "partition", "block"])
        .where(F.col("offset") >= F.col("resume"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.countDistinct("offset").alias("_head"))
    )
    keys = ["group_id", "topic", "partition"]
    out = resume.join(whole_blocks, keys, "left").join(in_block, keys, "left")
    lag = F.coalesce(F.col("_after"), F.lit(0)) + F.coalesce(F.col("_head"), F.lit(0))
    return out.select("group_id", "topic", "partition", "resume", "log_end", lag.cast("long").alias("lag"))


def producer_retries(log: DataFrame) -> DataFrame:
    """Per topic partition: messages a producer sent again at a later offset.

    Log rows repeated at one position count once. A payload is retried when
    the same key and value (NULL keys compare equal) occupy more than one
    offset of the partition; tombstones are not payloads and are left out.
    Payloads are compared by SHA-256 digests of key and value, so the
    shuffles carry 64 bytes per message instead of the payloads, and
    grouping on the payload spreads a busy key over the shuffle.
    """
    digests = log.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset",
        F.sha2(F.col("key"), 256).alias("_k"), F.sha2(F.col("value"), 256).alias("_v"),
    )
    positions = digests.dropDuplicates(["topic", "partition", "offset"])
    per_payload = positions.groupBy("topic", "partition", "_k", "_v").agg(F.count(F.lit(1)).alias("copies"))
    return per_payload.groupBy("topic", "partition").agg(
        F.sum("copies").alias("messages"),
        F.sum(F.col("copies") - 1).alias("retried_messages"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("retried_payloads"),
        F.max("copies").alias("max_copies"),
    )


def delivery_delay(decoded: DataFrame, event_time: str = "created_at", late_after_seconds: int = 3600) -> DataFrame:
    """Per partition: how long after their event time messages reached the log.

    ``decoded`` holds ``partition``, the broker ``timestamp`` and an event
    time column. Quantiles are approximate (``percentile_approx``), computed
    with partial aggregation like the other statistics.
    """
    delay = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col(event_time))) / F.lit(1_000_000.0)
    timed = decoded.where(F.col(event_time).isNotNull()).select("partition", delay.alias("delay"))
    return timed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late_events"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("ahead_of_broker"),
        F.min("delay").alias("min_delay_s"),
        F.percentile_approx("delay", 0.5).alias("p50_delay_s"),
        F.percentile_approx("delay", 0.99).alias("p99_delay_s"),
        F.max("delay").alias("max_delay_s"),
    )


# Buckets of the first top-k phase; each ranks only its own keys.
TOP_KEY_BUCKETS = 64


def hot_keys(log: DataFrame, top: int = 10) -> DataFrame:
    """Per topic, the ``top`` message keys holding the most messages.

    ``share`` is of all the topic's messages, those without a key included.
    Counting is a partial aggregate per
    (topic, key); the ranking runs in two phases: within hash buckets of
    keys, then over the bucket winners, so no task ranks all keys of a
    topic. Ties are broken by the key bytes.
    """
    keyed = log.where(F.col("key").isNotNull())
    per_key = keyed.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("partition").alias("partitions")
    )
    totals = log.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    order = [F.col("messages").desc(), F.col("key")]
    bucket = F.pmod(F.xxhash64("key"), F.lit(TOP_KEY_BUCKETS))
    first = per_key.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("topic", "_b").orderBy(*order))
    ).where(F.col("_r") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order))).where(
        F.col("rank") <= top
    )
    return ranked.join(F.broadcast(totals), "topic").select(
        "topic", "rank", F.make_valid_utf8(F.col("key").cast("string")).alias("key"), "messages",
        (F.col("messages") / F.col("_total")).alias("share"), "partitions",
    )


def name_variants(decoded: DataFrame, column: str = "event_name") -> DataFrame:
    """Spellings of one name that differ only in case, spaces or hyphens.

    The normal form is lower case with surrounding whitespace removed and
    runs of whitespace, hyphens or underscores turned into one underscore. One row per
    normal form: messages, the number of distinct raw spellings, and all of
    them, most frequent first.
    """
    raw = F.col(column)
    stripped = F.regexp_replace(F.lower(raw), r"^\s+|\s+$", "")
    norm = F.regexp_replace(stripped, r"[\s\-_]+", "_")
    per_spelling = decoded.where(raw.isNotNull()).groupBy(norm.alias("name"), raw.alias("spelling")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_spelling.groupBy("name").agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("spellings"),
        F.transform(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "spelling"))), lambda x: x["spelling"]).alias("variants"),
    )
