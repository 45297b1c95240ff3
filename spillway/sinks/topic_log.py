"""Publishing messages: to a file-backed topic log, or to Kafka.

A file-backed topic log keeps one folder per topic and, inside it, one
``partition=N`` folder per partition of Parquet files in the envelope shape.
:meth:`FileTopicLog.append` plays the broker's part: it picks each
message's partition from its key (or its value when there is no key), gives
it the next offset of that partition and stamps the append time. One writer
per topic is enforced with a marker file.

Offsets are assigned without funnelling a partition through one task and
without shuffling payloads: each scan task numbers its own rows per log
partition (in arrival order, vectorised per Arrow batch), each task's count
per partition feeds a tiny prefix sum that gives the task its first offset,
and a broadcast join of those firsts places every row.
"""

from __future__ import annotations

import datetime as _dt
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway import storage
from spillway.session import ship_package
from spillway.records import ENVELOPE, ENVELOPE_COLUMNS
from spillway.sources.topics import TopicSource, partition_bounds

# Append time is stamped by the log, like a broker's LogAppendTime.
LOG_APPEND_TIME = 1
# Largest (partition, task) count table that is broadcast to the numbering step.
BROADCAST_COUNTS_LIMIT = 1_000_000


def _number_within_task(batches):
    """Adds ``_n``: each row's index among the rows of its log partition in
    this task, counting across the task's Arrow batches in arrival order."""
    counters: dict[int, int] = {}
    for batch in batches:
        parts = batch.column(batch.schema.get_field_index("partition")).to_numpy(zero_copy_only=False)
        local = np.empty(len(parts), dtype=np.int64)
        if len(parts):
            order = np.argsort(parts, kind="stable")
            uniq, starts, counts = np.unique(parts[order], return_index=True, return_counts=True)
            base = np.array([counters.get(int(u), 0) for u in uniq], dtype=np.int64)
            local[order] = np.arange(len(parts)) - np.repeat(starts, counts) + np.repeat(base, counts)
            for u, b, c in zip(uniq.tolist(), base.tolist(), counts.tolist()):
                counters[u] = b + c
        yield batch.append_column("_n", pa.array(local, pa.int64()))


def _once_and_numbered(batches):
    """Rows sorted by their place in another log, without those that repeat it, numbered by :func:`_number_within_task`."""

    def once():
        last = None
        for batch in batches:
            if not len(batch):
                continue
            place = np.stack([batch["source_partition"].to_numpy(), batch["source_offset"].to_numpy()])
            new = np.ones(len(batch), bool)
            new[1:] = (place[:, 1:] != place[:, :-1]).any(axis=0)
            new[0] = last is None or (place[:, 0] != last).any()
            last = place[:, -1].copy()
            yield batch.filter(pa.array(new))

    return _number_within_task(once())


def _with_offsets(numbered: DataFrame, few_counts: bool, ends: DataFrame | None = None) -> DataFrame:
    """Rows numbered within their task (``_task``, ``_n``) with their ``offset``: tasks follow each other in order.

    ``few_counts`` tells that the table with one row per partition and task can be
    broadcast. ``ends`` has the next free offset of partitions that already hold messages.
    """
    counts = numbered.groupBy("partition", "_task").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("_base", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    if ends is not None:
        bases = bases.join(ends.select("partition", F.col("log_end").alias("_end")), "partition", "left")
    else:
        bases = bases.withColumn("_end", F.lit(0).cast("long"))
    bases = bases.select("partition", "_task", (F.col("_base") + F.coalesce("_end", F.lit(0))).alias("_first"))
    if few_counts:
        bases = F.broadcast(bases)
    return numbered.join(bases, ["partition", "_task"]).withColumn("offset", F.col("_first") + F.col("_n")).drop("_task", "_n", "_first")


def place_in_order(rows: DataFrame) -> DataFrame:
    """``rows`` once each, with an ``offset``: 0, 1, 2 and so on in each ``partition``, in the order of their source.

    ``source_partition`` and ``source_offset`` name a row; rows that repeat one are
    left out. Rows are dealt to tasks by ranges of partition and source position,
    so a partition that holds most rows still goes to many tasks.
    """
    spark, order = rows.sparkSession, ["partition", "source_partition", "source_offset"]
    ship_package(spark)
    storage.checkpoint_root(spark)
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_task", F.spark_partition_id())
    numbered = ranged.mapInArrow(_once_and_numbered, T.StructType([*ranged.schema.fields, T.StructField("_n", T.LongType())]))
    # A range of partitions shares at most its first one with the task before: no more counts than partitions and tasks.
    return _with_offsets(numbered.checkpoint(), few_counts=True)


class TopicWriterBusy(RuntimeError):
    """Another writer holds the topic."""


class FileTopicLog:
    """A folder of topic logs; see the module notes for the layout."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def topic_path(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def source(self, topic: str, **options) -> TopicSource:
        return TopicSource(topic=topic, log_path=self.topic_path(topic), **options)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        if not storage.exists(spark, self.topic_path(topic)):
            return spark.createDataFrame([], ENVELOPE)
        return self.source(topic).read(spark)

    def _lock(self, spark: SparkSession, topic: str) -> str:
        marker = f"{self.topic_path(topic)}/_writer.lock"
        if not storage.create_exclusive(spark, marker):
            raise TopicWriterBusy(f"topic {topic} already has a writer; if that one has died, remove {marker}")
        return marker

    def append(self, df: DataFrame, topic: str, num_partitions: int, keep: list[str] | tuple = ()) -> DataFrame:
        """Append ``key``/``value`` rows; returns them with their positions.

        The result has the envelope columns plus the ``keep`` columns of the
        input (such as an outbox id), so callers can report where each
        record landed. Rows with equal keys share a partition.
        """
        spark = df.sparkSession
        marker = self._lock(spark, topic)
        try:
            existing = storage.any_match(spark, f"{self.topic_path(topic)}/partition=*")
            now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            tagged = df.select(
                F.col("key").cast("binary").alias("key"),
                F.col("value").cast("binary").alias("value"),
                *keep,
                F.pmod(F.xxhash64(F.coalesce(F.col("key").cast("binary"), F.col("value").cast("binary"))), F.lit(num_partitions))
                .cast("int")
                .alias("partition"),
                F.spark_partition_id().alias("_task"),
            )
            # Number rows inside each (log partition, scan task) within the
            # task itself: rows of a task arrive in order, so no shuffle of
            # the payloads is needed.
            ship_package(spark)
            out_schema = T.StructType(tagged.schema.fields + [T.StructField("_n", T.LongType())])
            numbered = tagged.mapInArrow(_number_within_task, out_schema)
            # Task ids and the numbering must not change on recomputation:
            # cut the lineage once, into the shared checkpoint folder.
            storage.checkpoint_root(spark)
            numbered = numbered.checkpoint(eager=True)
            ends = partition_bounds(self.read(spark, topic)) if existing else None
            # At most one row per log partition and scan task: bounded without counting.
            few_counts = num_partitions * numbered.rdd.getNumPartitions() <= BROADCAST_COUNTS_LIMIT
            positioned = _with_offsets(numbered, few_counts, ends).select(
                "key", "value", F.lit(topic).alias("topic"), "partition", "offset",
                F.lit(now).cast("timestamp").alias("timestamp"),
                F.lit(LOG_APPEND_TIME).alias("timestampType"),
                *keep,
            )
            positioned.select(*ENVELOPE_COLUMNS).write.mode("append").partitionBy("partition").parquet(
                self.topic_path(topic)
            )
            return positioned
        finally:
            storage.remove_marker(spark, marker)

    def copy(self, envelope: DataFrame, topic: str, num_partitions: int) -> DataFrame:
        """Copy the messages of another log into the new, empty ``topic`` with ``num_partitions`` partitions.

        Each position is copied once, with its key, value and times. Equal keys
        share a partition, where messages from one source partition keep their
        order, however many tasks they go through; messages without key are
        spread. Returns
        ``source_partition, source_offset, partition, offset`` of every message.
        """
        spark = envelope.sparkSession
        marker = self._lock(spark, topic)
        try:
            if storage.any_match(spark, f"{self.topic_path(topic)}/partition=*"):
                raise ValueError(f"topic {topic} already holds messages")
            tagged = envelope.select(
                "key", "value", "timestamp", "timestampType",
                F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                F.pmod(F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key")), F.lit(num_partitions)).cast("int").alias("partition"),
            )
            placed = place_in_order(tagged).withColumn("topic", F.lit(topic))
            placed.select(*ENVELOPE_COLUMNS).write.mode("append").partitionBy("partition").parquet(self.topic_path(topic))
            return placed.select("source_partition", "source_offset", "partition", "offset")
        finally:
            storage.remove_marker(spark, marker)

    def publish(self, envelope: DataFrame, topic: str) -> None:
        """Write messages with their partitions and offsets as the new ``topic``, which appears at once when it is whole."""
        spark, written = envelope.sparkSession, f"{self.root}/_unfinished-{uuid.uuid4().hex}"
        envelope.select(*ENVELOPE_COLUMNS).withColumn("topic", F.lit(topic)).write.partitionBy("partition").parquet(written)
        storage.move_into_place(spark, written, self.topic_path(topic))

    def mirror(self, envelope: DataFrame, topic: str) -> None:
        """Copy envelope rows of ``topic`` as they are, keeping partitions and offsets."""
        spark = envelope.sparkSession
        marker = self._lock(spark, topic)
        try:
            envelope.where(F.col("topic") == topic).select(*ENVELOPE_COLUMNS).write.mode("append").partitionBy(
                "partition"
            ).parquet(self.topic_path(topic))
        finally:
            storage.remove_marker(spark, marker)


def publish_kafka(df: DataFrame, topic: str, kafka_options: dict, acks: str = "all") -> None:
    """Publish ``key``/``value`` rows to a Kafka topic (needs the connector jar)."""
    opts = dict(kafka_options)
    opts.setdefault("kafka.acks", acks)
    df.select(F.col("key").cast("binary"), F.col("value").cast("binary")).write.format("kafka").options(
        **opts
    ).option("topic", topic).save()


def kafka_receipts(spark: SparkSession, kafka_options: dict, topic: str, before: str) -> DataFrame:
    """Positions of messages published since ``before`` (a ``startingOffsets`` JSON).

    Kafka's sink reports no positions, so the written range is read back.
    Exact only while this is the topic's single writer.
    """
    return (
        spark.read.format("kafka")
        .options(**kafka_options)
        .option("subscribe", topic)
        .option("startingOffsets", before)
        .option("endingOffsets", "latest")
        .load()
        .select(*ENVELOPE_COLUMNS)
    )
