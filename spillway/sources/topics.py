"""Reading topics as envelope DataFrames, in batch or as a stream.

Two transports give the same envelope schema (Spark's Kafka source shape):

* a Kafka cluster, through Spark's ``kafka`` source (needs the connector jar);
* a file-backed topic log: Parquet files of envelope rows, either one
  capture file holding any partitions, or a log folder written by
  :class:`spillway.sinks.topic_log.FileTopicLog` with one ``partition=N``
  folder per partition.

Where a stream starts is a small per-partition table of start offsets
(earliest, latest as fixed at first start, or a consumer group's last
commit). It is joined to the messages, so it costs one broadcast of a table
with one row per topic partition.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway import storage
from spillway.records import ENVELOPE, ENVELOPE_COLUMNS

# Largest per-partition start table that is broadcast to the scan tasks;
# above it the start offsets are joined with a shuffle.
BROADCAST_PARTITIONS_LIMIT = 200_000

_GLOB_CHARS = set("*?[]{}\\")
# New files a file-log micro-batch takes at most, so a backlog is drained in
# bounded batches rather than one batch holding the whole log.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def stream_path(path: str) -> str:
    """The file stream source needs a folder or a glob; turn a file into a glob."""
    if path.endswith(".parquet") and not (_GLOB_CHARS & set(path)):
        head, name = path.rsplit("/", 1) if "/" in path else ("", path)
        glob = f"[{name[0]}]{name[1:]}"
        return f"{head}/{glob}" if head else glob
    return path


def _select_envelope(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(ENVELOPE[c].dataType) for c in ENVELOPE_COLUMNS])


@dataclass
class TopicSource:
    """One topic to read, and how.

    ``log_path`` selects the file transport; ``kafka`` (options such as
    ``{"kafka.bootstrap.servers": ...}``) selects Kafka. ``partitions``
    assigns a fixed set of partitions; otherwise every partition is read,
    including ones added while a stream runs. ``starting`` is ``earliest``,
    ``latest`` or ``committed`` (the group's last commit in ``commits``, a
    commit-history table, falling back to earliest), fixed at first start. On
    Kafka that needs the topic's number of partitions in ``partition_count``.
    ``min_partitions`` is the Kafka source's option of the same name; how a
    file log is split follows ``spark.sql.files.maxPartitionBytes``.
    """

    topic: str
    log_path: str | None = None
    kafka: dict | None = None
    partitions: list[int] | None = None
    starting: str = "earliest"
    group_id: str | None = None
    commits: DataFrame | None = None
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER
    max_offsets_per_trigger: int | None = None
    discovery_interval_ms: int = 10_000
    min_partitions: int | None = None
    partition_count: int | None = None
    extra: dict = field(default_factory=dict)

    # ---------------------------------------------------------------- batch
    def read(self, spark: SparkSession) -> DataFrame:
        """The whole topic as a batch DataFrame (envelope columns)."""
        if self.kafka is not None:
            df = spark.read.format("kafka").options(**self._kafka_options(streaming=False)).load()
        else:
            df = _select_envelope(spark.read.schema(ENVELOPE).parquet(self.log_path))
        return self._restrict(df)

    # --------------------------------------------------------------- stream
    def stream(self, spark: SparkSession, checkpoint: str | None = None) -> DataFrame:
        """The topic as a streaming DataFrame.

        ``checkpoint`` is the query's checkpoint folder; ``latest`` and
        ``committed`` keep the offsets of their first start in it, so a restart
        keeps the same start point.
        """
        if self.kafka is not None:
            df = spark.readStream.format("kafka").options(**self._kafka_options(streaming=True, checkpoint=checkpoint)).load()
            return self._restrict(df)
        reader = spark.readStream.schema(ENVELOPE)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        df = self._restrict(_select_envelope(reader.parquet(stream_path(self.log_path))))
        starts = self._start_offsets(spark, checkpoint)
        return df if starts is None else apply_start_offsets(df, starts)

    def log_to_read(self, spark: SparkSession, checkpoint: str | None = None) -> DataFrame | None:
        """Everything that the stream has read or has yet to read; None on Kafka, which delivers in offset order."""
        if self.kafka is not None:
            return None
        starts = self._start_offsets(spark, checkpoint)
        return self.read(spark) if starts is None else apply_start_offsets(self.read(spark), starts)

    # -------------------------------------------------------------- helpers
    def _restrict(self, df: DataFrame) -> DataFrame:
        df = df.where(F.col("topic") == self.topic)
        if self.partitions is not None:
            df = df.where(F.col("partition").isin(list(self.partitions)))
        return df

    def _start_offsets(self, spark: SparkSession, checkpoint: str | None) -> DataFrame | None:
        if self.starting == "earliest":
            return None
        if self.starting == "latest":
            if checkpoint is None:
                raise ValueError("starting='latest' needs the query's checkpoint folder")
            ends = partition_bounds(self.read(spark)).select("topic", "partition", F.col("log_end").alias("start"))
            return fixed_start_offsets(spark, ends, f"{checkpoint.rstrip('/')}/start_offsets")
        if self.starting == "committed":
            if self.commits is None or self.group_id is None:
                raise ValueError("starting='committed' needs group_id and a commit history")
            resumed = resume_offsets(self.commits, self.read(spark), self.group_id).select(
                "topic", "partition", F.col("resume").alias("start")
            )
            return resumed if checkpoint is None else fixed_start_offsets(spark, resumed, f"{checkpoint.rstrip('/')}/start_offsets")
        raise ValueError(f"unknown starting position {self.starting!r}")

    def _kafka_options(self, streaming: bool, checkpoint: str | None = None) -> dict:
        opts = dict(self.kafka or {})
        if self.partitions is not None:
            opts["assign"] = json.dumps({self.topic: list(self.partitions)})
        else:
            opts["subscribe"] = self.topic
            # New partitions are seen whenever metadata is refreshed.
            opts.setdefault("kafka.metadata.max.age.ms", str(self.discovery_interval_ms))
        if self.group_id:
            opts.setdefault("groupIdPrefix", self.group_id)
        if self.starting == "committed":
            partitions = self.partitions if self.partitions is not None else range(self.partition_count or 0)
            if self.commits is None or self.group_id is None or not len(partitions):
                raise ValueError("starting='committed' on Kafka needs group_id, a commit history and partition_count")
            opts["startingOffsets"] = kafka_offsets_json(self.commits, self.group_id, self.topic, partitions)
        elif self.starting == "latest" and not streaming:
            raise ValueError("a batch read cannot start at the latest offset")
        else:
            opts.setdefault("startingOffsets", self.starting)
        if not streaming:
            opts.setdefault("endingOffsets", "latest")
        opts.setdefault("failOnDataLoss", "true")
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        if self.max_offsets_per_trigger and streaming:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        opts.update(self.extra)
        return opts


def kafka_offsets_json(commits: DataFrame, group_id: str, topic: str, partitions: Iterable[int]) -> str:
    """``startingOffsets`` JSON that names every partition; -2, the earliest offset, where the group has no commit."""
    latest = last_commits(commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    rows = latest.select("partition", "committed").collect()  # one row per partition
    committed = {r["partition"]: int(r["committed"]) for r in rows}
    return json.dumps({topic: {str(p): committed.get(p, -2) for p in partitions}})


def _broadcast_if_small(starts: DataFrame) -> DataFrame:
    n = starts.count()
    return F.broadcast(starts) if n <= BROADCAST_PARTITIONS_LIMIT else starts


def apply_start_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's start offset.

    ``starts`` has ``topic, partition, start``; partitions missing from it
    are read from their first offset.
    """
    s = starts.select(
        F.col("topic").alias("_s_topic"), F.col("partition").alias("_s_partition"), F.col("start").alias("_s_start")
    )
    joined = messages.join(
        _broadcast_if_small(s),
        (messages["topic"] == s["_s_topic"]) & (messages["partition"] == s["_s_partition"]),
        "left",
    )
    return joined.where(F.col("_s_start").isNull() | (F.col("offset") >= F.col("_s_start"))).select(*ENVELOPE_COLUMNS)


def partition_bounds(log: DataFrame) -> DataFrame:
    """``topic, partition, earliest, log_end`` of each partition in a log."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("log_end")
    )


def fixed_start_offsets(spark: SparkSession, starts: DataFrame, path: str) -> DataFrame:
    """Start offsets as they were at first start, kept at ``path``.

    A write that a crash cut short is written again; of offsets kept twice the
    smaller one counts, which skips nothing.
    """
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        starts.coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path).groupBy("topic", "partition").agg(F.min("start").alias("start"))


def last_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per group, topic and partition.

    Latest by ``committed_at``, equal times broken by the larger offset; a
    rewind is a commit like any other. Adds the number of commit rows.
    """
    # max over (committed_at, offset) is a plain aggregate: partial results
    # are combined map-side, so a busy partition costs no sort.
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "offset")).alias("_last"), F.count(F.lit(1)).alias("commits")
    )
    return latest.select(
        "group_id", "topic", "partition",
        F.col("_last.offset").alias("committed"), F.col("_last.committed_at").alias("committed_at"), "commits",
    )


def resume_offsets(
    commits: DataFrame, log: DataFrame, group_id: str | None = None, bounds: DataFrame | None = None
) -> DataFrame:
    """Where each group resumes in every partition of the topics it reads.

    One row per group, topic and partition present in the log for each
    (group, topic) that occurs in the commits: ``committed`` and ``usable``
    from the last commit, ``resume`` = the commit when it lies within
    ``[earliest, log_end]``, else the partition's earliest offset.
    ``bounds`` may pass partition bounds already computed from ``log``.
    """
    if group_id is not None:
        commits = commits.where(F.col("group_id") == group_id)
    if bounds is None:
        bounds = partition_bounds(log)
    pairs = commits.select("group_id", "topic").distinct()
    last = last_commits(commits)
    grid = pairs.join(bounds, "topic")
    out = grid.join(last, ["group_id", "topic", "partition"], "left")
    usable = F.col("committed").isNotNull() & F.col("committed").between(F.col("earliest"), F.col("log_end"))
    return out.select(
        "group_id", "topic", "partition", "earliest", "log_end", "committed", "committed_at",
        F.coalesce("commits", F.lit(0)).alias("commits"),
        usable.alias("usable"),
        F.when(usable, F.col("committed")).otherwise(F.col("earliest")).alias("resume"),
    )
