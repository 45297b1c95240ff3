"""Running streaming queries whose micro-batches go through ``foreachBatch``.

Progress lives in the query's checkpoint folder: a restart on the same
folder reads only messages whose batch was not committed, and a fresh
folder starts over. A batch is committed only after its handler returns,
so a failed write or a stopped job leaves the batch to be replayed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spillway import storage
from spillway.session import ship_package

# Waiting rows are flushed at least this often.
DEFAULT_TRIGGER = "200 milliseconds"
# Drain what is there now, in as many micro-batches as the source allows, then stop.
AVAILABLE_NOW = "available_now"

BatchHandler = Callable[[DataFrame, int], None]
Writer = Callable[[DataFrame], None]


def start(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    name: str | None = None,
) -> StreamingQuery:
    # Handlers create Arrow UDFs in the stream's own thread; ship the package
    # to the executors now, from the thread that owns the session.
    ship_package(stream.sparkSession)
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        w = w.queryName(name)
    if trigger == AVAILABLE_NOW:
        w = w.trigger(availableNow=True)
    elif trigger == "once":
        w = w.trigger(once=True)
    else:
        w = w.trigger(processingTime=trigger)
    return w.start()


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``available_now`` query to finish; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


@dataclass
class ParquetTable:
    """An append-only Parquet table; with a ``schema``, it can be read before any rows were written."""

    path: str
    schema: T.StructType | str | None = None

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """The rows appended so far; ``schema`` stands in for the table's own."""
        schema = schema or self.schema
        if schema is None:
            return spark.read.parquet(self.path)
        if not storage.exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)


COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("leader_epoch", T.IntegerType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


@dataclass
class GroupCommits:
    """A consumer group's commit history, in the shape of a broker's offsets log.

    Each processed micro-batch adds one commit per partition it touched: the
    next offset the group would read. The files of a log are not read in offset
    order, so the positions read so far are kept beside the history, and a
    commit never passes a message that is still unread.
    """

    path: str
    group_id: str

    def commit(self, batch: DataFrame, batch_id: int, log: DataFrame | None = None) -> None:
        """Record the batch; ``log`` is what the stream reads in all, None if it comes in offset order."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        key = ["topic", "partition"]
        ends = batch.groupBy(*key).agg((F.max("offset") + 1).alias("offset"))
        if log is not None:
            batch.select(*key, "offset").write.mode("append").parquet(f"{self.path}_read")
            read = batch.sparkSession.read.parquet(f"{self.path}_read")
            unread = log.select(*key, "offset").join(read, [*key, "offset"], "left_anti").groupBy(*key).agg(F.min("offset").alias("unread"))
            reached = read.groupBy(*key).agg((F.max("offset") + 1).alias("end"))
            ends = ends.select(*key).join(reached, key).join(unread, key, "left").select(*key, F.least("end", "unread").alias("offset"))
        ends.select(
            F.lit(self.group_id).alias("group_id"), "topic", "partition", "offset",
            F.lit(None).cast("int").alias("leader_epoch"),
            F.lit(f"batch {batch_id}").alias("metadata"),
            F.lit(now).cast("timestamp").alias("committed_at"),
        ).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if not storage.exists(spark, self.path):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        return spark.read.schema(COMMIT_SCHEMA).parquet(self.path)
