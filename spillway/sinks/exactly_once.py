"""A table that takes each message once, however often a batch is retried.

Rows are keyed by their topic position ``(topic, partition, offset)``.
Each micro-batch is written into its own ``_batch=<query>-<id>`` folder, named
by the streaming query's id, which restarts keep, and the batch's, with dynamic
partition overwrite: Spark's file commit makes the folder appear whole, and
a replayed batch (after a failed write or a restart on the same
checkpoint) replaces its own earlier output instead of adding to it.
Inside a batch, repeated copies of a position are reduced to one; across
batches, positions already stored are left out by an anti-join against the
stored keys of the batch's partitions and offset ranges. Files are sorted
by position, and the ranges are also given to the scan as a filter, so
Parquet row-group statistics skip stored data outside them.
Producer retries sit at new offsets and stay separate rows: nothing is
deduplicated by value.

A stream leaves many small files. :meth:`PositionKeyedTable.merge_files` writes
their rows into few large ones, in new ``_batch`` folders, and then puts a list
in place that names the new folders and those they stand for. Readers and
writers go by these lists, so they see the old files or the new ones. Old
folders are not removed: readers may still be at work in them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway import storage
from spillway.operators.compaction import dealt_to_files

POSITION = ["topic", "partition", "offset"]
BATCH_COLUMN = "_batch"
# Largest per-partition offset-range table broadcast to the anti-join.
BROADCAST_RANGES_LIMIT = 200_000
# Most ranges spelled out in the scan filter; beyond it one overall range is used.
SCAN_FILTER_RANGES = 256
# Folder of the lists that merges leave, and how merged folders' names begin.
MERGES, MERGED = "_merges", "merged-"


def _batch_name(spark: SparkSession, batch_id: int) -> str:
    """The batch's name among those of all queries that write to a table."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId') or 'batch'}-{int(batch_id)}"


@dataclass
class PositionKeyedTable:
    """``within`` tells apart the rows that one message gives; ``filed_by`` names columns whose values get folders."""

    path: str
    key: tuple = tuple(POSITION)
    within: tuple = ()
    filed_by: tuple = ()

    def reads_per_batch(self, spark: SparkSession) -> int:
        """How often :meth:`write_batch` reads a batch: for its rows and, once the table has some, for its offset ranges."""
        return 1 + storage.exists(spark, self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        batch = df.dropDuplicates([*self.key, *self.within])
        name, merges = _batch_name(spark, batch_id), self._merges(spark)
        if name in merges:  # its rows are in merged files now, and its old folder is no longer read
            name = f"{name}-after-{max(merges.values())}"
        if storage.exists(spark, self.path):
            batch = self._without_stored(spark, batch, name)
        (
            batch.withColumn(BATCH_COLUMN, F.lit(name))
            .sortWithinPartitions(*self.key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.filed_by, BATCH_COLUMN)
            .parquet(self.path)
        )

    def _without_stored(self, spark: SparkSession, batch: DataFrame, name: str) -> DataFrame:
        t, p, o = self.key
        ranges = batch.groupBy(t, p).agg(F.min(o).alias("_lo"), F.max(o).alias("_hi"))
        ranges = ranges.select(F.col(t).alias("_t"), F.col(p).alias("_p"), "_lo", "_hi")
        schema = T.StructType(batch.schema.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
        stored = self._files(spark, schema).where(F.col(BATCH_COLUMN) != name).select(t, p, o)
        # One row per topic partition of the batch; fetch at most a short list.
        spans = ranges.limit(SCAN_FILTER_RANGES + 1).collect()
        if not spans:
            return batch
        if len(spans) <= SCAN_FILTER_RANGES:
            # Spelled out, the ranges are exact: no need to find them again for a join.
            cond = None
            for r in spans:
                c = (F.col(t) == r["_t"]) & (F.col(p) == r["_p"]) & F.col(o).between(r["_lo"], r["_hi"])
                cond = c if cond is None else cond | c
            stored = stored.where(cond)
        else:
            lo, hi, n = ranges.agg(F.min("_lo"), F.max("_hi"), F.count(F.lit(1))).collect()[0]
            stored = stored.where(F.col(o).between(lo, hi))
            if n <= BROADCAST_RANGES_LIMIT:
                ranges = F.broadcast(ranges)
            stored = stored.join(
                ranges, (stored[t] == ranges["_t"]) & (stored[p] == ranges["_p"]) & stored[o].between(ranges["_lo"], ranges["_hi"])
            ).select(t, p, o)
        return batch.join(stored, list(self.key), "left_anti")

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The stored rows; pass ``schema`` when no batch may have written rows yet."""
        if schema is not None:
            schema = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
        return self._files(spark, schema).drop(BATCH_COLUMN)

    def _merges(self, spark: SparkSession) -> dict[str, int]:
        """Every folder that a merge replaced or wrote, with the merge's number, negative where the folder is to be read."""
        if not storage.exists(spark, f"{self.path}/{MERGES}"):
            return {}
        lists = spark.read.schema("folder string, live boolean, merge int").parquet(f"{self.path}/{MERGES}")
        return {r.folder: -r.merge if r.live else r.merge for r in lists.orderBy("merge").collect()}

    def _live(self, spark: SparkSession, merges: dict[str, int]) -> list[str]:
        """Names of the folders to read, from a listing made after ``merges`` was read."""
        names = [n.removeprefix(f"{BATCH_COLUMN}=") for n in storage.names_in(spark, self.path) if n.startswith(f"{BATCH_COLUMN}=")]
        return [n for n in names if merges.get(n, 1 if n.startswith(MERGED) else -1) < 0]

    def _files(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        live = [] if self.filed_by or self.within else self._live(spark, self._merges(spark))
        if not live:
            return reader.parquet(self.path)
        return reader.option("basePath", self.path).parquet(*[f"{self.path}/{BATCH_COLUMN}={n}" for n in live])

    def merge_files(self, spark: SparkSession, rows_per_file: int = 100_000) -> int:
        """Merge the files of all batches since the last merge; returns how many folders were replaced.

        New files hold at most ``rows_per_file`` rows and at least half as many, but
        for the last one, which the next merge takes up again. Full files are
        never written again. Loading and reading may go on meanwhile. A merge that
        fails, or that another one overtakes, changes nothing for readers.
        """
        if self.filed_by or self.within:
            raise ValueError("only tables with one row per message and no folders of their own can be merged")
        merges = self._merges(spark)
        small = [n for n in self._live(spark, merges) if not (n.startswith(MERGED) and n.endswith("-full"))]
        if len(small) < 2:
            return 0
        number, name = max(map(abs, merges.values()), default=0) + 1, f"{MERGED}{uuid.uuid4().hex}"
        old = spark.read.option("basePath", self.path).parquet(*[f"{self.path}/{BATCH_COLUMN}={n}" for n in small]).drop(BATCH_COLUMN)
        dealt, files = dealt_to_files(old, list(self.key), rows_per_file)
        folder = F.when(F.col("_file") == files - 1, f"{name}-rest").otherwise(f"{name}-full")
        new = dealt.repartitionById(files, F.col("_file")).withColumn(BATCH_COLUMN, folder).drop("_file")
        new.sortWithinPartitions(BATCH_COLUMN, *self.key).write.mode("append").partitionBy(BATCH_COLUMN).parquet(self.path)

        written = [f"{name}-rest"] + [f"{name}-full"] * (files > 1)
        changes = spark.createDataFrame([(n, False) for n in small] + [(n, True) for n in written], "folder string, live boolean")
        unfinished = f"{self.path}/_merging-{uuid.uuid4().hex}"
        changes.coalesce(1).write.parquet(unfinished)
        storage.move_into_place(spark, unfinished, f"{self.path}/{MERGES}/merge={number}")
        return len(small)
