"""Making topics and tables smaller: the last message of each key, and few large files for many small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway import storage

# Most blocks of offsets whose files are broadcast to the rows.
BROADCAST_BLOCKS_LIMIT = 1_000_000


def last_per_key(log: DataFrame) -> DataFrame:
    """The messages that a compacted topic keeps, once each, at their old offsets.

    Each partition is compacted by itself. Of equal keys the message with the
    greatest offset stays, and none if that one is a tombstone. Messages without
    key all stay. Only keys and offsets are grouped, so a busy key is reduced
    before anything is sent; messages then meet the offsets that stay.
    """
    place = ["topic", "partition", "offset"]
    last = log.where("key IS NOT NULL").groupBy("topic", "partition", "key").agg(F.max("offset").alias("offset"))
    marked = log.join(last.select(*place, F.lit(True).alias("_last")), place, "left")
    kept = marked.where(F.col("key").isNull() | (F.col("_last") & F.col("value").isNotNull()))
    return kept.dropDuplicates(place).select(log.columns)


def dealt_to_files(rows: DataFrame, key: list[str], rows_per_file: int) -> tuple[DataFrame, int]:
    """``rows`` with a ``_file``, 0, 1, 2 and so on in order of position, and the number of files.

    ``key`` names topic, partition and offset, which occur once. Files get between a
    half of ``rows_per_file`` and all of it; only the last one can get less. Blocks
    of offsets that hold at most a quarter of a file are counted, and a block goes
    where the rows before it end, so only counts are put in order.
    """
    if rows_per_file < 4:
        raise ValueError("a file needs room for at least 4 rows")
    storage.checkpoint_root(rows.sparkSession)
    quarter, (topic, partition, offset) = rows_per_file // 4, key
    placed = rows.withColumn("_block", F.expr(f"`{offset}` div {quarter}"))
    # Kept, as both sums below start from these counts.
    blocks = placed.groupBy(topic, partition, "_block").agg(F.count("*").alias("_rows")).checkpoint()
    running = F.sum("_rows").over(Window.partitionBy(topic, partition).orderBy("_block")) - F.col("_rows")
    earlier = blocks.groupBy(topic, partition).agg(F.sum("_rows").alias("_all"))  # one row per topic partition
    earlier = earlier.select(topic, partition, (F.sum("_all").over(Window.orderBy(topic, partition)) - F.col("_all")).alias("_earlier"))
    ahead = blocks.withColumn("_running", running).join(earlier, [topic, partition])
    files = ahead.select(topic, partition, "_block", F.expr(f"int((_running + _earlier) div {3 * quarter})").alias("_file")).checkpoint()
    last, count = files.agg(F.max("_file"), F.count("*")).first()
    if count <= BROADCAST_BLOCKS_LIMIT:
        files = F.broadcast(files)
    return placed.join(files, [topic, partition, "_block"]).drop("_block"), (last or 0) + 1
