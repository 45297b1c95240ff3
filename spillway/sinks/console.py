"""Printing records as lines on the standard output of the tasks that read them."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.session import ship_package

# Session setting naming the stream printed lines go to: stdout (default) or stderr.
STREAM_CONF = "spillway.console.stream"


def _printer(stream_name: str):
    def print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = sys.stderr if stream_name == "stderr" else sys.stdout
        for batch in batches:
            lines = batch.column(0).to_pylist()
            out.write("".join(("null" if s is None else s) + "\n" for s in lines))
            out.flush()
            yield pa.RecordBatch.from_arrays([pa.array([len(lines)], pa.int64())], names=["printed"])

    return print_batches


def print_lines(df: DataFrame, column: str = "line") -> int:
    """Print every value of ``column`` untruncated, one line each; NULL prints ``null``.

    Lines are written by the executor tasks in Arrow batches, so nothing
    passes through the driver but the count, which is returned.
    """
    spark = df.sparkSession
    ship_package(spark)
    stream_name = spark.conf.get(STREAM_CONF, "stdout")
    counts = df.select(F.col(column).cast("string")).mapInArrow(_printer(stream_name), "printed long")
    total = counts.agg(F.sum("printed")).collect()[0][0]
    return int(total or 0)
