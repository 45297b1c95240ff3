"""Relational tables through Spark's JDBC writer.

Plain inserts: one row per record, no upsert and no deduplication. Spark
creates a missing table and binds columns by name. Each executor task sends
``batch_size`` rows per round trip and commits its partition in one
transaction; ``max_connections`` caps how many tasks write at once.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Rows per JDBC batch, and how often a failed write is tried again.
DEFAULT_BATCH_SIZE = 1000
DEFAULT_MAX_RETRIES = 5


@dataclass
class JdbcTable:
    """A target table; ``properties`` carries driver, user and password."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    batch_size: int = DEFAULT_BATCH_SIZE
    max_connections: int | None = None
    create_column_types: str | None = None

    def append(self, df: DataFrame) -> None:
        if self.max_connections:
            df = df.coalesce(self.max_connections)
        writer = df.write.mode("append").option("batchsize", str(self.batch_size))
        if self.create_column_types:
            writer = writer.option("createTableColumnTypes", self.create_column_types)
        writer.jdbc(self.url, self.table, properties=self.properties)

    def read(self, spark: SparkSession, **split) -> DataFrame:
        """The table's rows, in one task unless ``split`` has Spark's column, lowerBound, upperBound and numPartitions."""
        # Predicates are evaluated by Spark: some databases cannot compare long text columns.
        props = dict(self.properties, pushDownPredicate="false")
        return spark.read.jdbc(self.url, self.table, properties=props, **split)


def with_retries(
    write: Callable[..., None],
    max_retries: int = DEFAULT_MAX_RETRIES,
    backoff_seconds: float = 0.2,
    retry_if: Callable[[BaseException], bool] = lambda e: True,
) -> Callable[..., None]:
    """``write`` tried up to ``1 + max_retries`` times; the last error is raised.

    Retrying a partly committed write can insert some rows twice: delivery
    is at least once, as with any plain insert.
    """

    def run(*args, **kwargs) -> None:
        attempt = 0
        while True:
            try:
                write(*args, **kwargs)
                return
            except Exception as exc:
                if attempt >= max_retries or not retry_if(exc):
                    raise
                attempt += 1
                time.sleep(backoff_seconds * attempt)

    return run
