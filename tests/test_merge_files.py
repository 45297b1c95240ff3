"""Merging the files of a table that a stream loads, while it is read and loaded."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spillway import storage
from spillway.operators.compaction import dealt_to_files
from spillway.sinks import exactly_once
from spillway.sinks.exactly_once import PositionKeyedTable
from tests.conftest import as_multiset

KEY = ["topic", "partition", "offset"]


def batch(spark, start, stop):
    """Made-up rows; offsets have gaps and partition 0 holds most of them."""
    rows = spark.range(start, stop).select(
        F.lit("t").alias("topic"), F.when(F.col("id") % 10 == 0, 1).otherwise(0).alias("partition"),
        (F.col("id") * 3 + F.col("id") % 2).alias("offset"), F.concat(F.lit("row "), F.col("id")).alias("text"),
    )
    return rows


def sizes(table, spark):
    return sorted(r["count"] for r in table.read(spark).groupBy(F.col("_metadata.file_name")).count().collect())


def test_files_are_merged_while_the_table_is_in_use(spark, workdir):
    table = PositionKeyedTable(f"{workdir}/table")
    for n in range(10):
        table.write_batch(batch(spark, n * 50, n * 50 + 50), n)
    want, before = as_multiset(batch(spark, 0, 500).collect()), table.read(spark)
    assert table.merge_files(spark, 100) == 10
    assert as_multiset(table.read(spark).collect()) == want
    assert as_multiset(before.collect()) == want  # who was reading goes on with the old files
    merged = sizes(table, spark)
    assert max(merged) <= 100 and sum(n < 50 for n in merged) <= 1 and len(merged) < 10

    table.write_batch(batch(spark, 450, 500), 9)  # written again after the merge: adds nothing
    assert as_multiset(table.read(spark).collect()) == want
    table.write_batch(batch(spark, 440, 560), 9)  # and only what is new, however often
    table.write_batch(batch(spark, 440, 560), 9)
    table.write_batch(batch(spark, 560, 700), 10)
    want = as_multiset(batch(spark, 0, 700).collect())
    assert as_multiset(table.read(spark).collect()) == want
    assert table.merge_files(spark, 100) == 3  # two batches and the short file
    assert as_multiset(table.read(spark).collect()) == want
    merged = sizes(table, spark)
    assert max(merged) <= 100 and sum(n < 50 for n in merged) <= 1
    assert table.merge_files(spark, 100) == 0


def test_a_merge_that_fails_changes_nothing(spark, workdir, monkeypatch):
    table = PositionKeyedTable(f"{workdir}/table")
    for n in range(3):
        table.write_batch(batch(spark, n * 50, n * 50 + 50), n)

    def lost(*_):
        raise OSError("made-up failure after the new files were written")

    want = as_multiset(batch(spark, 0, 150).collect())
    with monkeypatch.context() as patch:
        patch.setattr(storage, "move_into_place", lost)
        with pytest.raises(OSError):
            table.merge_files(spark, 60)
    assert as_multiset(table.read(spark).collect()) == want
    table.write_batch(batch(spark, 100, 150), 2)
    assert as_multiset(table.read(spark).collect()) == want
    assert table.merge_files(spark, 60) == 3
    assert as_multiset(table.read(spark).collect()) == want


@pytest.mark.parametrize("limit", [4, 7, 64, 10_000])
def test_file_sizes(spark, limit):
    dealt, files = dealt_to_files(batch(spark, 0, 900), KEY, limit)
    found = Counter(r["_file"] for r in dealt.collect())
    assert sum(found.values()) == 900 and sorted(found) == list(range(files))
    quarter = limit // 4
    assert max(found.values()) <= limit and all(found[n] >= 2 * quarter for n in range(files - 1))


@pytest.fixture()
def counted(spark):
    """Lets rows through and counts them, each time they are read."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count(text):
        seen.add(1)
        return True

    return seen, lambda rows: rows.where(count("text"))


def test_rows_are_counted_in_one_pass(spark, workdir, counted):
    seen, through = counted
    batch(spark, 0, 900).write.parquet(workdir)
    dealt_to_files(through(spark.read.parquet(workdir)), KEY, 64)
    assert seen.value == 900


@pytest.mark.parametrize("listed", [256, 1])
def test_a_batch_is_read_for_its_ranges_and_its_rows(spark, workdir, counted, monkeypatch, listed):
    monkeypatch.setattr(exactly_once, "SCAN_FILTER_RANGES", listed)
    (seen, through), table = counted, PositionKeyedTable(f"{workdir}/table")
    odd = spark.createDataFrame([("t", None, 5, "no partition"), (None, 0, 5, "no topic"), ("t", 7, None, "no offset")], "topic string, partition int, offset long, text string")
    table.write_batch(batch(spark, 0, 100).union(odd), 0)
    table.write_batch(through(batch(spark, 50, 150).union(odd)), 1)
    assert listed == 1 or seen.value == 2 * 103
    # Rows without a full position are equal to no stored one.
    assert as_multiset(table.read(spark).collect()) == as_multiset(batch(spark, 0, 150).union(odd).union(odd).collect())


def test_tables_with_several_rows_per_message_are_refused(spark, workdir):
    with pytest.raises(ValueError):
        PositionKeyedTable(workdir, within=("position",)).merge_files(spark)
