"""Publishing: offsets in a file-backed topic log, receipts, encodings."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spillway.functions.protobuf import from_protobuf_column
from spillway.plans import captures
from spillway.plans.publish import TopicDestination, publish_kv_lines, publish_protobuf
from spillway.records import EVENT_STORE, PEOPLE, PERSON_PROTO_COLUMNS
from spillway.sinks.topic_log import FileTopicLog, TopicWriterBusy
from spillway import storage


def _check_offsets(rows):
    per = {}
    for r in rows:
        per.setdefault(r.partition, []).append(r.offset)
    for offsets in per.values():
        assert sorted(offsets) == list(range(len(offsets)))


def test_append_numbers_each_partition_from_zero_and_continues(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    # Equal keys, NULL keys with equal values, a NULL value (tombstone) and empty bytes.
    rows = [("k1", "a"), ("k1", "b"), (None, "v"), (None, "v"), ("k2", None), ("", ""), ("k3", "x:y")] * 20
    df = spark.createDataFrame(rows, "key string, value string").repartition(5)
    out = log.append(df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")),
                     "text_log", 3)
    first = log.read(spark, "text_log").collect()
    assert len(first) == len(rows)
    _check_offsets(first)
    by_key = {}
    for r in first:
        by_key.setdefault(r.key, set()).add(r.partition)
    assert all(len(p) == 1 for k, p in by_key.items() if k is not None)
    assert {r.timestampType for r in first} == {1}
    assert out.count() == len(rows)
    log.append(df.limit(7).select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")),
               "text_log", 3)
    both = log.read(spark, "text_log").collect()
    assert len(both) == len(rows) + 7
    _check_offsets(both)


def test_one_writer_per_topic(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    marker = f"{log.topic_path('t')}/_writer.lock"
    assert storage.create_exclusive(spark, marker)
    try:
        with pytest.raises(TopicWriterBusy):
            log.append(spark.createDataFrame([(b"k", b"v")], "key binary, value binary"), "t", 2)
    finally:
        storage.remove_marker(spark, marker)


def test_receipts_point_at_the_published_bytes(spark, small_dir, workdir):
    dest = TopicDestination(log=FileTopicLog(f"{workdir}/topics"), num_partitions=3)
    outbox = spark.read.parquet(f"{small_dir}/event_outbox.parquet")
    receipts = publish_protobuf(outbox, EVENT_STORE, "event_store_out", dest, keep=["outbox_id"])
    rec = receipts.select("outbox_id", "partition", "offset", "value")
    stored = dest.log.read(spark, "event_store_out").select("partition", "offset", F.col("value").alias("stored"))
    joined = rec.join(stored, ["partition", "offset"])
    assert joined.count() == outbox.count() == rec.select("partition", "offset").distinct().count()
    assert joined.where(F.col("value") != F.col("stored")).count() == 0
    _check_offsets(rec.collect())


def test_published_people_decode_back_and_equal_rows_give_equal_bytes(spark, odd_dir):
    published = captures.people_protobuf_publish(spark, odd_dir)
    outbox = spark.read.parquet(f"{odd_dir}/people_outbox.parquet")
    back = published.join(outbox, "person_id").select(
        "person_id", "value", *PERSON_PROTO_COLUMNS, from_protobuf_column(F.col("value"), PEOPLE).alias("m")
    )
    for r in back.collect():
        assert r.m.error is None
        for c in PERSON_PROTO_COLUMNS:
            assert r.m[c] == (r[c] or "")
    per_content = back.groupBy(*PERSON_PROTO_COLUMNS).agg(F.countDistinct("value").alias("n"))
    assert per_content.where("n > 1").count() == 0


def test_event_roundtrip_flags_all_true(spark, odd_dir):
    out = captures.event_protobuf_roundtrip(spark, odd_dir)
    assert out.where("not same or not reencoded_equal").count() == 0


def test_kv_publish_refuses_its_input_topic(spark, workdir):
    dest = TopicDestination(log=FileTopicLog(f"{workdir}/topics"))
    df = spark.createDataFrame([("k", "v")], "key string, value string")
    with pytest.raises(ValueError):
        publish_kv_lines(df, "processed_data", "processed_data", dest)
    out = publish_kv_lines(spark.createDataFrame([(None, None), ("a", "b:c"), ("", "")], "key string, value string"),
                           "processed_data", "out", dest)
    assert sorted(bytes(r.value).decode() for r in out.collect()) == [":", "a:b:c", "null:null"]


def test_numbering_continues_across_arrow_batches_of_a_task(spark, workdir):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        log = FileTopicLog(f"{workdir}/topics")
        rows = spark.range(0, 500, numPartitions=3).select(
            (F.col("id") % 11).cast("string").cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value")
        )
        log.append(rows, "t", 4)
        stored = log.read(spark, "t").collect()
        assert len(stored) == 500
        _check_offsets(stored)
        assert sorted(bytes(r.value).decode() for r in stored) == sorted(str(i) for i in range(500))
    finally:
        spark.conf.set(key, old)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["", "a", "b", "ключ"])), st.one_of(st.none(), st.text(max_size=5))),
             min_size=1, max_size=60),
    st.integers(1, 5),
    st.integers(1, 4),
)
def test_append_property(spark, rows, partitions, tasks):
    log = FileTopicLog(f"{storage.work_dir(spark, 'append-property')}/topics")
    df = spark.createDataFrame(rows, "key string, value string").repartition(tasks).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )
    log.append(df, "t", partitions)
    stored = log.read(spark, "t").collect()
    assert len(stored) == len(rows)
    _check_offsets(stored)
    where = {}
    for r in stored:
        if r.key is not None:
            where.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 for p in where.values())
    assert all(0 <= r.partition < partitions for r in stored)
