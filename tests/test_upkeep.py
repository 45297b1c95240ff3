"""Recovering, splitting, widening, archiving and checking topics, each against a plain version of its rule."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spillway.operators.reconcile import table_differences
from spillway.plans import captures, jobs, upkeep
from spillway.records import ENVELOPE_COLUMNS
from spillway.sinks.exactly_once import PositionKeyedTable
from spillway.sinks.topic_log import FileTopicLog
from spillway.streaming import runner
from tests import wire
from tests.conftest import CAPTURES, DATA_ROOT, as_multiset, normalise


def top_level(payload):
    """(number, wire type, value's bytes) of each field of a sound payload; raises for others."""
    i = 0
    while i < len(payload):
        tag, start = wire._varint32(payload, i)
        number, kind = tag >> 3, tag & 7
        if number == 0 or kind == 4:
            raise wire.Malformed
        i = wire._skip(payload, start, number, kind)
        yield number, kind, bytes(payload[wire._varint32(payload, start)[1] if kind == 2 else start : i])


def rows_of(df):
    return [tuple(normalise(v) for v in row) for row in df.collect()]


@pytest.fixture(params=CAPTURES)
def folder(request):
    return f"{DATA_ROOT}/{request.param}"


def test_misrouted_events(spark, folder):
    only_events = {(5, 0), (7, 0), (6, 2), (8, 2), (9, 2)}
    want = Counter()
    for row in captures.read_topic(spark, folder, "people_protobuf").collect():
        event = wire.decode_event(row.value)
        if event and only_events & {field[:2] for field in top_level(row.value)}:
            want[row.partition, row.offset, *event] += 1
    assert as_multiset(upkeep.misrouted_event_recovery(spark, folder).collect()) == want


def test_every_message_is_an_event_or_a_person_but_not_both(spark, folder):
    from spillway.operators.decode import split_events_from_people

    topic = captures.read_topic(spark, folder, "people_protobuf")
    kinds = Counter(r.kind for r in split_events_from_people(topic).collect())
    assert kinds["event"] + kinds["person"] == captures.people_protobuf_to_table(spark, folder).where("error IS NULL").count()


def batch_rows(row):
    place, batch_id, events = (row.partition, row.offset), "", []
    try:
        for number, kind, value in top_level(row.value):
            if (number, kind) == (1, 2):
                batch_id = value.decode()
            elif (number, kind) == (2, 2):
                events.append(wire.decode_event(value))
    except (TypeError, wire.Malformed, UnicodeDecodeError):
        return [(*place, -1, None, *[None] * 9, True)]
    return [(*place, k, batch_id, *(event or [None] * 9), event is None) for k, event in enumerate(events)]


def test_events_of_batches(spark, folder):
    log = {(r.partition, r.offset): r for r in upkeep._batch_source(folder).read(spark).collect()}
    want = Counter(own for row in log.values() for own in batch_rows(row))
    found = rows_of(upkeep.event_batch_ingest(spark, folder))
    assert Counter((*row[:-1], row[-1] is not None) for row in found) == want
    assert {row[-1] for row in found if row[-1] is not None} - {""}


def test_a_wider_topic_keeps_the_order_of_each_key(spark, folder, workdir):
    source = captures.read_topic(spark, folder, "event_store")
    log = FileTopicLog(workdir)
    found = [tuple(r) for r in log.copy(source, "wide", 24).collect()]
    sent = {(r.partition, r.offset): r for r in source.collect()}
    assert sorted(f[:2] for f in found) == sorted(sent)

    ends, partitions_of, last = defaultdict(list), defaultdict(set), {}
    for source_partition, source_offset, partition, offset in sorted(found, key=lambda f: (f[2], f[3])):
        ends[partition].append(offset)
        key = sent[source_partition, source_offset].key
        if key is not None:
            partitions_of[bytes(key)].add(partition)
            assert last.get((bytes(key), source_partition), -1) < source_offset
            last[bytes(key), source_partition] = source_offset
    assert all(offsets == list(range(len(offsets))) for offsets in ends.values()) and set(ends) <= set(range(24))
    assert all(len(partitions) == 1 for partitions in partitions_of.values())

    copied = {(r.partition, r.offset): r for r in log.read(spark, "wide").collect()}
    for source_partition, source_offset, *place in found:
        assert all(copied[tuple(place)][c] == sent[source_partition, source_offset][c] for c in ("key", "value", "timestamp"))
    with pytest.raises(ValueError):
        log.copy(source, "wide", 24)
    with pytest.raises(ValueError):
        upkeep.topic_repartition(spark, folder, "event_store")


def test_messages_of_a_busy_key_go_to_many_tasks(spark, workdir):
    rows = spark.range(40_000).select(
        F.lit(b"busy").alias("key"), F.lit(None).cast("binary").alias("value"), F.lit("t").alias("topic"), (F.col("id") % 3).cast("int").alias("partition"),
        F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    log, setting = FileTopicLog(workdir), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, False)  # so few rows would else end in one task
    try:
        found = log.copy(rows.union(rows.where("offset < 50")), "wide", 8)
    finally:
        spark.conf.unset(setting)
    assert found.count() == 40_000 and found.select("partition").distinct().count() == 1
    assert found.where("source_offset % 3 <> source_partition").count() == 0
    per_file = log.read(spark, "wide").groupBy(F.input_file_name()).count().collect()
    assert len(per_file) > 1 and max(r["count"] for r in per_file) < 30_000


class FailsOnce(PositionKeyedTable):
    """Writes the first batch, then reports a failure, as a lost connection would."""

    failed = False

    def write_batch(self, df, batch_id):
        super().write_batch(df, batch_id)
        if not self.failed:
            self.failed = True
            raise OSError("made-up failure after the write")


def test_archive_survives_failures_restarts_and_replays(spark, small_dir, workdir):
    log, topics = FileTopicLog(f"{workdir}/topics"), ["event_store", "people_protobuf"]
    halves = [captures.read_topic(spark, small_dir, t).withColumn("half", F.col("offset") % 2) for t in topics]
    archive = FailsOnce(f"{workdir}/archive", filed_by=jobs.ARCHIVE_FOLDERS)

    def run(checkpoint):
        opts = jobs.JobOptions(checkpoint=f"{workdir}/{checkpoint}", trigger=runner.AVAILABLE_NOW, retry_backoff_seconds=0)
        runner.drain(jobs.archive_topics(spark, [log.source(t) for t in topics], archive, opts))
        return as_multiset(archive.read(spark).select(*ENVELOPE_COLUMNS, "day").collect())

    def expected(rows):
        return Counter({(*row[:7], row[5].date()): 1 for df in rows for row in rows_of(df.select(*ENVELOPE_COLUMNS))})

    for topic, half in zip(topics, halves):
        log.mirror(half.where("half = 1"), topic)
    assert run("first") == expected([h.where("half = 1") for h in halves]) and archive.failed
    for topic, half in zip(topics, halves):
        log.mirror(half.where("half = 0"), topic)
    everything = expected(halves)
    assert run("first") == everything
    assert run("fresh") == everything


def test_archive_caches_only_batches_that_are_read_twice(spark, small_dir, workdir):
    cached = []

    class Archive(PositionKeyedTable):
        def write_batch(self, df, batch_id):
            cached.append("InMemoryRelation" in df._jdf.queryExecution().withCachedData().toString())
            super().write_batch(df, batch_id)

    log, archive = FileTopicLog(f"{workdir}/topics"), Archive(f"{workdir}/archive", filed_by=jobs.ARCHIVE_FOLDERS)
    for half in (0, 1):
        log.mirror(captures.read_topic(spark, small_dir, "event_store").where(F.col("offset") % 2 == half), "event_store")
        opts = jobs.JobOptions(checkpoint=f"{workdir}/checkpoint", trigger=runner.AVAILABLE_NOW)
        runner.drain(jobs.archive_topics(spark, [log.source("event_store")], archive, opts))
    assert cached == [False, True]


def test_archive_of_all_topics(spark, folder):
    logs = [captures.read_topic(spark, folder, t) for t in captures.TOPIC_TABLES] + [upkeep._batch_source(folder).read(spark)]
    want = {(*row[:7], row[5].date()) for log in logs for row in rows_of(log)}
    assert as_multiset(upkeep.topic_archive(spark, folder).collect()) == Counter(want)


def test_table_differences(spark):
    draw = random.Random(8)
    value = lambda: draw.choice(["a", "A", "", None])
    messages = [(value(), draw.choice([0, 1, None]), 0, i) for i in range(60)]
    table = [(value(), draw.choice([0, 1, None])) for _ in range(50)]
    columns = ["name", "number"]
    sent = spark.createDataFrame(messages + messages[:9], "name string, number int, partition int, offset long")
    found = table_differences(sent, spark.createDataFrame(table, "name string, number int"), columns).collect()
    in_topic, in_table = Counter(m[:2] for m in messages), Counter(table)
    want = {(*k, in_topic[k], in_table[k]) for k in in_topic | in_table if in_topic[k] != in_table[k]}
    assert as_multiset(found) == Counter(want)
    assert sum(r.in_topic - r.in_table for r in found) == len(messages) - len(table)
