"""Streaming jobs over small topic logs built here, with odd rows: a
tombstone, an undecodable payload, a repeated log row and a producer retry."""

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spillway.functions.protobuf import to_protobuf_column
from spillway.plans import jobs
from spillway.records import ENVELOPE, EVENT_STORE, PEOPLE
from spillway.sinks.exactly_once import PositionKeyedTable
from spillway.sinks.topic_log import FileTopicLog
from spillway.streaming import runner
from spillway.streaming.runner import GroupCommits, ParquetTable

T0 = datetime.datetime(2026, 3, 2)


def _events(spark, rows):
    """Envelope rows of event messages: (partition, offset, event_name or raw bytes or None)."""
    people = spark.createDataFrame(
        [(p, o, n if isinstance(n, str) else None, n if isinstance(n, bytes) else None, n is None) for p, o, n in rows],
        "partition int, offset bigint, name string, raw binary, tomb boolean",
    )
    value = F.when(F.col("tomb"), F.lit(None).cast("binary")).when(F.col("raw").isNotNull(), F.col("raw")).otherwise(
        to_protobuf_column(F.struct(F.col("name").alias("event_name"), F.lit(7).alias("user_id")), EVENT_STORE)
    )
    return people.select(
        F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit("event_store").alias("topic"),
        "partition", "offset", F.lit(T0).alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def _opts(workdir, **kw):
    kw.setdefault("on_error", "skip")
    return jobs.JobOptions(checkpoint=f"{workdir}/checkpoint", trigger=runner.AVAILABLE_NOW, **kw)


def _ingest(spark, log, workdir, table, **kw):
    opts = _opts(workdir, **kw)
    runner.drain(jobs.event_protobuf_ingest(spark, log.source("event_store"), table.append, opts))


# Made up for the test: a tombstone, a corrupt payload and a repeated log row.
# Made up for the test: a tombstone, a corrupt payload and a repeated log row.
FIRST = [(0, 0, "a"), (0, 1, None), (0, 2, b"\x00bad"), (1, 0, "b"), (1, 0, "b")]
SECOND = [(0, 3, "c"), (1, 1, "b"), (2, 0, "d")]  # a producer retry of 'b', and a new partition


def test_restart_reads_only_new_messages(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    table = ParquetTable(f"{workdir}/out")
    log.mirror(_events(spark, FIRST), "event_store")
    _ingest(spark, log, workdir, table)
    assert sorted(r.event_name for r in table.read(spark).collect()) == ["a", "b", "b"]
    log.mirror(_events(spark, SECOND), "event_store")
    _ingest(spark, log, workdir, table)
    assert sorted(r.event_name for r in table.read(spark).collect()) == ["a", "b", "b", "b", "c", "d"]
    # nothing left: a third run adds nothing
    _ingest(spark, log, workdir, table)
    assert table.read(spark).count() == 6


def test_fresh_checkpoint_replays_everything(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    table = ParquetTable(f"{workdir}/out")
    log.mirror(_events(spark, FIRST), "event_store")
    _ingest(spark, log, workdir, table)
    _ingest(spark, log, f"{workdir}/again", table)
    assert table.read(spark).count() == 6


def test_fail_policy_names_the_message_and_commits_nothing(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    table = ParquetTable(f"{workdir}/out")
    log.mirror(_events(spark, FIRST), "event_store")
    with pytest.raises(Exception, match=r"topic event_store partition 0 offset (1|2)"):
        _ingest(spark, log, workdir, table, on_error="fail")
    assert table.read(spark, ENVELOPE).count() == 0


def test_skip_policy_sets_rejects_aside(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    table, rejects = ParquetTable(f"{workdir}/out"), ParquetTable(f"{workdir}/rejects")
    log.mirror(_events(spark, FIRST), "event_store")
    _ingest(spark, log, workdir, table, rejects=rejects.append)
    bad = {(r.partition, r.offset): r for r in rejects.read(spark).collect()}
    assert set(bad) == {(0, 1), (0, 2)}
    assert bad[(0, 1)].value is None and bad[(0, 2)].error
    assert table.read(spark).count() + len(bad) == len(FIRST)


class FlakyWriter:
    """A sink whose first ``failures`` calls raise."""

    def __init__(self, target, failures):
        self.target, self.failures, self.calls = target, failures, 0

    def __call__(self, df):
        self.calls += 1
        if self.calls <= self.failures:
            raise IOError(f"write failed (attempt {self.calls})")
        self.target(df)


@pytest.mark.parametrize("failures", [5, 6])
def test_writes_are_retried_five_times(spark, workdir, failures):
    log = FileTopicLog(f"{workdir}/topics")
    table = ParquetTable(f"{workdir}/out")
    log.mirror(_events(spark, FIRST), "event_store")
    flaky = FlakyWriter(table.append, failures)
    opts = _opts(workdir, retry_backoff_seconds=0.0)
    query = jobs.event_protobuf_ingest(spark, log.source("event_store"), flaky, opts)
    if failures <= 5:
        runner.drain(query)
        assert table.read(spark).count() == 3
    else:
        with pytest.raises(Exception, match="write failed"):
            runner.drain(query)
    assert flaky.calls == min(failures + 1, 6)


class WriteThenFail(PositionKeyedTable):
    """A table whose first batch write lands and is then reported as failed."""

    failed = False

    def write_batch(self, df, batch_id):
        super().write_batch(df, batch_id)
        if not self.failed:
            self.failed = True
            raise IOError("connection lost after the write")


def test_exactly_once_table_survives_failures_and_restarts(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    table = WriteThenFail(f"{workdir}/exact")
    log.mirror(_events(spark, FIRST), "event_store")
    opts = _opts(workdir, retry_backoff_seconds=0.0)
    runner.drain(jobs.event_exactly_once(spark, log.source("event_store"), table, opts))
    assert table.failed
    # A restart on the same checkpoint, then new messages and a log row delivered again.
    runner.drain(jobs.event_exactly_once(spark, log.source("event_store"), table, opts))
    log.mirror(_events(spark, SECOND + [(0, 0, "a")]), "event_store")
    runner.drain(jobs.event_exactly_once(spark, log.source("event_store"), table, opts))
    positions = [(r.partition, r.offset) for r in table.read(spark).collect()]
    assert sorted(positions) == [(0, 0), (0, 3), (1, 0), (1, 1), (2, 0)]


def _copy_run(spark, source, workdir, commits=None):
    copy = ParquetTable(f"{workdir}/copy")

    def handle(batch, batch_id):
        copy.append(batch)
        if commits is not None:
            commits.commit(batch, batch_id)

    runner.drain(runner.start(source.stream(spark, f"{workdir}/checkpoint"), handle, f"{workdir}/checkpoint",
                              runner.AVAILABLE_NOW))
    return copy.read(spark, ENVELOPE)


def test_new_partitions_are_discovered_and_assignment_is_kept(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    log.mirror(_events(spark, FIRST), "event_store")
    everything = log.source("event_store")
    assigned = log.source("event_store", partitions=[0, 2])
    _copy_run(spark, everything, f"{workdir}/all")
    _copy_run(spark, assigned, f"{workdir}/some")
    log.mirror(_events(spark, SECOND), "event_store")
    all_rows = _copy_run(spark, everything, f"{workdir}/all")
    some_rows = _copy_run(spark, assigned, f"{workdir}/some")
    assert all_rows.count() == len(FIRST) + len(SECOND)
    assert sorted((r.partition, r.offset) for r in some_rows.collect()) == [(0, 0), (0, 1), (0, 2), (0, 3), (2, 0)]


def test_latest_start_returns_only_appended_rows_and_survives_restart(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    log.mirror(_events(spark, FIRST), "event_store")
    latest = log.source("event_store", starting="latest")
    assert _copy_run(spark, latest, workdir).count() == 0
    log.mirror(_events(spark, SECOND), "event_store")
    got = sorted((r.partition, r.offset) for r in _copy_run(spark, latest, workdir).collect())
    assert got == [(0, 3), (1, 1), (2, 0)]


def test_resume_from_committed_offsets_and_commit_progress(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    log.mirror(_events(spark, FIRST + SECOND), "event_store")
    history = spark.createDataFrame(
        [("g", "event_store", 0, 2, T0), ("g", "event_store", 0, 1, T0 - datetime.timedelta(hours=1)),
         ("g", "event_store", 1, 99, T0), ("other", "event_store", 2, 1, T0)],
        "group_id string, topic string, partition int, offset bigint, committed_at timestamp",
    )
    commits = GroupCommits(f"{workdir}/commits", "g")
    source = log.source("event_store", starting="committed", group_id="g", commits=history)
    got = sorted((r.partition, r.offset) for r in _copy_run(spark, source, workdir, commits).collect())
    # partition 0 resumes at 2; partition 1's commit lies past the end; partition 2 has none
    assert got == [(0, 2), (0, 3), (1, 0), (1, 0), (1, 1), (2, 0)]
    done = {(r.partition, r.offset) for r in commits.read(spark).collect()}
    assert done == {(0, 4), (1, 2), (2, 1)}


def test_tail_reports_bad_messages_and_carries_on(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    people = spark.createDataFrame([("Ada", "dev")], "name string, job string").select(
        F.lit(None).cast("binary").alias("key"),
        to_protobuf_column(F.struct("name", "job"), PEOPLE).alias("value"),
    )
    rows = people.select("key", "value", F.lit("people_protobuf").alias("topic"), F.lit(0).alias("partition"),
                         F.lit(0).cast("long").alias("offset"), F.lit(T0).alias("timestamp"), F.lit(0).alias("timestampType"))
    # A plain-text payload on a binary topic, made up for the test.
    bad = spark.createDataFrame([(None, b"Hello 0", "people_protobuf", 0, 1, T0, 0)], ENVELOPE)
    log.mirror(rows.unionByName(bad), "people_protobuf")
    copy = ParquetTable(f"{workdir}/lines")
    runner.drain(jobs.people_topic_tail(spark, log.source("people_protobuf"), _opts(workdir), copy=copy.append))
    out = {r.offset: r for r in copy.read(spark).collect()}
    assert out[0].line == "Received: Name=Ada, Timestamp=, Country=, Job=dev, Image=" and out[0].error is None
    assert out[1].line is None and out[1].error


def test_fan_out_feeds_both_branches_from_one_read(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    lines = [b"a:b", b"a:b:c", b"::", None, b"plain"]
    df = spark.createDataFrame(
        [(None, v, "processed_data", 0, i, T0, 0) for i, v in enumerate(lines)], ENVELOPE
    )
    log.mirror(df, "processed_data")
    raw, pairs, table = ParquetTable(f"{workdir}/raw"), ParquetTable(f"{workdir}/pairs"), ParquetTable(f"{workdir}/t")
    runner.drain(jobs.kv_text_to_table(spark, log.source("processed_data"), table.append, _opts(workdir),
                                       print_raw=True, raw_copy=raw.append, pair_copy=pairs.append))
    assert raw.read(spark).count() == 5
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", "b"), ("a", "b"), ("plain", "")]
    assert {r.offset for r in pairs.read(spark).collect()} == {0, 1, 4}


def test_outbox_stream_to_jdbc_reruns(spark, small_dir, workdir):
    from spillway.plans import captures
    from spillway.sources.topics import stream_path

    target = captures.relational_table(spark, "event_outbox")
    outbox = spark.read.parquet(f"{small_dir}/event_outbox.parquet")

    def run(checkpoint):
        stream = spark.readStream.schema(outbox.schema).parquet(stream_path(f"{small_dir}/event_outbox.parquet"))
        runner.drain(runner.start(stream, lambda b, i: target.append(b), checkpoint, runner.AVAILABLE_NOW))

    run(f"{workdir}/c1")
    run(f"{workdir}/c1")
    assert target.read(spark).count() == outbox.count()
    run(f"{workdir}/c2")
    back = target.read(spark)
    assert back.count() == 2 * outbox.count()
    assert back.exceptAll(outbox.unionAll(outbox)).count() == 0


def test_protobuf_backend_defaults_to_arrow(spark):
    from spillway.functions import protobuf

    assert protobuf.DEFAULT_BACKEND == "arrow"
    assert isinstance(protobuf.native_available(spark), bool)


def test_stream_over_several_micro_batches_equals_the_batch_result(spark, small_dir, workdir):
    from spillway.operators import decode as dec
    from spillway.operators import project

    captured = spark.read.parquet(f"{small_dir}/topic_event_store.parquet")
    log = FileTopicLog(f"{workdir}/topics")
    log.mirror(captured.repartition(6, "partition"), "event_store")
    table = ParquetTable(f"{workdir}/out")
    source = log.source("event_store", max_files_per_trigger=1)
    query = jobs.event_protobuf_ingest(spark, source, table.append, _opts(workdir))
    runner.drain(query)
    assert len([p for p in query.recentProgress if p.numInputRows]) > 1
    batch = project.event_project(dec.good_rows(dec.decode_protobuf(captured, EVENT_STORE)))
    assert Counter(map(tuple, table.read(spark).collect())) == Counter(map(tuple, batch.collect()))


def test_a_first_batch_with_nothing_decodable(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    # Only a tombstone and a corrupt payload, made up for the test.
    log.mirror(_events(spark, [(0, 0, None), (0, 1, b"\x00")]), "event_store")
    table = PositionKeyedTable(f"{workdir}/exact")
    opts = _opts(workdir)
    runner.drain(jobs.event_exactly_once(spark, log.source("event_store"), table, opts))
    log.mirror(_events(spark, [(0, 2, "a")]), "event_store")
    runner.drain(jobs.event_exactly_once(spark, log.source("event_store"), table, opts))
    assert [(r.partition, r.offset) for r in table.read(spark).collect()] == [(0, 2)]


def test_ingest_records_group_progress_for_the_lag_report(spark, workdir):
    from spillway.operators.offsets import consumer_lag

    log = FileTopicLog(f"{workdir}/topics")
    log.mirror(_events(spark, FIRST), "event_store")
    commits = GroupCommits(f"{workdir}/commits", "event-loader")
    table = ParquetTable(f"{workdir}/out")
    opts = _opts(workdir, commits=commits)
    runner.drain(jobs.event_protobuf_ingest(spark, log.source("event_store"), table.append, opts))
    log.mirror(_events(spark, SECOND), "event_store")
    lag = {(r.partition): r.lag for r in consumer_lag(commits.read(spark), log.read(spark, "event_store")).collect()}
    # Partition 0 has one new message, partition 1 one, and partition 2 is new.
    assert lag == {0: 1, 1: 1, 2: 1}


def _out_of_order_log(spark, workdir):
    """One partition in four files, the highest offsets in the oldest file."""
    log = FileTopicLog(f"{workdir}/topics")
    for first in (6, 2, 0, 4):
        log.mirror(_events(spark, [(0, first, "a"), (0, first + 1, "b")]), "event_store")
    return log


@pytest.mark.parametrize("fresh", [False, True])
def test_a_group_resumes_without_skipping_files_read_out_of_order(spark, workdir, fresh):
    log = _out_of_order_log(spark, workdir)
    commits = GroupCommits(f"{workdir}/commits", "g")
    table = ParquetTable(f"{workdir}/out")

    def tail(checkpoint, copy):
        source = log.source("event_store", starting="committed", group_id="g", commits=commits.read(spark), max_files_per_trigger=1)
        opts = jobs.JobOptions(checkpoint=f"{workdir}/{checkpoint}", trigger=runner.AVAILABLE_NOW, on_error="skip", max_retries=0)
        return jobs.event_topic_tail(spark, source, opts, copy=copy, commits=commits, print_out=False)

    def first_batch_only(rows):
        if runs:
            raise IOError("stopped after the first batch")
        runs.append(1)
        table.append(rows)

    runs = []
    with pytest.raises(Exception, match="stopped after"):
        runner.drain(tail("a", first_batch_only))
    runner.drain(tail("b" if fresh else "a", table.append))
    assert {r.offset for r in table.read(spark).collect()} == set(range(8))
    assert max(commits.read(spark).collect(), key=lambda r: r.committed_at).offset == 8


def test_two_queries_share_an_exactly_once_table(spark, workdir):
    log = FileTopicLog(f"{workdir}/topics")
    log.mirror(_events(spark, FIRST), "event_store")
    log.mirror(_events(spark, FIRST).withColumn("topic", F.lit("archive")), "archive")
    table = PositionKeyedTable(f"{workdir}/exact")
    for topic, checkpoint in (("event_store", "a"), ("archive", "b"), ("event_store", "c")):
        runner.drain(jobs.event_exactly_once(spark, log.source(topic), table, jobs.JobOptions(checkpoint=f"{workdir}/{checkpoint}", trigger=runner.AVAILABLE_NOW, on_error="skip")))
    got = Counter((r.topic, r.partition, r.offset) for r in table.read(spark).collect())
    # The tombstone and the corrupt payload are set aside, the repeated log row counts once.
    assert got == Counter((t, p, 0) for t in ("event_store", "archive") for p in (0, 1))
