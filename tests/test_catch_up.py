"""Groups that read a log whose files are out of order: commits never pass an unread message or go back."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spillway.plans import captures, upkeep
from spillway.sinks.topic_log import FileTopicLog
from spillway.sources.topics import TopicSource
from spillway.streaming.catch_up import catch_up
from spillway.streaming.runner import GroupCommits

OFFSETS = {0: [o for o in range(40) if o % 7], 1: [3, 5, 8, 9], 2: [100]}


@pytest.fixture()
def log(spark, workdir):
    """Three partitions; later offsets lie in earlier files, and some rows occur twice."""
    log = FileTopicLog(f"{workdir}/topics")
    rows = spark.createDataFrame([(p, o) for p, own in OFFSETS.items() for o in own], "partition int, offset long")
    rows = rows.select(
        F.lit(None).cast("binary").alias("key"), F.col("offset").cast("string").cast("binary").alias("value"), F.lit("t").alias("topic"),
        "partition", "offset", F.timestamp_seconds("offset").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    for part in ("offset >= 20", "offset < 20", "offset < 10"):
        log.mirror(rows.where(part).coalesce(1), "t")
    return log


def plain_rounds(starts, size):
    out = set()
    for partition, offsets in OFFSETS.items():
        left = [o for o in offsets if o >= starts.get(partition, 0)]
        for k in range(0, len(left), size):
            own = left[k : k + size]
            out.add((partition, k // size + 1, own[0], own[-1], len(own), own[-1] + 1))
    return out


def test_rounds_resume_after_a_failure(spark, log, workdir):
    history = spark.createDataFrame([("g", "t", 0, 11), ("g", "t", 1, 900), ("other", "t", 2, 101)], "group_id string, topic string, partition int, offset long")
    source = log.source("t", group_id="g", commits=history.withColumn("committed_at", F.timestamp_seconds(F.lit(1))))
    commits, seen = GroupCommits(f"{workdir}/commits", "g"), Counter()

    def deliver(batch, n):
        if n == 3 and not seen["failed"]:
            seen["failed"] += 1
            raise OSError("made-up failure before the write")
        seen.update((r.partition, r.offset) for r in batch.collect())

    with pytest.raises(OSError):
        catch_up(spark, source, commits, deliver, per_round=4)
    rounds = catch_up(spark, source, commits, deliver, per_round=4)
    want = plain_rounds({0: 11}, 4)
    assert {tuple(r)[:6] for r in rounds.collect()} == {w for w in want if w[1] > 2}
    committed = [(r.partition, int(r.metadata.split()[1]), r.offset) for r in commits.read(spark).collect()]
    assert sorted(committed) == sorted((w[0], w[1], w[5]) for w in want)
    del seen["failed"]
    assert seen == Counter((p, o) for p, own in OFFSETS.items() for o in own if p or o >= 11)
    assert catch_up(spark, source, commits, deliver, per_round=4).count() == 0


def test_the_log_is_read_few_times(spark, log, workdir, monkeypatch):
    """To find the ranges of offsets and to deal the messages by them; once more only where earlier commits have to be looked up."""
    seen, read = spark.sparkContext.accumulator(0), TopicSource.read

    @F.udf("boolean")
    def counted(offset):
        seen.add(1)
        return True

    monkeypatch.setattr(TopicSource, "read", lambda self, session: read(self, session).where(counted("offset")))
    source, commits = log.source("t", group_id="g"), GroupCommits(f"{workdir}/commits", "g")
    rows = log.read(spark, "t").count()
    seen.value = 0
    assert catch_up(spark, source, commits, lambda batch, n: None).count() == 3
    assert seen.value == 2 * rows
    seen.value = 0
    assert catch_up(spark, source, commits, lambda batch, n: None).count() == 0
    assert seen.value <= 3 * rows


def test_stream_commits_do_not_pass_unread_messages(spark, log, workdir):
    commits = GroupCommits(f"{workdir}/commits", "g")
    history = spark.createDataFrame([], "group_id string, topic string, partition int, offset long, committed_at timestamp")
    source = log.source("t", group_id="g", starting="committed", commits=history, max_files_per_trigger=1)
    copy = captures._envelope_copy(spark, "resume-test", source, commits)
    assert {(r.partition, r.offset) for r in copy.collect()} == {(p, o) for p, own in OFFSETS.items() for o in own}
    own = [r.offset for r in sorted(commits.read(spark).where("partition = 0").collect(), key=lambda r: (r.committed_at, r.offset))]
    assert own == sorted(own) and own[0] <= 1 and own[-1] == 40


def test_rounds_of_a_captured_topic(spark, small_dir):
    found = upkeep.group_catch_up(spark, small_dir, per_round=30).collect()
    start = {r.partition: r.offset for r in captures.topic_resume_committed(spark, small_dir, "event-tail").groupBy("partition").agg(F.min("offset").alias("offset")).collect()}
    log = {(r.partition, r.offset) for r in captures.read_topic(spark, small_dir, "event_store").collect()}
    want = set()
    for partition, first in start.items():
        offsets = sorted(o for p, o in log if p == partition and o >= first)
        parts = [offsets[k : k + 30] for k in range(0, len(offsets), 30)]
        want |= {(partition, k + 1, own[0], own[-1], len(own), own[-1] + 1) for k, own in enumerate(parts)}
    assert {tuple(r) for r in found} == want
