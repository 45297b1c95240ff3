"""Loading events without those that were sent again within an hour, against a plain version of the rule."""

import datetime
import random
from collections import Counter

import pytest

from spillway.plans import captures, jobs, upkeep
from spillway.records import ENVELOPE
from spillway.sinks.exactly_once import PositionKeyedTable
from spillway.sinks.topic_log import FileTopicLog
from spillway.streaming.catch_up import catch_up
from spillway.streaming.retries import RecentMessages
from spillway.streaming.runner import GroupCommits
from tests import wire
from tests.conftest import CAPTURES, DATA_ROOT, as_multiset

HOUR = datetime.timedelta(hours=1)
START = datetime.datetime(2026, 3, 2)


def without_retries(rows):
    """(partition, offset, event fields) of each decodable message that is no retry."""
    want, clocks, last = Counter(), {}, {}
    for row in sorted({tuple(r) for r in rows}, key=lambda r: r[3:5]):
        key, value, _, partition, offset, sent = row[:6]
        clock = clocks[partition] = max(sent, clocks.get(partition, sent))
        before, last[partition, key, value] = last.get((partition, key, value)), clock
        event = wire.decode_event(value)
        if event and (before is None or clock - before > HOUR):
            want[partition, offset, *event] += 1
    return want


@pytest.mark.parametrize("name", CAPTURES)
def test_retries_of_a_topic(spark, name):
    folder = f"{DATA_ROOT}/{name}"
    want = without_retries(captures.read_topic(spark, folder, "event_store").collect())
    assert as_multiset(upkeep.event_ingest_no_retries(spark, folder).collect()) == want


def made_up_messages(spark):
    """Few payloads, sent again minutes to hours later; times go back now and then."""
    draw, rows, offsets = random.Random(5), [], {0: 0, 1: 0}
    for n in range(90):
        partition = int(n % 6 == 0)
        offsets[partition] += draw.choice([1, 1, 4])
        value = draw.choice([b"", b"\x28\x07", b"\x28\x08", b"\x00bad", None])
        sent = START + datetime.timedelta(minutes=n * 12 - draw.choice([0, 0, 90])) + datetime.timedelta(microseconds=draw.choice([0, 1]))
        rows.append((draw.choice([None, b"", b"k"]), value, "t", partition, offsets[partition], sent, 0))
    return spark.createDataFrame(rows + rows[:9], ENVELOPE)


def test_rounds_failures_and_restarts_change_nothing(spark, workdir):
    messages = made_up_messages(spark)
    want = without_retries(messages.collect())
    assert 0 < sum(want.values()) < messages.where("value IS NOT NULL").count()
    log, table = FileTopicLog(f"{workdir}/topics"), PositionKeyedTable(f"{workdir}/events")
    load = jobs.events_without_retries(table, RecentMessages(f"{workdir}/recent"), PositionKeyedTable(f"{workdir}/rejects"))
    failed = []

    def fails_once(batch, number):
        load(batch, number)
        if number == 2 and not failed:
            failed.append(number)
            raise OSError("made-up failure before the commit")

    def run(per_round):
        catch_up(spark, log.source("t", group_id="g"), GroupCommits(f"{workdir}/commits", "g"), fails_once, per_round)

    log.mirror(messages.where("offset < 50"), "t")
    with pytest.raises(OSError):
        run(25)
    log.mirror(messages.where("offset >= 50"), "t")
    run(40)
    assert as_multiset(r[1:] for r in table.read(spark).collect()) == want


def test_only_recent_messages_are_grouped_and_remembered(spark, workdir):
    hour = 3_600_000_000
    rows = [(0, b"a", 0), (0, b"a", hour), (0, b"b", 1), (0, b"c", 0), (0, b"d", None), (0, None, 5), (0, b"e", hour + 1), (1, b"c", 0), (2, b"d", None), (None, b"c", 9)]
    marked = spark.createDataFrame([("t", *row) for row in rows], "topic string, partition int, message binary, clock long")
    kept = RecentMessages(workdir).needed_later(marked)
    assert as_multiset(kept.collect()) == Counter([("t", 0, b"a", hour), ("t", 0, b"b", 1), ("t", 0, None, 5), ("t", 0, b"e", hour + 1), ("t", 1, b"c", 0)])
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join")  # the join, which leaves out old messages, comes first


def test_columns_that_no_step_reads_are_not_cached(spark, workdir):
    cached = []

    class Table(PositionKeyedTable):
        def write_batch(self, df, batch_id):
            cached.append(df._jdf.queryExecution().withCachedData().toString())

    jobs.events_without_retries(Table(f"{workdir}/events"), RecentMessages(f"{workdir}/recent"))(made_up_messages(spark), 1)
    relation = cached[0].split("InMemoryRelation [")[1].split("]")[0]
    assert "value" in relation and "key" not in relation and "timestamp" not in relation
