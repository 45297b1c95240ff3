"""Compacted topics against a plain version, in one go and in steps."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spillway.operators.compaction import last_per_key
from spillway.plans import captures, upkeep
from spillway.sinks.topic_log import FileTopicLog
from tests.conftest import CAPTURES, DATA_ROOT, as_multiset, normalise


def plain(rows):
    once = {(r[2], r[3], r[4]): tuple(normalise(v) for v in r) for r in rows}
    last = {}
    for place, row in sorted(once.items()):
        last[place[1], row[0]] = place
    return Counter(row for place, row in once.items() if row[0] is None or (last[place[1], row[0]] == place and row[1] is not None))


@pytest.mark.parametrize("name", CAPTURES)
def test_last_message_of_each_key(spark, name):
    log = captures.read_topic(spark, f"{DATA_ROOT}/{name}", "event_store")
    want = plain(log.collect())
    assert as_multiset(upkeep.topic_compact(spark, f"{DATA_ROOT}/{name}").collect()) == want
    half = log.agg(F.percentile_approx("offset", 0.5)).first()[0]
    in_steps = last_per_key(last_per_key(log.where(F.col("offset") < half)).union(log.where(F.col("offset") >= half)))
    assert as_multiset(in_steps.collect()) == want
    assert as_multiset(last_per_key(in_steps).collect()) == want


def test_a_published_topic_is_whole_and_is_not_replaced(spark, small_dir, workdir):
    rows, log = captures.read_topic(spark, small_dir, "event_store"), FileTopicLog(workdir)
    broken = rows.withColumn("key", F.when(F.col("partition") > 0, F.raise_error(F.lit("made-up failure")).cast("binary")))
    with pytest.raises(Exception, match="made-up failure"):
        log.publish(broken, "event_store")
    assert log.read(spark, "event_store").count() == 0
    log.publish(rows, "event_store")
    with pytest.raises(FileExistsError):
        log.publish(rows, "event_store")
    assert log.read(spark, "event_store").count() == rows.count()
