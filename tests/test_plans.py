"""Plan shapes that matter at scale."""

from spillway.operators import decode as dec
from spillway.operators import offsets
from spillway.plans import captures
from spillway.records import EVENT_STORE, EVENT_TABLE_COLUMNS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_ingest_plan_is_one_narrow_stage_with_one_python_step(spark, small_dir):
    log = captures.read_topic(spark, small_dir, "event_store")
    good = dec.good_rows(dec.decode_protobuf(log, EVENT_STORE, fields=EVENT_TABLE_COLUMNS))
    plan = _plan(good.select(*EVENT_TABLE_COLUMNS))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_scan_prunes_columns_and_pushes_the_topic_filter(spark, small_dir):
    log = captures.read_topic(spark, small_dir, "event_store")
    plan = _plan(dec.decode_protobuf(log, EVENT_STORE).select("offset", "event_name"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,event_store)]" in plan
    assert "timestampType" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_offset_report_aggregates_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(offsets.partition_offset_ranges(captures.read_all_topics(spark, small_dir)))
    assert "partial_count" in plan or "partial_" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
