"""Options handed to Spark's Kafka source and the command line; no broker
is needed to check them."""

import json

import pytest

from spillway import storage
from spillway.plans.cli import build_parser
from spillway.sources.topics import TopicSource, kafka_offsets_json


def test_subscribe_with_discovery_interval_and_split_partitions():
    src = TopicSource("event_store", kafka={"kafka.bootstrap.servers": "b:9092"}, group_id="event-loader",
                      min_partitions=64, max_offsets_per_trigger=100_000)
    opts = src._kafka_options(streaming=True)
    assert opts["subscribe"] == "event_store" and "assign" not in opts
    assert opts["kafka.metadata.max.age.ms"] == "10000"
    assert opts["startingOffsets"] == "earliest"
    assert opts["groupIdPrefix"] == "event-loader"
    assert opts["minPartitions"] == "64" and opts["maxOffsetsPerTrigger"] == "100000"


def test_assign_and_batch_reads():
    src = TopicSource("event_store", kafka={"kafka.bootstrap.servers": "b:9092"}, partitions=[0, 1, 2])
    opts = src._kafka_options(streaming=False)
    assert json.loads(opts["assign"]) == {"event_store": [0, 1, 2]} and "subscribe" not in opts
    assert opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"


def test_starts_that_kafka_refuses_are_errors():
    src = TopicSource("event_store", kafka={"kafka.bootstrap.servers": "b:9092"}, starting="committed", group_id="g")
    with pytest.raises(ValueError, match="commit history"):
        src._kafka_options(streaming=True)
    src.starting = "latest"
    with pytest.raises(ValueError, match="batch read"):
        src._kafka_options(streaming=False)


def test_starting_offsets_from_a_commit_history(spark):
    import datetime

    t = datetime.datetime(2026, 3, 2)
    history = spark.createDataFrame(
        [("g", "e", 0, 5, t), ("g", "e", 0, 9, t - datetime.timedelta(1)), ("g", "e", 1, 3, t), ("g", "e", 1, 4, t),
         ("h", "e", 2, 1, t)],
        "group_id string, topic string, partition int, offset bigint, committed_at timestamp",
    )
    assert json.loads(kafka_offsets_json(history, "g", "e", range(3))) == {"e": {"0": 5, "1": 4, "2": -2}}
    assert json.loads(kafka_offsets_json(history, "nobody", "e", [1])) == {"e": {"1": -2}}


def test_command_line():
    args = build_parser().parse_args(
        ["event-protobuf-ingest", "--topic", "event_store", "--group", "event-loader", "--checkpoint", "/c",
         "--log-path", "/logs/event_store", "--on-error", "skip", "--trigger", "available_now"]
    )
    assert args.job == "event-protobuf-ingest" and args.on_error == "skip" and args.batch_size == 1000
    with pytest.raises(SystemExit):
        build_parser().parse_args(["event-protobuf-ingest", "--topic", "t", "--group", "g", "--checkpoint", "/c"])


def test_jdbc_target_from_session_settings(spark, monkeypatch):
    from spillway.plans import captures

    monkeypatch.setenv("SPILLWAY_TEST_DB_USER", "loader")  # a made-up user name for the test
    spark.conf.set(captures.JDBC_URL_CONF, "jdbc:derby:memory:settings_test;create=true")
    spark.conf.set(captures.JDBC_DRIVER_CONF, captures.DERBY_DRIVER)
    spark.conf.set(captures.JDBC_USER_ENV_CONF, "SPILLWAY_TEST_DB_USER")
    try:
        t = captures.target_table(spark, "people")
        assert t.url == "jdbc:derby:memory:settings_test;create=true"
        assert t.properties == {"driver": captures.DERBY_DRIVER, "user": "loader"}
    finally:
        for key in (captures.JDBC_URL_CONF, captures.JDBC_DRIVER_CONF, captures.JDBC_USER_ENV_CONF):
            spark.conf.unset(key)
    assert captures.relational_table(spark, "people").url.startswith("jdbc:derby:memory:spillway_")
    unset = captures.target_table(spark, "people")
    assert unset.path.startswith(storage.checkpoint_root(spark)) and unset.read(spark).columns == ["name", "timestamp", "country", "job", "image"]


def test_command_line_runs_jobs_end_to_end(spark, small_dir, workdir):
    from spillway.plans.cli import run

    log = f"{small_dir}/topic_event_store.parquet"
    common = ["--topic", "event_store", "--log-path", log, "--trigger", "available_now", "--on-error", "skip"]
    run(["event-topic-tail", "--group", "event-tail", "--checkpoint", f"{workdir}/c1",
         "--lines-path", f"{workdir}/lines", "--commits-path", f"{workdir}/commits", *common])
    total = spark.read.parquet(log).count()
    assert spark.read.parquet(f"{workdir}/lines").count() == total
    commits = spark.read.parquet(f"{workdir}/commits")
    assert commits.select("partition").distinct().count() == spark.read.parquet(log).select("partition").distinct().count()
    run(["event-exactly-once", "--group", "event-loader", "--checkpoint", f"{workdir}/c2",
         "--target", f"{workdir}/exact", *common])
    stored = spark.read.parquet(f"{workdir}/exact")
    assert stored.count() == stored.select("partition", "offset").distinct().count() > 0
