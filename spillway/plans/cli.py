"""Command line for the ingest jobs.

    spark-submit --py-files spillway.zip spillway/__main__.py event-protobuf-ingest \\
        --topic event_store --group event-loader --checkpoint hdfs:///checkpoints/event-ingest \\
        --bootstrap-servers broker:9092 \\
        --jdbc-url jdbc:postgresql://db:5432/app --target public.event_store \\
        --jdbc-user-env DB_USER --jdbc-password-env DB_PASSWORD

The source is Kafka (``--bootstrap-servers``) or a file-backed topic log
(``--log-path``). Database credentials are read from the environment
variables named on the command line, never from the command line itself.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from spillway.plans import jobs
from spillway.sinks.exactly_once import PositionKeyedTable
from spillway.sinks.jdbc import JdbcTable
from spillway.sources.topics import TopicSource
from spillway.streaming import runner
from spillway.streaming.runner import GroupCommits, ParquetTable

JOBS = [
    "kv-text-to-table",
    "people-json-to-table",
    "event-protobuf-ingest",
    "people-protobuf-console",
    "people-topic-tail",
    "event-topic-tail",
    "event-exactly-once",
    "route-processed-data",
]


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="spillway", description="Run an ingest job.")
    p.add_argument("job", choices=JOBS)
    p.add_argument("--topic", required=True)
    p.add_argument("--group", required=True, help="consumer group id")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder shared by the cluster")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--bootstrap-servers", help="Kafka brokers")
    src.add_argument("--log-path", help="file-backed topic log (folder, file or glob)")
    p.add_argument("--kafka-option", action="append", default=[], metavar="KEY=VALUE",
                   help="extra Kafka source option, repeatable")
    p.add_argument("--starting", choices=["earliest", "latest", "committed"], default="earliest")
    p.add_argument("--commits-path", help="commit history to resume from and to record progress in")
    p.add_argument("--partitions", help="comma-separated partitions to read (default: all)")
    p.add_argument("--partition-count", type=int, help="Kafka: partitions of the topic, to resume from a commit history")
    p.add_argument("--min-partitions", type=int, help="Kafka: tasks that a read is split over at least")
    p.add_argument("--max-files-per-trigger", type=int, help="file logs: new files per micro-batch")
    p.add_argument("--max-offsets-per-trigger", type=int, help="Kafka: messages per micro-batch")
    p.add_argument("--target", help="target table (JDBC) or folder (file targets)")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-driver")
    p.add_argument("--jdbc-user-env", help="environment variable holding the database user")
    p.add_argument("--jdbc-password-env", help="environment variable holding the database password")
    p.add_argument("--batch-size", type=int, default=1000)
    p.add_argument("--max-connections", type=int)
    p.add_argument("--on-error", choices=["fail", "skip"], default="fail")
    p.add_argument("--rejects-path", help="folder for set-aside messages (with --on-error skip)")
    p.add_argument("--trigger", default=runner.DEFAULT_TRIGGER,
                   help="processing-time interval, or 'available_now' to drain and stop")
    p.add_argument("--max-retries", type=int, default=5)
    p.add_argument("--lines-path", help="folder keeping a copy of printed lines")
    return p


def _source(args) -> TopicSource:
    kafka = None
    if args.bootstrap_servers:
        kafka = {"kafka.bootstrap.servers": args.bootstrap_servers}
        for item in args.kafka_option:
            key, _, value = item.partition("=")
            kafka[key] = value
    return TopicSource(
        topic=args.topic,
        log_path=args.log_path,
        kafka=kafka,
        partitions=[int(x) for x in args.partitions.split(",")] if args.partitions else None,
        starting=args.starting,
        group_id=args.group,
        commits=None,
        min_partitions=args.min_partitions,
        partition_count=args.partition_count,
        **({"max_files_per_trigger": args.max_files_per_trigger} if args.max_files_per_trigger else {}),
        max_offsets_per_trigger=args.max_offsets_per_trigger,
    )


def _jdbc(args) -> JdbcTable:
    if not (args.jdbc_url and args.target):
        raise SystemExit("this job needs --jdbc-url and --target")
    props = {}
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    if args.jdbc_user_env:
        props["user"] = os.environ[args.jdbc_user_env]
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    return JdbcTable(args.jdbc_url, args.target, props, batch_size=args.batch_size, max_connections=args.max_connections)


def run(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"spillway-{args.job}").getOrCreate()
    source = _source(args)
    commits = GroupCommits(args.commits_path, args.group) if args.commits_path else None
    if args.starting == "committed" and commits is not None:
        source.commits = commits.read(spark)
    rejects = ParquetTable(args.rejects_path).append if args.rejects_path else None
    opts = jobs.JobOptions(
        checkpoint=args.checkpoint, on_error=args.on_error, rejects=rejects, commits=commits, trigger=args.trigger,
        max_retries=args.max_retries, name=f"{args.job}-{args.topic}",
    )
    copy = ParquetTable(args.lines_path).append if args.lines_path else None
    if args.job == "kv-text-to-table":
        query = jobs.kv_text_to_table(spark, source, _jdbc(args).append, opts)
    elif args.job == "people-json-to-table":
        query = jobs.people_json_to_table(spark, source, _jdbc(args).append, opts)
    elif args.job == "event-protobuf-ingest":
        query = jobs.event_protobuf_ingest(spark, source, _jdbc(args).append, opts)
    elif args.job == "people-protobuf-console":
        query = jobs.people_protobuf_console(spark, source, opts, copy=copy)
    elif args.job == "people-topic-tail":
        query = jobs.people_topic_tail(spark, source, opts, copy=copy, commits=commits)
    elif args.job == "event-topic-tail":
        query = jobs.event_topic_tail(spark, source, opts, copy=copy, commits=commits)
    elif args.job == "event-exactly-once":
        if not args.target:
            raise SystemExit("event-exactly-once needs --target (a folder)")
        query = jobs.event_exactly_once(spark, source, PositionKeyedTable(args.target), opts)
    else:
        if not args.target:
            raise SystemExit("route-processed-data needs --target (a folder)")
        routes = {r: ParquetTable(f"{args.target.rstrip('/')}/{r}").append for r in ("pair", "person", "reject")}
        query = jobs.route_processed_data(spark, source, routes, opts)
    if args.trigger == runner.AVAILABLE_NOW:
        runner.drain(query)
    else:
        query.awaitTermination()
