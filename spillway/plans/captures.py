"""Every job and report run over a folder of captured tables.

A capture folder holds the three topic logs as Parquet tables
(``topic_event_store``, ``topic_processed_data``, ``topic_people_protobuf``,
each in the envelope shape), the consumer groups' commit history
(``group_offsets``) and the outboxes of typed rows waiting to be published
(``event_outbox``, ``people_outbox``, ``text_outbox``).

Each function takes ``(spark, folder)`` and returns a DataFrame. Streaming
jobs run with an ``available_now`` trigger until the captured topic is
drained, into sinks under a fresh work folder in the session's checkpoint
folder; the function returns what the sink holds afterwards. Jobs that load a
table use the relational one that ``jdbc_url`` or the ``spillway.jdbc.*``
session settings name, else a Parquet table in the work folder.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway import storage
from spillway.functions.protobuf import from_protobuf_column, to_protobuf_column
from spillway.operators import census, offsets
from spillway.operators import decode as dec
from spillway.operators import project
from spillway.operators.sessions import user_sessions
from spillway.plans import jobs
from spillway.plans.publish import (
    TopicDestination,
    encode_rows,
    publish_keyed_text,
    publish_kv_lines,
    publish_protobuf,
)
from spillway.records import (
    ENVELOPE,
    ENVELOPE_COLUMNS,
    EVENT_COLUMNS,
    EVENT_STORE,
    EVENT_TABLE_COLUMNS,
    PEOPLE,
    PEOPLE_TABLE_COLUMNS,
    PERSON_JSON_FIELDS,
    PERSON_PROTO_COLUMNS,
    TEXT_TABLE_COLUMNS,
)
from spillway.sinks.console import print_lines
from spillway.sinks.exactly_once import PositionKeyedTable
from spillway.sinks.jdbc import JdbcTable
from spillway.sinks.topic_log import FileTopicLog
from spillway.sources.topics import TopicSource, stream_path
from spillway.streaming import runner
from spillway.streaming.runner import GroupCommits, ParquetTable

TOPIC_TABLES = {
    "event_store": "topic_event_store",
    "processed_data": "topic_processed_data",
    "people_protobuf": "topic_people_protobuf",
}
# Columns of the tables that the jobs load.
TABLES = {
    "test_data": ", ".join(f"`{c}` string" for c in TEXT_TABLE_COLUMNS),
    "people": ", ".join(f"`{c}` string" for c in PEOPLE_TABLE_COLUMNS),
    "event_store": ", ".join(f"`{c}` {'int' if c in ('user_id', 'node_id') else 'string'}" for c in EVENT_TABLE_COLUMNS),
}
REJECTS = "topic string, partition int, offset bigint, value binary, error string"
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
# Session settings naming a relational target for the jobs that load tables.
JDBC_URL_CONF = "spillway.jdbc.url"
JDBC_DRIVER_CONF = "spillway.jdbc.driver"
JDBC_USER_ENV_CONF = "spillway.jdbc.userEnv"
JDBC_PASSWORD_ENV_CONF = "spillway.jdbc.passwordEnv"
# Partitions of the topics the publishing jobs create.
PUBLISH_PARTITIONS = 4


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def topic_source(folder: str, topic: str, **options) -> TopicSource:
    """A captured topic."""
    return TopicSource(topic=topic, log_path=table_path(folder, TOPIC_TABLES[topic]), **options)


def read_topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """A captured topic as a batch."""
    return topic_source(folder, topic).read(spark)


def read_all_topics(spark: SparkSession, folder: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [read_topic(spark, folder, t) for t in TOPIC_TABLES])


def target_table(spark: SparkSession, table: str, jdbc_url: str | None = None) -> JdbcTable | ParquetTable:
    """The table that a job loads: relational if an address is given or set, else a new one in the work folder."""
    if jdbc_url is None and spark.conf.get(JDBC_URL_CONF, None) is None:
        return ParquetTable(f"{_work(spark, table)}/table", TABLES[table])
    return relational_table(spark, table, jdbc_url)


def relational_table(spark: SparkSession, table: str, jdbc_url: str | None = None, properties: dict | None = None) -> JdbcTable:
    """The relational target ``table``.

    ``jdbc_url``, else the session setting ``spillway.jdbc.url`` (with
    ``spillway.jdbc.driver`` and the names of the environment variables that
    hold the user and password), else a fresh embedded in-memory Derby
    database, which only a local session can reach.
    """
    if jdbc_url is None:
        jdbc_url = spark.conf.get(JDBC_URL_CONF, None)
        if jdbc_url is not None and properties is None:
            properties = {}
            driver = spark.conf.get(JDBC_DRIVER_CONF, None)
            user_env = spark.conf.get(JDBC_USER_ENV_CONF, None)
            password_env = spark.conf.get(JDBC_PASSWORD_ENV_CONF, None)
            if driver:
                properties["driver"] = driver
            if user_env:
                properties["user"] = os.environ[user_env]
            if password_env:
                properties["password"] = os.environ[password_env]
    if jdbc_url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {JDBC_URL_CONF}: an embedded database is only reachable in a local session")
        jdbc_url = f"jdbc:derby:memory:spillway_{uuid.uuid4().hex[:12]};create=true"
        properties = {"driver": DERBY_DRIVER}
    return JdbcTable(jdbc_url, table, properties or {})


def _opts(spark: SparkSession, name: str, **kw) -> jobs.JobOptions:
    base = storage.work_dir(spark, name)
    kw.setdefault("on_error", "skip")
    return jobs.JobOptions(checkpoint=f"{base}/checkpoint", trigger=runner.AVAILABLE_NOW, name=None, **kw)


def _work(spark: SparkSession, name: str) -> str:
    return storage.work_dir(spark, name)


# ------------------------------------------------------------ decoders


def text_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each processed_data message as one UTF-8 line (invalid bytes replaced), with its position."""
    return dec.decode_text(read_topic(spark, folder, "processed_data")).select("partition", "offset", "line")


def kv_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each processed_data line split at ':' into key and value; lines of only colons and NULLs are malformed."""
    d = dec.decode_kv(read_topic(spark, folder, "processed_data"))
    return d.select("partition", "offset", F.col("key_text").alias("key"), F.col("value_text").alias("value"), "malformed")


def json_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """processed_data bound strictly to the six JSON person fields, with a reason for every value that does not conform."""
    d = dec.decode_json(read_topic(spark, folder, "processed_data"), PERSON_JSON_FIELDS, strict=True)
    return d.select("partition", "offset", *PERSON_JSON_FIELDS, "error")


def json_to_table_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Like json_to_table, but keys outside the six person fields are ignored."""
    d = dec.decode_json(read_topic(spark, folder, "processed_data"), PERSON_JSON_FIELDS, strict=False)
    return d.select("partition", "offset", *PERSON_JSON_FIELDS, "error")


def people_protobuf_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """people_protobuf decoded as People messages, with a reason for every undecodable one."""
    d = dec.decode_protobuf(read_topic(spark, folder, "people_protobuf"), PEOPLE)
    return d.select("partition", "offset", *PERSON_PROTO_COLUMNS, "error")


def event_protobuf_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """event_store decoded as EventStore messages (created_at to the microsecond), with reasons for rejects."""
    d = dec.decode_protobuf(read_topic(spark, folder, "event_store"), EVENT_STORE)
    return d.select("partition", "offset", *EVENT_COLUMNS, "error")


def protobuf_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Both binary topics decoded with the type each is meant to carry, as typed rows.

    ``event`` holds decoded EventStore messages (``created_at`` as a nested
    struct with exact nanoseconds) and ``person`` decoded People messages;
    each row fills the column of its topic's type. ``error`` gives the reason
    a payload did not decode.
    """
    kinds = (("event", "event_store", EVENT_STORE), ("person", "people_protobuf", PEOPLE))
    schemas = {col: mt.spark_schema(True) for col, _, mt in kinds}
    parts = []
    for col, topic, mt in kinds:
        d = read_topic(spark, folder, topic).withColumn(
            "_m", from_protobuf_column(F.col("value"), mt, raw_timestamps=True)
        )
        typed = {
            c: (F.when(F.col("_m.error").isNull(), F.struct(*[F.col("_m")[f.name].alias(f.name) for f in schemas[c].fields]))
                if c == col else F.lit(None).cast(schemas[c])).alias(c)
            for c in schemas
        }
        parts.append(
            d.select("topic", "partition", "offset", F.lit(mt.full_name).alias("message_type"),
                     typed["event"], typed["person"], F.col("_m.error").alias("error"))
        )
    return reduce(DataFrame.unionByName, parts)


def malformed_fail(spark: SparkSession, folder: str) -> DataFrame:
    """people_protobuf decoded with the stop policy: evaluating it fails at a malformed message, naming its position."""
    d = dec.fail_on_error(dec.decode_protobuf(read_topic(spark, folder, "people_protobuf"), PEOPLE))
    return d.select("partition", "offset", *PERSON_PROTO_COLUMNS)


def malformed_skip(spark: SparkSession, folder: str) -> DataFrame:
    """The event job over event_store, good rows loaded and bad messages set aside; returns those: position, bytes and reason."""
    base = _work(spark, "malformed_skip")
    rejects = ParquetTable(f"{base}/rejects", REJECTS)
    run_event_ingest(spark, topic_source(folder, "event_store", group_id="event-loader"), target_table(spark, "event_store"),
                     f"{base}/checkpoint", rejects.append)
    return rejects.read(spark)


# --------------------------------------------------------- projections


def people_project(spark: SparkSession, folder: str) -> DataFrame:
    """The people-table columns of the JSON people on processed_data (id dropped, nothing deduplicated)."""
    return project.people_project(dec.good_rows(dec.decode_json(read_topic(spark, folder, "processed_data"))))


def event_project(spark: SparkSession, folder: str) -> DataFrame:
    """The event-table columns (first eight fields) of the decodable event_store messages."""
    d = dec.decode_protobuf(read_topic(spark, folder, "event_store"), EVENT_STORE, fields=EVENT_TABLE_COLUMNS)
    return project.event_project(dec.good_rows(d))


def people_sentence(spark: SparkSession, folder: str) -> DataFrame:
    """One 'The Person <name> is adult (job <job>)' line per people_outbox row."""
    return project.with_people_sentence(read_table(spark, folder, "people_outbox")).select("person_id", "line")


def people_render(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer's 'Received: Name=...' line per people_outbox row."""
    return project.with_people_received(read_table(spark, folder, "people_outbox")).select("person_id", "line")


def event_render(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer's 'Received: Event Store ID=...' line per event_outbox row, created_at in Protobuf text form."""
    return project.with_event_received(read_table(spark, folder, "event_outbox")).select("outbox_id", "line")


MIN_AGE = 18


def row_filter(spark: SparkSession, folder: str) -> DataFrame:
    """event_outbox rows whose user_id is at least 18."""
    return project.row_filter(read_table(spark, folder, "event_outbox"), F.col("user_id") >= MIN_AGE)


# ------------------------------------------------------------ the jobs


def _drain(query) -> None:
    runner.drain(query)


def kv_text_to_table(spark: SparkSession, folder: str, jdbc_url: str | None = None) -> DataFrame:
    """The text job over processed_data: raw lines printed, key/value pairs appended to test_data; returns the table."""
    target = target_table(spark, "test_data", jdbc_url)
    _drain(jobs.kv_text_to_table(spark, topic_source(folder, "processed_data", group_id="kv-loader"), target.append,
                                 _opts(spark, "kv_text_to_table")))
    return target.read(spark)


def _people_json(spark: SparkSession, folder: str, topic: str, target: JdbcTable | ParquetTable, name: str) -> None:
    _drain(jobs.people_json_to_table(spark, topic_source(folder, topic, group_id="people-loader"), target.append,
                                     _opts(spark, name)))


def people_json_to_table(spark: SparkSession, folder: str, jdbc_url: str | None = None) -> DataFrame:
    """The JSON person job over processed_data into the people table; returns the table."""
    target = target_table(spark, "people", jdbc_url)
    _people_json(spark, folder, "processed_data", target, "people_json_to_table")
    return target.read(spark)


def event_topic_people_json_to_table(spark: SparkSession, folder: str, jdbc_url: str | None = None) -> DataFrame:
    """The JSON person job run against event_store into the people table; returns the table."""
    target = target_table(spark, "people", jdbc_url)
    _people_json(spark, folder, "event_store", target, "event_topic_people_json_to_table")
    return target.read(spark)


def people_table_combined(spark: SparkSession, folder: str, jdbc_url: str | None = None) -> DataFrame:
    """The people table after both JSON person jobs (processed_data and event_store) appended to it."""
    target = target_table(spark, "people", jdbc_url)
    _people_json(spark, folder, "processed_data", target, "people_json_processed_data")
    _people_json(spark, folder, "event_store", target, "people_json_event_store")
    return target.read(spark)


def run_event_ingest(spark: SparkSession, source: TopicSource, target: JdbcTable | ParquetTable, checkpoint: str, rejects=None) -> None:
    """Run the event ingest job with malformed messages set aside until the topic is drained."""
    opts = jobs.JobOptions(checkpoint=checkpoint, on_error="skip", rejects=rejects, trigger=runner.AVAILABLE_NOW)
    _drain(jobs.event_protobuf_ingest(spark, source, target.append, opts))


def event_protobuf_ingest(spark: SparkSession, folder: str, jdbc_url: str | None = None) -> DataFrame:
    """The Protobuf event job over event_store into the event_store table; returns the table."""
    target = target_table(spark, "event_store", jdbc_url)
    base = _work(spark, "event_protobuf_ingest")
    run_event_ingest(spark, topic_source(folder, "event_store", group_id="event-loader"), target, f"{base}/checkpoint")
    return target.read(spark)


def people_protobuf_console(spark: SparkSession, folder: str) -> DataFrame:
    """The console job over people_protobuf: one sentence printed per person; returns the printed lines."""
    copy = ParquetTable(f"{_work(spark, 'people_protobuf_console')}/printed")
    _drain(jobs.people_protobuf_console(spark, topic_source(folder, "people_protobuf", group_id="people-console"),
                                        _opts(spark, "people_protobuf_console"), copy=copy.append))
    return copy.read(spark, T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                                          T.StructField("line", T.StringType())])).select("line")


_TAIL_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _tail(spark: SparkSession, folder: str, topic: str, group: str, name: str, job) -> DataFrame:
    base = _work(spark, name)
    copy = ParquetTable(f"{base}/lines")
    commits = GroupCommits(f"{base}/commits", group)
    src = topic_source(folder, topic, group_id=group)
    _drain(job(spark, src, _opts(spark, name), copy=copy.append, commits=commits))
    return copy.read(spark, _TAIL_SCHEMA)


def people_topic_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The person tail: a Received line or a reject reason per people_protobuf message."""
    return _tail(spark, folder, "people_protobuf", "people-tail", "people_topic_tail", jobs.people_topic_tail)


def event_topic_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The event tail: a Received line or a reject reason per event_store message."""
    return _tail(spark, folder, "event_store", "event-tail", "event_topic_tail", jobs.event_topic_tail)


def event_sink_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events loaded once per topic position into the position-keyed table; returns the table."""
    base = _work(spark, "event_sink_exactly_once")
    table = PositionKeyedTable(f"{base}/event_store")
    opts = jobs.JobOptions(checkpoint=f"{base}/checkpoint", on_error="skip", trigger=runner.AVAILABLE_NOW)
    _drain(jobs.event_exactly_once(spark, topic_source(folder, "event_store", group_id="event-loader"), table, opts))
    return table.read(spark).select(*jobs.EXACTLY_ONCE_COLUMNS)


def event_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's events, loaded once per topic position, in sessions that end after 30 minutes without one."""
    return user_sessions(event_sink_exactly_once(spark, folder), gap_minutes=30)


_ROUTE_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "partition" else T.LongType() if c == "offset" else T.StringType())
     for c in census.ROUTE_COLUMNS]
)


def processed_data_route_by_format(spark: SparkSession, folder: str) -> DataFrame:
    """processed_data split in one read into pair, person and reject tables; returns their union."""
    base = _work(spark, "processed_data_route_by_format")
    tables = {r: ParquetTable(f"{base}/{r}") for r in ("pair", "person", "reject")}
    _drain(jobs.route_processed_data(spark, topic_source(folder, "processed_data"),
                                     {r: t.append for r, t in tables.items()}, _opts(spark, "route_by_format")))
    return reduce(DataFrame.unionByName, [t.read(spark, _ROUTE_SCHEMA).select(*census.ROUTE_COLUMNS) for t in tables.values()])


_LINE_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("line", T.StringType())]
)
_PAIR_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
     T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)


def stream_fan_out(spark: SparkSession, folder: str, jdbc_url: str | None = None) -> DataFrame:
    """One read of processed_data feeding a printed raw branch and a key/value branch; returns both branches."""
    base = _work(spark, "stream_fan_out")
    raw, pairs = ParquetTable(f"{base}/raw"), ParquetTable(f"{base}/pair")
    target = target_table(spark, "test_data", jdbc_url)
    _drain(jobs.kv_text_to_table(spark, topic_source(folder, "processed_data", group_id="kv-loader"), target.append,
                                 _opts(spark, "stream_fan_out"), raw_copy=raw.append, pair_copy=pairs.append))
    r = raw.read(spark, _LINE_SCHEMA).select(F.lit("raw").alias("branch"), "partition", "offset", "line",
                                             F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value"))
    p = pairs.read(spark, _PAIR_SCHEMA).select(F.lit("pair").alias("branch"), "partition", "offset",
                                               F.lit(None).cast("string").alias("line"), "key", "value")
    return r.unionByName(p)


def console_print(spark: SparkSession, folder: str) -> DataFrame:
    """Print every line of processed_data; returns the lines as printed (NULL as 'null')."""
    lines = dec.decode_text(read_topic(spark, folder, "processed_data")).select(
        F.coalesce(F.col("line"), F.lit("null")).alias("line")
    )
    path = f"{_work(spark, 'console_print')}/printed"
    # Materialise once so the rows printed and the rows returned are the same.
    lines.write.parquet(path)
    printed = spark.read.parquet(path)
    print_lines(printed)
    return printed


# --------------------------------------------------------------- sinks


def _outbox_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    static = read_table(spark, folder, name)
    return spark.readStream.schema(static.schema).parquet(stream_path(table_path(folder, name)))


def _stream_outbox_to_jdbc(spark: SparkSession, folder: str, name: str, target: JdbcTable, opts: jobs.JobOptions) -> None:
    write = jobs.retrying(target.append, opts)
    query = runner.start(_outbox_stream(spark, folder, name), lambda b, i: write(b), opts.checkpoint, opts.trigger)
    runner.drain(query)


def jdbc_append(spark: SparkSession, folder: str, jdbc_url: str | None = None) -> DataFrame:
    """event_outbox streamed into a relational table with plain inserts; returns the table."""
    target = relational_table(spark, "event_outbox", jdbc_url)
    _stream_outbox_to_jdbc(spark, folder, "event_outbox", target, _opts(spark, "jdbc_append"))
    return target.read(spark)


def jdbc_batched_retry(spark: SparkSession, folder: str, jdbc_url: str | None = None) -> DataFrame:
    """event_outbox streamed into a relational table in batches of 1000 rows with up to five retries; returns the table."""
    target = relational_table(spark, "event_outbox", jdbc_url)
    target.batch_size = 1000
    opts = _opts(spark, "jdbc_batched_retry", max_retries=5)
    _stream_outbox_to_jdbc(spark, folder, "event_outbox", target, opts)
    return target.read(spark)


def _destination(spark: SparkSession, name: str, partitions: int = PUBLISH_PARTITIONS) -> TopicDestination:
    return TopicDestination(log=FileTopicLog(f"{_work(spark, name)}/topics"), num_partitions=partitions)


def people_protobuf_publish(spark: SparkSession, folder: str) -> DataFrame:
    """people_outbox encoded as People messages and published without a key; returns the bytes per person."""
    out = publish_protobuf(read_table(spark, folder, "people_outbox"), PEOPLE, "people_protobuf",
                           _destination(spark, "people_protobuf_publish"), keep=["person_id"])
    return out.select("person_id", "value")


def event_protobuf_publish(spark: SparkSession, folder: str) -> DataFrame:
    """event_outbox encoded as EventStore messages and published without a key; returns the bytes per row."""
    out = publish_protobuf(read_table(spark, folder, "event_outbox"), EVENT_STORE, "event_store",
                           _destination(spark, "event_protobuf_publish"), keep=["outbox_id"])
    return out.select("outbox_id", "value")


def protobuf_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Both outboxes published with the message type each names, with receipts."""
    dest = _destination(spark, "protobuf_publish")
    ev = publish_protobuf(read_table(spark, folder, "event_outbox"), EVENT_STORE, "event_store", dest,
                          keep=["outbox_id"])
    pp = publish_protobuf(read_table(spark, folder, "people_outbox"), PEOPLE, "people_protobuf", dest,
                          keep=["person_id"])
    cols = ["topic", "partition", "offset", "value"]
    return ev.select(F.lit(EVENT_STORE.full_name).alias("message_type"), F.col("outbox_id").alias("row_id"), *cols).unionByName(
        pp.select(F.lit(PEOPLE.full_name).alias("message_type"), F.col("person_id").alias("row_id"), *cols)
    )


def publish_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Where each encoded event_outbox row landed in a new four-partition topic."""
    out = publish_protobuf(read_table(spark, folder, "event_outbox"), EVENT_STORE, "event_store_out",
                           _destination(spark, "publish_receipts"), keep=["outbox_id"])
    return out.select("outbox_id", "topic", "partition", "offset")


def keyed_text_publish(spark: SparkSession, folder: str) -> DataFrame:
    """text_outbox published as UTF-8 key and value bytes; returns what was published."""
    out = publish_keyed_text(read_table(spark, folder, "text_outbox"), "processed_data",
                             _destination(spark, "keyed_text_publish"), keep=["message_id"])
    return out.select("message_id", "key", "value")


def kv_publish(spark: SparkSession, folder: str) -> DataFrame:
    """text_outbox published as 'key:value' text to a separate topic; returns the published text."""
    out = publish_kv_lines(read_table(spark, folder, "text_outbox"), "processed_data", "processed_data_out",
                           _destination(spark, "kv_publish"), keep=["message_id"])
    return out.select("message_id", F.col("value").cast("string").alias("value"))


def file_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """text_outbox appended to a new file-backed topic log of four partitions; returns the log."""
    log = FileTopicLog(f"{_work(spark, 'file_log_append')}/topics")
    rows = read_table(spark, folder, "text_outbox").select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )
    log.append(rows, "text_log", PUBLISH_PARTITIONS)
    return log.read(spark, "text_log")


def people_json_to_protobuf(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON people of processed_data re-encoded as People messages, by source position."""
    people = dec.good_rows(dec.decode_json(read_topic(spark, folder, "processed_data")))
    encoded = encode_rows(people, PEOPLE, PERSON_PROTO_COLUMNS).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.lit(None).cast("binary").alias("key"), "value",
    )
    out = _destination(spark, "people_json_to_protobuf").publish(encoded, "people_protobuf",
                                                                 keep=["source_partition", "source_offset"])
    return out.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), "value")


def event_protobuf_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """event_outbox encoded, decoded and encoded again, with flags for equality at each step."""
    outbox = read_table(spark, folder, "event_outbox")
    encoded = encode_rows(outbox, EVENT_STORE, EVENT_COLUMNS)
    decoded = encoded.withColumn("_d", from_protobuf_column(F.col("value"), EVENT_STORE))
    again = decoded.withColumn(
        "_again", to_protobuf_column(F.struct(*[F.col("_d")[c].alias(c) for c in EVENT_COLUMNS]), EVENT_STORE)
    )

    def expect(c: str):
        dt = outbox.schema[c].dataType
        if isinstance(dt, T.StringType):
            return F.coalesce(F.col(c), F.lit(""))
        if isinstance(dt, T.IntegerType):
            return F.coalesce(F.col(c), F.lit(0))
        return F.col(c)

    same = reduce(lambda a, b: a & b, [F.col("_d")[c].eqNullSafe(expect(c)) for c in EVENT_COLUMNS])
    same = same & F.col("_d.error").isNull()
    return again.select("outbox_id", "value", same.alias("same"), (F.col("_again") == F.col("value")).alias("reencoded_equal"))


# ------------------------------------------------------------- sources


def _envelope_copy(spark: SparkSession, name: str, source: TopicSource, commits: GroupCommits | None = None) -> DataFrame:
    base = _work(spark, name)
    copy = ParquetTable(f"{base}/messages")

    def handle(batch: DataFrame, batch_id: int) -> None:
        copy.append(batch)
        if commits is not None:
            commits.commit(batch, batch_id, source.log_to_read(spark, f"{base}/checkpoint"))

    runner.drain(runner.start(source.stream(spark, f"{base}/checkpoint"), handle, f"{base}/checkpoint",
                              runner.AVAILABLE_NOW))
    return copy.read(spark, ENVELOPE).select(*ENVELOPE_COLUMNS)


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every envelope of event_store read as a stream from the earliest offset."""
    return _envelope_copy(spark, "topic_scan", topic_source(folder, "event_store", group_id="event-scan"))


def topic_start_latest(spark: SparkSession, folder: str) -> DataFrame:
    """event_store read as a stream started at its end: nothing until messages are appended."""
    return _envelope_copy(spark, "topic_start_latest", topic_source(folder, "event_store", starting="latest"))


def topic_partition_assign(spark: SparkSession, folder: str) -> DataFrame:
    """event_store read for its three smallest partition numbers only."""
    log = read_topic(spark, folder, "event_store")
    # The partition numbers of one topic: a short list.
    first_three = [r["partition"] for r in log.select("partition").distinct().orderBy("partition").limit(3).collect()]
    return _envelope_copy(spark, "topic_partition_assign", topic_source(folder, "event_store", partitions=first_three))


def topic_resume_committed(spark: SparkSession, folder: str, group_id: str = "event-loader") -> DataFrame:
    """event_store read from a consumer group's last usable commit per partition."""
    base = _work(spark, "topic_resume_committed")
    history = read_table(spark, folder, "group_offsets")
    src = topic_source(folder, "event_store", starting="committed", group_id=group_id, commits=history)
    return _envelope_copy(spark, "topic_resume_committed", src, GroupCommits(f"{base}/commits", group_id))


# ------------------------------------------------------------- reports


def topic_format_census(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes per topic, partition and payload format over the three topics."""
    return census.topic_format_census(read_all_topics(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per event_store partition: rejected messages, tombstones among them, their offset range, and all messages."""
    return census.reject_summary(dec.decode_protobuf(read_topic(spark, folder, "event_store"), EVENT_STORE, fields=[]))


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, messages, repeated rows, unused offsets and time range."""
    return offsets.partition_offset_ranges(read_all_topics(spark, folder))


def latest_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's last commit per topic partition and whether it lies in the log."""
    return offsets.latest_committed_offsets(read_table(spark, folder, "group_offsets"), read_all_topics(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Messages each group still has to read in every partition of the topics it commits for."""
    return offsets.consumer_lag(read_table(spark, folder, "group_offsets"), read_all_topics(spark, folder))


def producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: payloads a producer sent again at later offsets."""
    return offsets.producer_retries(read_all_topics(spark, folder))


def event_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per event_store partition: delay from event time to broker time (counts and quantiles)."""
    log = read_topic(spark, folder, "event_store")
    timed = log.select("partition", "timestamp", "value")
    decoded = dec.good_rows(
        timed.withColumn("_m", from_protobuf_column(F.col("value"), EVENT_STORE, fields=["created_at"]))
        .select("partition", "timestamp", F.col("_m.created_at").alias("created_at"), F.col("_m.error").alias("error"))
    )
    return offsets.delivery_delay(decoded)


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, the ten keys holding the most messages."""
    return offsets.hot_keys(read_all_topics(spark, folder))


def event_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Event names grouped after folding case, whitespace and hyphens, with the spellings seen."""
    d = dec.decode_protobuf(read_topic(spark, folder, "event_store"), EVENT_STORE, fields=["event_name"])
    return offsets.name_variants(dec.good_rows(d), "event_name")
