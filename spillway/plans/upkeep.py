"""Jobs that repair, widen, archive and check topics, run over a folder of captured tables.

Like the functions of :mod:`spillway.plans.captures`, each takes ``(spark,
folder)``, works in a fresh folder of its own and returns what its sinks hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway import storage
from spillway.operators.compaction import last_per_key
from spillway.operators.erasure import PLACE, places_of_user, without_places, without_user_in_batches
from spillway.operators.wire_profile import wire_profile
from spillway.plans import jobs
from spillway.plans.captures import REJECTS, TOPIC_TABLES, read_table, read_topic, table_path, target_table, topic_source
from spillway.records import ENVELOPE_COLUMNS, EVENT_COLUMNS, EVENT_STORE
from spillway.sinks.exactly_once import PositionKeyedTable
from spillway.sinks.topic_log import FileTopicLog
from spillway.sources.topics import TopicSource
from spillway.streaming import runner
from spillway.streaming.catch_up import catch_up
from spillway.streaming.retries import RecentMessages
from spillway.streaming.runner import GroupCommits, ParquetTable

EVENT_TYPES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_STORE.spark_schema().fields)
WIDE_PARTITIONS = 24


def _batch_source(folder: str) -> TopicSource:
    return TopicSource(topic="event_batches", log_path=table_path(folder, "topic_event_batches"), group_id="event-loader")


def _drained(base: str, **options) -> jobs.JobOptions:
    return jobs.JobOptions(checkpoint=f"{base}/checkpoint", on_error="skip", trigger=runner.AVAILABLE_NOW, **options)


def misrouted_event_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Events that were sent to the people_protobuf topic, with their place there; they are loaded, and the people delivered."""
    base = storage.work_dir(spark, "misrouted_event_recovery")
    found = ParquetTable(f"{base}/found", f"partition int, offset long, {EVENT_TYPES}")
    people, rejects = ParquetTable(f"{base}/people"), ParquetTable(f"{base}/rejects", REJECTS)
    source = topic_source(folder, "people_protobuf", group_id="event-recovery")
    runner.drain(jobs.recover_misrouted_events(spark, source, target_table(spark, "event_store").append, people.append,
                                               _drained(base, rejects=rejects.append), copy=found.append))
    return found.read(spark)


def event_batch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every event of the event_batches topic by its place in its batch; malformed events and batches have an error."""
    base = storage.work_dir(spark, "event_batch_ingest")
    events, rejects = (PositionKeyedTable(f"{base}/{name}", within=("position",)) for name in ("event_store", "rejects"))
    runner.drain(jobs.event_batches(spark, _batch_source(folder), events, rejects, _drained(base)))
    place = "topic string, partition int, offset long, position int, batch_id string"
    schema = lambda more: spark.createDataFrame([], f"{place}, {more}").schema
    loaded = events.read(spark, schema(EVENT_TYPES)).withColumn("error", F.lit(None).cast("string"))
    aside = rejects.read(spark, schema("error string"))
    both = loaded.unionByName(aside, allowMissingColumns=True)
    return both.select("partition", "offset", "position", "batch_id", *EVENT_COLUMNS, "error")


def topic_repartition(spark: SparkSession, folder: str, topic: str = "event_store_wide") -> DataFrame:
    """event_store copied into a new topic of 24 partitions, with the order of each key kept; returns old and new places."""
    if topic == "event_store":
        raise ValueError("a topic cannot be copied into itself")
    log = FileTopicLog(f"{storage.work_dir(spark, 'topic_repartition')}/topics")
    return log.copy(read_topic(spark, folder, "event_store"), topic, WIDE_PARTITIONS)


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of the four topics, undecoded, in one table filed by topic and day."""
    base = storage.work_dir(spark, "topic_archive")
    archive = PositionKeyedTable(f"{base}/archive", filed_by=jobs.ARCHIVE_FOLDERS)
    sources = [topic_source(folder, topic, group_id="archive") for topic in TOPIC_TABLES] + [_batch_source(folder)]
    runner.drain(jobs.archive_topics(spark, sources, archive, _drained(base)))
    return archive.read(spark).select(*ENVELOPE_COLUMNS, "day")


def group_catch_up(spark: SparkSession, folder: str, group_id: str = "event-tail", per_round: int = 2_000) -> DataFrame:
    """A group's commits while it reads its backlog of event_store in rounds, in offset order."""
    base = storage.work_dir(spark, "group_catch_up")
    source = topic_source(folder, "event_store", group_id=group_id, commits=read_table(spark, folder, "group_offsets"))
    delivered = ParquetTable(f"{base}/messages")
    rounds = catch_up(spark, source, GroupCommits(f"{base}/commits", group_id), lambda batch, n: delivered.append(batch), per_round)
    return rounds.select("partition", "round", "first_offset", "last_offset", "messages", "committed")


def topic_wire_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that the messages of the three binary topics hold, found without any message type."""
    logs = [read_topic(spark, folder, topic) for topic in ("event_store", "people_protobuf")]
    return wire_profile(logs[0].union(logs[1]).union(_batch_source(folder).read(spark)))


def topic_compact(spark: SparkSession, folder: str) -> DataFrame:
    """event_store with only the last message of each key, at its old offset.

    The compacted log appears whole, in a folder of its own, under the topic's
    name; readers of the old folder are not disturbed.
    """
    log = FileTopicLog(f"{storage.work_dir(spark, 'topic_compact')}/topics")
    log.publish(last_per_key(read_topic(spark, folder, "event_store")), "event_store")
    return log.read(spark, "event_store")


def user_erasure(spark: SparkSession, folder: str, user_id: int = 4242) -> DataFrame:
    """The three topics that carry events without those of one user; all other messages stay as they were.

    The cleaned topics are published whole, in a folder of their own. Beside them,
    ``touched`` lists each message that was removed or cut and each batch that
    could not be searched, and ``report`` counts them by topic.
    """
    base = storage.work_dir(spark, "user_erasure")
    log, touched, report = FileTopicLog(f"{base}/topics"), ParquetTable(f"{base}/touched"), ParquetTable(f"{base}/report")
    single = read_topic(spark, folder, "event_store").union(read_topic(spark, folder, "people_protobuf"))
    gone = places_of_user(single, user_id).persist()
    batches = without_user_in_batches(_batch_source(folder).read(spark), user_id).persist()
    try:
        outcome = F.when(F.col("error").isNotNull(), "not searched").when(F.col("cut") > 0, "cut")
        in_batches = batches.select(*PLACE, outcome.alias("outcome"), "error").where("outcome IS NOT NULL")
        touched.append(gone.select(*PLACE, F.lit("removed").alias("outcome"), F.lit(None).cast("string").alias("error")).union(in_batches))
        report.append(touched.read(spark).groupBy("topic", "outcome").count())
        left = without_places(single, gone)
        for topic in ("event_store", "people_protobuf"):
            log.publish(left.where(F.col("topic") == topic), topic)
        log.publish(batches, "event_batches")
    finally:
        gone.unpersist()
        batches.unpersist()
    return log.read(spark, "event_store").union(log.read(spark, "people_protobuf")).union(log.read(spark, "event_batches"))


def event_table_compact(spark: SparkSession, source: TopicSource, rows_per_file: int = 100_000) -> DataFrame:
    """Events loaded once each from a stream, whose many small files are then merged; adds the ``file`` of each row."""
    base = storage.work_dir(spark, "event_table_compact")
    table = PositionKeyedTable(f"{base}/event_store")
    runner.drain(jobs.event_exactly_once(spark, source, table, _drained(base)))
    table.merge_files(spark, rows_per_file)
    return table.read(spark).select(*jobs.EXACTLY_ONCE_COLUMNS, F.col("_metadata.file_name").alias("file"))


def event_ingest_no_retries(spark: SparkSession, folder: str, per_round: int = 250_000) -> DataFrame:
    """Events loaded in offset order, without messages that their producer had sent within the hour before."""
    base = storage.work_dir(spark, "event_ingest_no_retries")
    table, rejects = PositionKeyedTable(f"{base}/event_store"), PositionKeyedTable(f"{base}/rejects")
    load = jobs.events_without_retries(table, RecentMessages(f"{base}/recent"), rejects)
    source = topic_source(folder, "event_store", group_id="event-loader")
    catch_up(spark, source, GroupCommits(f"{base}/commits", "event-loader"), load, per_round)
    return table.read(spark).select("partition", "offset", *EVENT_COLUMNS)
