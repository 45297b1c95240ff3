"""The ingest jobs: a topic stream, a decoder, a projection and sinks.

Every job reads its topic once per micro-batch, decodes it with the
operators in :mod:`spillway.operators`, and hands the batch to its sinks in
``foreachBatch``. When several actions read the decoded batch (an error
check, rejects, more than one branch) it is persisted while they run and
released afterwards. There is no shuffle between source and
sink: each batch is one narrow stage from scan to write.

Malformed messages either stop the job (``on_error="fail"``, the default),
naming topic, partition and offset, before anything of that batch is
written; or are set aside (``on_error="skip"``) into ``rejects`` with their
position, bytes and reason while the good rows carry on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spillway.functions.protobuf import from_protobuf_column
from spillway.operators import decode as dec
from spillway.operators import project
from spillway.operators.census import route_by_format
from spillway.records import (
    BATCH_EVENTS_FIELD,
    BATCH_ID_FIELD,
    ENVELOPE_COLUMNS,
    EVENT_COLUMNS,
    EVENT_STORE,
    PEOPLE,
    PERSON_JSON_FIELDS,
    PERSON_PROTO_COLUMNS,
)
from spillway.sinks.console import print_lines
from spillway.sinks.exactly_once import PositionKeyedTable
from spillway.sinks.jdbc import DEFAULT_MAX_RETRIES, with_retries
from spillway.sources.topics import TopicSource
from spillway.streaming import runner
from spillway.streaming.retries import RecentMessages
from spillway.streaming.runner import GroupCommits, Writer


@dataclass
class JobOptions:
    """Settings every job shares.

    ``trigger`` is a processing-time interval (flush at least this often)
    or ``"available_now"`` to drain the topic and stop. ``commits`` records
    the group's progress after each delivered batch, in the shape of a
    broker's commit history (the checkpoint stays what a restart reads).
    """

    checkpoint: str
    on_error: str = "fail"
    rejects: Writer | None = None
    commits: GroupCommits | None = None
    trigger: str = runner.DEFAULT_TRIGGER
    max_retries: int = DEFAULT_MAX_RETRIES
    retry_backoff_seconds: float = 0.2
    name: str | None = None

    def __post_init__(self):
        if self.on_error not in ("fail", "skip"):
            raise ValueError("on_error must be 'fail' or 'skip'")


def _not_malformed(exc: BaseException) -> bool:
    return not isinstance(exc, dec.MalformedMessageError)


def retrying(write: Writer, opts: JobOptions) -> Writer:
    return with_retries(write, opts.max_retries, opts.retry_backoff_seconds, _not_malformed)


def _screen(decoded: DataFrame, opts: JobOptions) -> DataFrame:
    """Apply the error policy to a persisted, decoded batch; returns the good rows."""
    if opts.on_error == "fail":
        problem = dec.first_error(decoded)
        if problem is not None:
            raise dec.MalformedMessageError(problem)
    elif opts.rejects is not None:
        retrying(opts.rejects, opts)(dec.rejects(decoded))
    return dec.good_rows(decoded)


def _run(
    spark: SparkSession,
    source: TopicSource,
    opts: JobOptions,
    decode: Callable[[DataFrame], DataFrame],
    deliver: Callable[[DataFrame, DataFrame, int], None],
    deliveries: int = 1,
) -> StreamingQuery:
    """Stream ``source``; per batch: decode, screen errors, deliver good rows.

    ``deliveries`` is how many actions ``deliver`` runs on the batch. The
    decoded batch is cached only when more than one action reads it.
    """
    reads = deliveries + (opts.on_error == "fail") + (opts.on_error == "skip" and opts.rejects is not None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch)
        if reads > 1:
            decoded = decoded.persist()
        try:
            good = _screen(decoded, opts)
            deliver(good, decoded, batch_id)
            if opts.commits is not None:
                opts.commits.commit(batch.select("topic", "partition", "offset"), batch_id, source.log_to_read(spark, opts.checkpoint))
        finally:
            if reads > 1:
                decoded.unpersist()

    stream = source.stream(spark, opts.checkpoint)
    return runner.start(stream, handle, opts.checkpoint, opts.trigger, opts.name)


# ---------------------------------------------------------------- the jobs


def kv_text_to_table(
    spark: SparkSession,
    source: TopicSource,
    target: Writer,
    opts: JobOptions,
    print_raw: bool = True,
    raw_copy: Writer | None = None,
    pair_copy: Writer | None = None,
) -> StreamingQuery:
    """Print every raw line and append each line's key/value pair to ``target``.

    Both branches come from the same read of each micro-batch. ``raw_copy``
    and ``pair_copy`` also receive each branch with the message positions.
    """
    write = retrying(target, opts)

    def deliver(good: DataFrame, decoded: DataFrame, batch_id: int) -> None:
        raw = decoded.select("line")
        if print_raw:
            print_lines(raw)
        if raw_copy is not None:
            retrying(raw_copy, opts)(decoded.select("partition", "offset", "line"))
        write(project.kv_project(good))
        if pair_copy is not None:
            retrying(pair_copy, opts)(
                good.select("partition", "offset", F.col("key_text").alias("key"), F.col("value_text").alias("value"))
            )

    branches = 1 + print_raw + (raw_copy is not None) + (pair_copy is not None)
    return _run(spark, source, opts, dec.decode_kv, deliver, branches)


def people_json_to_table(
    spark: SparkSession, source: TopicSource, target: Writer, opts: JobOptions, strict: bool = True
) -> StreamingQuery:
    """Bind JSON people and append name, timestamp, country, job, image to ``target``."""
    write = retrying(target, opts)

    def deliver(good: DataFrame, decoded: DataFrame, batch_id: int) -> None:
        write(project.people_project(good))

    return _run(spark, source, opts, lambda b: dec.decode_json(b, PERSON_JSON_FIELDS, strict), deliver)


def event_protobuf_ingest(spark: SparkSession, source: TopicSource, target: Writer, opts: JobOptions) -> StreamingQuery:
    """Decode Protobuf events and append their first eight fields to ``target``."""
    write = retrying(target, opts)

    def deliver(good: DataFrame, decoded: DataFrame, batch_id: int) -> None:
        write(project.event_project(good))

    fields = EVENT_COLUMNS[:8]
    return _run(spark, source, opts, lambda b: dec.decode_protobuf(b, EVENT_STORE, fields=fields), deliver)


def people_protobuf_console(
    spark: SparkSession, source: TopicSource, opts: JobOptions, copy: Writer | None = None, print_out: bool = True
) -> StreamingQuery:
    """Print 'The Person <name> is adult (job <job>)' for each person message."""

    def deliver(good: DataFrame, decoded: DataFrame, batch_id: int) -> None:
        lines = project.with_people_sentence(good).select("partition", "offset", "line")
        if print_out:
            print_lines(lines)
        if copy is not None:
            copy(lines)

    branches = print_out + (copy is not None)
    return _run(spark, source, opts, lambda b: dec.decode_protobuf(b, PEOPLE, fields=["name", "job"]), deliver, branches)


def _tail(
    spark: SparkSession,
    source: TopicSource,
    opts: JobOptions,
    decode: Callable[[DataFrame], DataFrame],
    render: Callable[[DataFrame], DataFrame],
    copy: Writer | None,
    commits: GroupCommits | None,
    print_out: bool,
) -> StreamingQuery:
    """Render every message, report each bad one with its reason, carry on."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist()
        try:
            out = render(decoded).select(
                "topic", "partition", "offset",
                F.when(F.col("error").isNull(), F.col("line")).alias("line"), "error",
            )
            if print_out:
                print_lines(
                    out.select(
                        F.coalesce(
                            F.col("line"),
                            dec.malformed_message(F.col("topic"), F.col("partition"), F.col("offset"), F.col("error")),
                        ).alias("line")
                    )
                )
            if copy is not None:
                retrying(copy, opts)(out.select("partition", "offset", "line", "error"))
            if opts.rejects is not None:
                retrying(opts.rejects, opts)(dec.rejects(decoded))
            progress = commits or opts.commits
            if progress is not None:
                progress.commit(batch.select("topic", "partition", "offset"), batch_id, source.log_to_read(spark, opts.checkpoint))
        finally:
            decoded.unpersist()

    stream = source.stream(spark, opts.checkpoint)
    return runner.start(stream, handle, opts.checkpoint, opts.trigger, opts.name)


def people_topic_tail(
    spark: SparkSession,
    source: TopicSource,
    opts: JobOptions,
    copy: Writer | None = None,
    commits: GroupCommits | None = None,
    print_out: bool = True,
) -> StreamingQuery:
    """'Received: Name=…' for each person message; bad ones are reported and skipped."""
    return _tail(
        spark, source, opts, lambda b: dec.decode_protobuf(b, PEOPLE), project.with_people_received,
        copy, commits, print_out,
    )


def event_topic_tail(
    spark: SparkSession,
    source: TopicSource,
    opts: JobOptions,
    copy: Writer | None = None,
    commits: GroupCommits | None = None,
    print_out: bool = True,
) -> StreamingQuery:
    """'Received: Event Store ID=…' for each event; created_at in Protobuf text form."""
    return _tail(
        spark, source, opts, lambda b: dec.decode_protobuf(b, EVENT_STORE, raw_timestamps=True),
        project.with_event_received, copy, commits, print_out,
    )


EXACTLY_ONCE_COLUMNS = ["topic", "partition", "offset", *EVENT_COLUMNS]


def event_exactly_once(
    spark: SparkSession, source: TopicSource, table: PositionKeyedTable, opts: JobOptions
) -> StreamingQuery:
    """Load decoded events keyed by topic position: retries and restarts add no duplicates."""
    write = retrying(table.write_batch, opts)

    def deliver(good: DataFrame, decoded: DataFrame, batch_id: int) -> None:
        write(good.select(*EXACTLY_ONCE_COLUMNS), batch_id)

    # The table reads a batch more than once: for its offset ranges and for its rows.
    return _run(spark, source, opts, lambda b: dec.decode_protobuf(b, EVENT_STORE), deliver, deliveries=2)


def events_without_retries(
    table: PositionKeyedTable, recent: RecentMessages, rejects: PositionKeyedTable | None = None
) -> Callable[[DataFrame, int], None]:
    """A handler that loads decoded events but leaves out messages sent again shortly after.

    For readers that deliver each partition in offset order: ``catch_up``, or a
    Kafka stream's ``foreachBatch``. Malformed messages go to ``rejects``, sent
    again or not.
    """

    def deliver(batch: DataFrame, number: int) -> None:
        marked = recent.marked(batch, number).drop("key", "timestamp", "timestampType")  # no longer needed, so neither sent nor cached
        marked = marked.withColumn("_event", from_protobuf_column(F.col("value"), EVENT_STORE)).persist()
        try:
            sent, error = marked.where("offset IS NOT NULL"), F.col("_event.error")
            new = sent.where(error.isNull() & ~F.col("retry")).select("topic", "partition", "offset", *[F.col("_event")[c].alias(c) for c in EVENT_COLUMNS])
            table.write_batch(new, number)
            if rejects is not None:
                rejects.write_batch(sent.where(error.isNotNull()).select("topic", "partition", "offset", "value", error.alias("error")), number)
            recent.remember(marked, number)
        finally:
            marked.unpersist()

    return deliver


EVENT_PLACE = ["topic", "partition", "offset", "position", "batch_id"]


def event_batches(
    spark: SparkSession, source: TopicSource, events: PositionKeyedTable, rejects: PositionKeyedTable, opts: JobOptions
) -> StreamingQuery:
    """Load the events that come in batches one by one, and set malformed events and batches aside with their place.

    Both tables are keyed by topic position and hold ``position`` within it, so
    retries and restarts add nothing.
    """
    decode = lambda b: dec.decode_batches(b, EVENT_STORE, BATCH_EVENTS_FIELD, BATCH_ID_FIELD, "batch_id")

    def deliver(good: DataFrame, decoded: DataFrame, batch_id: int) -> None:
        retrying(events.write_batch, opts)(good.select(*EVENT_PLACE, *EVENT_COLUMNS), batch_id)
        bad = decoded.where(F.col("error").isNotNull())
        retrying(rejects.write_batch, opts)(bad.select(*EVENT_PLACE, "error"), batch_id)

    return _run(spark, source, opts, decode, deliver, deliveries=4)


def recover_misrouted_events(
    spark: SparkSession, source: TopicSource, events: Writer, people: Writer, opts: JobOptions, copy: Writer | None = None
) -> StreamingQuery:
    """Load the events found on a people topic, and deliver the people that remain.

    ``events`` takes the columns of the event table; ``copy`` also gets each
    event's partition, offset and all its fields.
    """

    def deliver(good: DataFrame, decoded: DataFrame, batch_id: int) -> None:
        found = good.where("kind = 'event'").select("partition", "offset", *[f"event.{c}" for c in EVENT_COLUMNS])
        retrying(events, opts)(project.event_project(found))
        retrying(people, opts)(good.where("kind = 'person'").select("partition", "offset", *[f"person.{c}" for c in PERSON_PROTO_COLUMNS]))
        if copy is not None:
            retrying(copy, opts)(found)

    return _run(spark, source, opts, dec.split_events_from_people, deliver, deliveries=3)


ARCHIVE_FOLDERS = ("topic", "day")


def archive_topics(spark: SparkSession, sources: list[TopicSource], archive: PositionKeyedTable, opts: JobOptions) -> StreamingQuery:
    """File every message of several topics, undecoded, by topic and the UTC day of its timestamp.

    One stream reads all topics. A message that arrives late goes to its own day.
    """
    day = F.expr("date_from_unix_date(int((unix_micros(timestamp) - pmod(unix_micros(timestamp), 86400000000)) div 86400000000))")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A first batch may be a long backlog: it is read once, so a copy in the cache would be of no use.
        cached = archive.reads_per_batch(spark) > 1
        if cached:
            batch = batch.persist()
        try:
            retrying(archive.write_batch, opts)(batch.withColumn("day", day), batch_id)
        finally:
            if cached:
                batch.unpersist()

    stream = reduce(DataFrame.union, [source.stream(spark, opts.checkpoint).select(*ENVELOPE_COLUMNS) for source in sources])
    return runner.start(stream, handle, opts.checkpoint, opts.trigger, opts.name)


def route_processed_data(
    spark: SparkSession, source: TopicSource, routes: dict[str, Writer], opts: JobOptions
) -> StreamingQuery:
    """Split a key/value + JSON topic, in one read, into pair, person and reject tables."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = route_by_format(batch).persist()
        try:
            for name, write in routes.items():
                retrying(write, opts)(routed.where(F.col("route") == name))
            if opts.commits is not None:
                opts.commits.commit(batch.select("topic", "partition", "offset"), batch_id, source.log_to_read(spark, opts.checkpoint))
        finally:
            routed.unpersist()

    stream = source.stream(spark, opts.checkpoint)
    return runner.start(stream, handle, opts.checkpoint, opts.trigger, opts.name)
