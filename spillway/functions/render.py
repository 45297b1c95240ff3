"""Text renderings of decoded rows, as JVM string expressions.

NULL means unset: strings render as '' and integers as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _s(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def people_sentence(name: Column, job: Column) -> Column:
    """'The Person <name> is adult (job <job>)' — no age is checked."""
    return F.concat(F.lit("The Person "), _s(name), F.lit(" is adult (job "), _s(job), F.lit(")"))


def people_received(name: Column, timestamp: Column, country: Column, job: Column, image: Column) -> Column:
    return F.concat(
        F.lit("Received: Name="), _s(name),
        F.lit(", Timestamp="), _s(timestamp),
        F.lit(", Country="), _s(country),
        F.lit(", Job="), _s(job),
        F.lit(", Image="), _s(image),
    )


def timestamp_text(seconds: Column, nanos: Column) -> Column:
    """A ``google.protobuf.Timestamp`` in Protobuf text form.

    ``seconds: S\\nnanos: N\\n`` with each zero part left out; NULL gives ''.
    """
    s = F.when(F.coalesce(seconds, F.lit(0)) != 0, F.concat(F.lit("seconds: "), seconds.cast("string"), F.lit("\n")))
    n = F.when(F.coalesce(nanos, F.lit(0)) != 0, F.concat(F.lit("nanos: "), nanos.cast("string"), F.lit("\n")))
    return F.concat(_s(s), _s(n))


def timestamp_text_of(ts: Column) -> Column:
    """Protobuf text of a Spark timestamp: seconds rounded down, the rest as nanos."""
    micros = F.unix_micros(ts)
    return timestamp_text(F.floor(micros / F.lit(1_000_000)).cast("long"), (F.pmod(micros, F.lit(1_000_000)) * 1000).cast("long"))


def event_received(
    event_store_id: Column,
    event_name: Column,
    item_number: Column,
    item_type: Column,
    user_id: Column,
    user_login: Column,
    node_code: Column,
    created_at_text: Column,
) -> Column:
    """The consumer's line for an event; node_id is not shown."""
    return F.concat(
        F.lit("Received: Event Store ID="), _s(event_store_id),
        F.lit(", Event Name="), _s(event_name),
        F.lit(", Item Number="), _s(item_number),
        F.lit(", Item Type="), _s(item_type),
        F.lit(", User ID="), F.coalesce(user_id, F.lit(0)).cast("string"),
        F.lit(", User Login="), _s(user_login),
        F.lit(", Node Code="), _s(node_code),
        F.lit(", Created At="), _s(created_at_text),
    )
