"""Which fields the messages of undocumented Protobuf topics hold, told from their bytes alone.

Every text or bytes value could be a message. Tasks therefore look into each one
that keeps the wire format and count what they find by path, all in one pass.
Only when the counts of all tasks are added up is it known which fields really
are messages; what was found inside others is then dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.functions.wire import BYTES, payload_bytes, scan
from spillway.session import ship_package

#: Share of a field's non-empty values that must keep the wire format for it to be a message.
NESTED_SHARE = 0.9
_SUMS = ["occurrences", "messages", "utf8", "filled", "well_formed"]
_COUNTS = "topic string, path string, wire_type int, " + ", ".join(f"{c} long" for c in _SUMS)


def _valid_utf8(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    high = np.concatenate([[0], np.cumsum(data > 127)])
    valid = high[stop] == high[start]
    raw = data.data
    for i in np.flatnonzero(~valid).tolist():
        try:
            str(raw[start[i] : stop[i]], "utf-8")
            valid[i] = True
        except UnicodeDecodeError:
            pass
    return valid


def _count_fields(data: np.ndarray, start: np.ndarray, stop: np.ndarray, topics: list[str]) -> Iterator[dict]:
    """Counts by topic, path and wire type, level after level. Values that are opened are those of the level before."""
    names, path = np.unique(np.array(topics, object), return_inverse=True)
    paths, message, opened, before = [(topic, "") for topic in names], np.arange(len(start)), None, []
    while len(start):
        fields, sound = scan(data, start, stop)
        if opened is not None:
            for row, n in zip(before, np.bincount(opened, sound, len(before)).astype(int).tolist()):
                yield row | {"well_formed": n}
        fields = fields.where(sound[fields.message])
        own = np.stack([path[fields.message], fields.number, fields.kind], axis=1)
        kinds, which = np.unique(own, axis=0, return_inverse=True) if len(own) else (own, np.empty(0, np.int64))
        which = which.reshape(-1)
        root = message[fields.message]
        holders = np.bincount(np.unique(np.stack([which, root], axis=1), axis=0)[:, 0], minlength=len(kinds)) if len(own) else []
        is_bytes = fields.kind == BYTES
        utf8 = np.zeros(len(which))
        utf8[is_bytes] = _valid_utf8(data, fields.value[is_bytes], fields.stop[is_bytes])
        filled = is_bytes & (fields.stop > fields.value)
        sums = [np.bincount(which, weights, len(kinds)).astype(int).tolist() for weights in (None, utf8, filled)]
        before, inner = [], []
        for (outer, number, kind), n, held, valid, full in zip(kinds.tolist(), sums[0], holders, *sums[1:]):
            topic, name = paths[outer]
            inner.append((topic, f"{name}.{number}".lstrip(".")))
            before.append({"topic": topic, "path": inner[-1][1], "wire_type": kind, "occurrences": n, "messages": int(held), "utf8": valid, "filled": full, "well_formed": 0})
        paths, opened = inner, which[filled]
        start, stop, message, path = fields.value[filled], fields.stop[filled], root[filled], which[filled]
    yield from before


def wire_profile(messages: DataFrame) -> DataFrame:
    """One row per topic, path of field numbers and wire type: occurrences, messages, utf8 and nested.

    Each topic, partition and offset counts once. NULL values and those that break
    the wire format are left out. ``utf8`` counts values of wire type 2 that are
    valid text. ``nested`` says whether they are messages: some are not empty, and
    nine in ten of those keep the wire format. Only such fields are opened.
    """
    ship_package(messages.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_count_fields(*payload_bytes(batch["value"]), batch["topic"].to_pylist()))
            if rows:
                yield pa.RecordBatch.from_pylist(rows).cast(pa.schema([("topic", pa.string()), ("path", pa.string()), ("wire_type", pa.int32()), *((c, pa.int64()) for c in _SUMS)]))

    once = messages.where("value IS NOT NULL").dropDuplicates(["topic", "partition", "offset"]).select("topic", "value")
    found = once.mapInArrow(count, _COUNTS).groupBy("topic", "path", "wire_type").agg(*(F.sum(c).alias(c) for c in _SUMS)).checkpoint()
    nested = F.expr(f"filled > 0 AND well_formed >= {NESTED_SHARE} * filled")
    steps = F.split("path", r"\.")
    outer = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, 1, n), "."))
    inside = found.where(F.size(steps) > 1).select("topic", "path", F.explode(outer).alias("outer"))
    closed = inside.join(found.where(nested).select("topic", F.col("path").alias("outer")), ["topic", "outer"], "left_anti")
    return found.join(closed, ["topic", "path"], "left_anti").select("topic", "path", "wire_type", "occurrences", "messages", "utf8", nested.alias("nested"))
