"""What a payload holds beside or inside its message type: telltale fields, and messages packed into one.

Both read the wire directly, so one malformed message inside a batch does not
take the others with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.functions.protobuf import MessageType, decode_payloads, decoded_schema
from spillway.functions.wire import BYTES, Fields, payload_bytes, scan
from spillway.session import ship_package

TOMBSTONE = "null value (tombstone)"


def holds_any_field(payload: Column, fields: dict[int, int]) -> Column:
    """Whether the top level holds one of ``fields``, by number and wire type, even with an empty value.

    False for NULL and for payloads that break the wire format.
    """

    def holds(values: pa.Array) -> pa.Array:
        found, sound = scan(*payload_bytes(values))
        wanted = np.zeros(len(sound), bool)
        for number, kind in fields.items():
            wanted[found.message[(found.number == number) & (found.kind == kind)]] = True
        return pa.array(wanted & sound)

    ship_package()
    return F.arrow_udf(holds, T.BooleanType()).asNondeterministic()(payload)


def messages_schema(element: MessageType) -> T.StructType:
    text, error = (T.StructField(name, T.StringType()) for name in ("label", "error"))
    return T.StructType([text, T.StructField("messages", T.ArrayType(decoded_schema(element))), error])


def _messages_found(values: pa.Array, number: int, label: int) -> tuple[memoryview, np.ndarray, Fields, list, list]:
    """The payloads' bytes and bounds, the copies of ``number`` in sound ones, and each payload's ``label`` and error."""
    data, start, stop = payload_bytes(values)
    found, sound = scan(data, start, stop)
    raw, texts = data.data, [""] * len(sound)
    errors = [None if ok else "broken wire format" for ok in sound.tolist()]
    for i in np.flatnonzero(~values.is_valid().to_numpy(zero_copy_only=False)).tolist():
        errors[i] = TOMBSTONE
    own = found.where((found.number == label) & (found.kind == BYTES))
    for i, a, b in zip(own.message.tolist(), own.value.tolist(), own.stop.tolist()):
        try:
            texts[i] = str(raw[a:b], "utf-8")
        except UnicodeDecodeError:
            errors[i] = errors[i] or f"invalid UTF-8 in field {label}"
    own = found.where((found.number == number) & (found.kind == BYTES))
    good = np.array([e is None for e in errors], bool)
    return raw, np.stack([start, stop]), own.where(good[own.message]), texts, errors


def messages_inside(payload: Column, element: MessageType, number: int, label: int) -> Column:
    """The messages in the repeated field ``number``, each decoded by itself: ``struct<label, messages, error>``.

    ``messages`` has one struct per copy of the field, in wire order: the
    element's fields and its own ``error``. ``label`` is the last copy of that
    text field, empty when absent. A NULL payload, one whose top level breaks the
    wire format, and one whose label is not valid UTF-8 have only an ``error``.
    What other fields hold does not matter.
    """
    schema = messages_schema(element)

    def split(values: pa.Array) -> pa.Array:
        raw, _, own, texts, errors = _messages_found(values, number, label)
        good = np.array([e is None for e in errors], bool)
        elements = decode_payloads([raw[a:b] for a, b in zip(own.value.tolist(), own.stop.tolist())], element)
        cuts = np.searchsorted(own.message, np.arange(len(good) + 1)).astype(np.int32)
        absent = pa.array(~good)
        messages = pa.ListArray.from_arrays(pa.array(cuts), elements, mask=absent) if len(good) else pa.array([], pa.list_(elements.type))
        labels = pa.array([t if e is None else None for t, e in zip(texts, errors)], pa.string())
        return pa.StructArray.from_arrays([labels, messages, pa.array(errors, pa.string())], names=schema.names)

    ship_package()
    return F.arrow_udf(split, schema).asNondeterministic()(payload)


def without_messages(payload: Column, element: MessageType, number: int, label: int, field: str, unwanted: int | str) -> Column:
    """Cuts out of the repeated field ``number`` the messages whose ``field`` is ``unwanted``: ``struct<value, cut, error>``.

    ``cut`` counts them. ``value`` is the payload without them, its other bytes
    as they were, and NULL if nothing was cut. Malformed messages inside stay. A
    payload that is malformed as a whole, as :func:`messages_inside` tells it, has
    an ``error`` and is not searched.
    """
    schema = T.StructType([T.StructField("value", T.BinaryType()), T.StructField("cut", T.IntegerType()), T.StructField("error", T.StringType())])

    def cut(values: pa.Array) -> pa.Array:
        raw, bounds, own, _, errors = _messages_found(values, number, label)
        elements = decode_payloads([raw[a:b] for a, b in zip(own.value.tolist(), own.stop.tolist())], element)
        hits = own.where(pc.fill_null(pc.equal(elements.field(field), unwanted), False).to_numpy(zero_copy_only=False))
        left, reached = {}, {}
        for i, tag, stop in zip(hits.message.tolist(), hits.tag.tolist(), hits.stop.tolist()):
            left.setdefault(i, []).append(raw[reached.get(i, bounds[0, i]) : tag])
            reached[i] = stop
        shorter = [None] * len(errors)
        for i, pieces in left.items():
            shorter[i] = b"".join([*pieces, raw[reached[i] : bounds[1, i]]])
        counts = np.bincount(hits.message, minlength=len(errors)).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(shorter, pa.binary()), pa.array(counts), pa.array(errors, pa.string())], names=schema.names)

    ship_package()
    return F.arrow_udf(cut, schema).asNondeterministic()(payload)
