"""The fields of many Protobuf payloads at once, read from the wire without a message type.

All payloads of an Arrow batch are read side by side: each step takes the next
field of every payload that has one left, as numpy arrays. Of tags and lengths
only the low 32 bits count.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

VARINT, FIXED64, BYTES, GROUP, GROUP_END, FIXED32 = range(6)
#: Groups inside groups that are followed; deeper ones count as broken, as message runtimes treat them.
MOST_OPEN = 100
_LOW = np.uint64(0xFFFFFFFF)


class Fields(NamedTuple):
    """A row per field in wire order: its message, number and wire type, where its tag and its value start, and where it stops."""

    message: np.ndarray
    number: np.ndarray
    kind: np.ndarray
    tag: np.ndarray
    value: np.ndarray
    stop: np.ndarray

    def where(self, keep: np.ndarray) -> Fields:
        return Fields(*(column[keep] for column in self))


def payload_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The payloads' bytes, and where each one starts and stops; a null one is empty."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64), np.empty(0, np.int64)
    width = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(values.buffers()[1], width)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    data = np.frombuffer(values.buffers()[2], np.uint8) if values.buffers()[2] else np.empty(0, np.uint8)
    return data, offsets[:-1], offsets[1:]


def _varints(data: np.ndarray, at: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number at each place, where it ends, and whether it is whole: in ten bytes, before ``stop``."""
    value, at, whole, more = np.zeros(len(at), np.uint64), at.copy(), np.zeros(len(at), bool), np.arange(len(at))
    for shift in range(0, 70, 7):
        more = more[at[more] < stop[more]]
        byte = data[at[more]]
        at[more] += 1
        value[more] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
        whole[more[byte < 128]] = True
        more = more[byte >= 128]
        if not len(more):
            break
    return value, at, whole


def scan(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[Fields, np.ndarray]:
    """The fields that lie at the top level of each payload, and which payloads keep the wire format.

    A group is one field; what it holds is not listed. Of a broken payload, the
    fields before the break are listed.
    """
    at, sound = start.copy(), np.ones(len(start), bool)
    depth = np.zeros(len(start), np.int64)
    opened = np.zeros((1, len(start)), np.int64)  # numbers of the groups that are open, by depth
    outer = np.zeros((2, len(start)), np.int64)  # tag and value places of each payload's outermost open group
    found, live = [], np.flatnonzero(at < stop)
    while len(live):
        end = stop[live]
        tag, value, whole = _varints(data, at[live], end)
        number, kind = ((tag & _LOW) >> np.uint64(3)).astype(np.int64), (tag & np.uint64(7)).astype(np.int64)
        whole &= (number > 0) & (kind <= FIXED32)
        after = value + np.select([kind == FIXED64, kind == FIXED32], [8, 4], 0)
        for wanted in (VARINT, BYTES):
            own = np.flatnonzero(whole & (kind == wanted))
            size, reached, ends = _varints(data, value[own], end[own])
            if wanted == BYTES:
                value[own] = reached
                reached = reached + (size & _LOW).astype(np.int64)
            after[own], whole[own] = reached, ends
        level = depth[live]
        opens, closes = whole & (kind == GROUP), whole & (kind == GROUP_END)
        whole[opens] = level[opens] < MOST_OPEN
        opens &= whole
        if opens.any():
            if level[opens].max() >= len(opened):
                opened = np.vstack([opened, np.zeros_like(opened)])
            opened[level[opens], live[opens]] = number[opens]
            first = opens & (level == 0)
            outer[:, live[first]] = at[live[first]], value[first]
            depth[live[opens]] += 1
        whole[closes] = (level[closes] > 0) & (opened[level[closes] - 1, live[closes]] == number[closes])
        closes &= whole
        depth[live[closes]] -= 1
        whole &= after <= end

        plain, group = whole & (level == 0) & ~opens, closes & (level == 1)
        found.append(Fields(live[plain], number[plain], kind[plain], at[live[plain]], value[plain], after[plain]))
        if group.any():
            found.append(Fields(live[group], number[group], np.full(group.sum(), GROUP), *outer[:, live[group]], after[group]))
        sound[live[~whole]] = False
        at[live] = after
        live = live[whole & (after < end)]
    sound &= depth == 0
    if not found:
        return Fields(*(np.empty(0, np.int64) for _ in Fields._fields)), sound
    fields = Fields(*map(np.concatenate, zip(*found)))
    return fields.where(np.lexsort((fields.tag, fields.message))), sound


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _varint_end(payload: bytes, at: int) -> int:
    """Where the number at ``at`` ends; 0 if it is not whole: in ten bytes, before the payload ends."""
    for end in range(at, min(at + 10, len(payload))):
        if payload[end] < 128:
            return end + 1
    return 0


def _low_bits(payload: bytes, at: int, end: int) -> int:
    value = 0
    for byte in reversed(payload[at : min(end, at + 5)]):
        value = value << 7 | byte & 127
    return value & 0xFFFFFFFF


def narrowed(payload: bytes, nested: dict[int, dict]) -> bytes | None:
    """The payload with tags and lengths as their low 32 bits and without groups; None if it breaks the wire format.

    Some message runtimes refuse wider tags and lengths. ``nested`` has the
    numbers of fields that are messages, with theirs in turn. The payload is read
    field by field, up to where it breaks: for a single one, arrays as in
    :func:`scan` would cost a hundred times as much.
    """
    out, opened, at = [], [], 0
    while at < len(payload):
        value = _varint_end(payload, at)
        tag = _low_bits(payload, at, value)
        number, kind = tag >> 3, tag & 7
        if not value or not number or kind > FIXED32:
            return None
        after = value
        if kind == VARINT:
            after = _varint_end(payload, value)
        elif kind == BYTES:
            value = _varint_end(payload, after)
            after = value and value + _low_bits(payload, after, value)
        elif kind in (FIXED64, FIXED32):
            after += 8 if kind == FIXED64 else 4
        elif kind == GROUP:
            if len(opened) == MOST_OPEN:
                return None
            opened.append(number)
        elif not opened or opened.pop() != number:
            return None
        if not after or after > len(payload):
            return None
        if not opened and kind not in (GROUP, GROUP_END):
            own = payload[value:after]
            if kind == BYTES:
                own = narrowed(own, nested[number]) if number in nested else own
                if own is None:
                    return None
                own = _varint(len(own)) + own
            out.append(_varint(number << 3 | kind) + own)
        at = after
    return None if opened else b"".join(out)
