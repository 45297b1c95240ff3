"""The wire scanner against a plain reader, over random bytes and made-up payloads."""

import random
import time

import numpy as np
import pyarrow as pa

from spillway.functions.protobuf import decode_payloads
from spillway.functions.wire import BYTES, GROUP, narrowed, payload_bytes, scan
from spillway.records import EVENT_STORE
from tests import wire


def top_level(payload):
    """(number, kind, value, stop) of each field as the plain reader sees it, and whether the payload is sound."""
    out, i = [], 0
    try:
        while i < len(payload):
            tag, value = wire._varint32(payload, i)
            number, kind = tag >> 3, tag & 7
            if number == 0 or kind == 4:
                raise wire.Malformed
            i = wire._skip(payload, value, number, kind)
            out.append((number, kind, wire._varint32(payload, value)[1] if kind == BYTES else value, i))
    except wire.Malformed:
        return out, False
    return out, True


def varint(n, wide=0):
    """``n`` as a varint; ``wide`` adds bits above the low 32."""
    return wire_bytes(n | wide << 32)


def wire_bytes(n):
    out = []
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def random_payload(draw, depth=0):
    out = b""
    for _ in range(draw.randint(0, 5)):
        number, kind = draw.randint(1, 20), draw.choice([0, 1, 2, 3, 5])
        out += varint(number << 3 | kind, draw.choice([0, 0, 5]))
        if kind == 0:
            out += varint(draw.getrandbits(40))
        elif kind == 2:
            body = draw.randbytes(draw.randint(0, 4))
            out += varint(len(body), draw.choice([0, 0, 9])) + body
        elif kind == GROUP:
            out += (random_payload(draw, depth + 1) if depth < 3 else b"") + varint(number << 3 | 4)
        else:
            out += bytes(8 if kind == 1 else 4)
    return out


def test_scan_reads_what_a_plain_reader_reads():
    draw = random.Random(3)
    payloads = [random_payload(draw) for _ in range(1500)] + [draw.randbytes(draw.randint(0, 12)) for _ in range(3000)]
    payloads += [p[: draw.randint(0, len(p))] for p in payloads[:1500]] + [None, b""]
    found, sound = scan(*payload_bytes(pa.array(payloads, pa.binary())[1:]))
    start = payload_bytes(pa.array(payloads, pa.binary())[1:])[1]
    have = [[] for _ in payloads[1:]]
    for m, number, kind, _, value, stop in zip(*(c.tolist() for c in found)):
        have[m].append((number, kind, value - int(start[m]), stop - int(start[m])))
    for payload, own, ok in zip(payloads[1:], have, sound.tolist()):
        want, whole = top_level(payload or b"")
        assert ok == whole and own == want, payload
    assert 1000 < np.count_nonzero(sound) < len(sound)


def test_only_the_low_32_bits_of_tags_and_lengths_count():
    name, at = b"view", varint(1 << 3, 3) + varint(7)
    payload = varint(2 << 3 | 2, 6) + varint(len(name), 1) + name + varint(9 << 3 | 2) + varint(len(at), 2) + at + varint(70 << 3, 4) + b"\x01"
    row = decode_payloads([payload, payload[:-1]], EVENT_STORE).to_pylist()
    assert row[0]["event_name"] == "view" and row[0]["created_at"].timestamp() == 7 and row[0]["error"] is None
    assert row[1]["error"] and row[1]["event_name"] is None
    assert narrowed(payload[:-1], {}) is None


def test_narrowing_refuses_what_the_scanner_calls_broken():
    draw = random.Random(4)
    payloads = [random_payload(draw) for _ in range(1000)] + [draw.randbytes(draw.randint(0, 12)) for _ in range(1000)]
    payloads += [p[: draw.randint(0, len(p))] for p in payloads[:1000]]
    payloads += [b"\x0b" * n + b"\x0c" * n for n in (99, 100, 101)] + [b"\x08" + b"\x80" * n + b"\x01" for n in (8, 9, 10)]
    found, sound = scan(*payload_bytes(pa.array(payloads, pa.binary())))
    fields = np.bincount(found.message[found.kind != GROUP], minlength=len(payloads))
    for payload, ok, n in zip(payloads, sound.tolist(), fields.tolist()):
        short = narrowed(payload, {})
        assert (short is not None) == ok, payload
        if ok:
            again, _ = scan(*payload_bytes(pa.array([short], pa.binary())))
            assert len(again.message) == n and len(short) <= len(payload)


def test_malformed_messages_do_not_hold_up_the_others():
    """A message that does not decode costs a few times as much as one that does, not hundreds of times."""
    good = b"".join(varint(n << 3 | 2) + varint(20) + b"x" * 20 for n in (1, 2, 3, 4, 6, 8)) + varint(5 << 3) + varint(4242)
    # Made up for the test: a JSON text, and an event whose name is not UTF-8.
    broken = b'{"id": "7", "name": "made up", "job": "none"}', good + varint(2 << 3 | 2) + varint(2) + b"\xff\xfe"

    def seconds(payload):
        best = float("inf")
        for _ in range(3):
            start = time.process_time()
            errors = decode_payloads([payload] * 1000, EVENT_STORE).field("error")
            best = min(best, time.process_time() - start)
        assert errors.null_count == (1000 if payload == good else 0)
        return best

    usual = seconds(good)
    for payload in broken:
        assert seconds(payload) < 50 * usual
