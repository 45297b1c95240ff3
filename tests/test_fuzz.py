"""Random and mutated payloads through the decoders: every message is either
decoded exactly as an independent reader decodes it, or rejected when that
reader rejects it, and none is lost."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spillway.operators import decode as dec
from spillway.records import EVENT_COLUMNS, EVENT_STORE, PEOPLE, PERSON_PROTO_COLUMNS

from .wire import decode_event, decode_people

VALID_EVENT = bytes.fromhex("0a0265311205636c69636b1a013722014128ac02320175380242014e4a0b088781c8ac0610d8b1d055")

# Payloads made up for the test: random bytes, and valid messages with bytes
# flipped, cut or appended.
_mutated = st.builds(
    lambda cut, pos, byte, tail: (VALID_EVENT[:cut] if cut else VALID_EVENT)[:pos] + bytes([byte])
    + (VALID_EVENT[:cut] if cut else VALID_EVENT)[pos + 1:] + tail,
    st.integers(0, len(VALID_EVENT)), st.integers(0, len(VALID_EVENT) - 1), st.integers(0, 255),
    st.binary(max_size=4),
)
_payloads = st.lists(st.one_of(st.none(), st.binary(max_size=24), _mutated), min_size=1, max_size=60)


def _log(spark, payloads):
    rows = [(None, p, "t", 0, i, datetime.datetime(2026, 3, 2), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_payloads)
def test_event_decoder_agrees_with_an_independent_reader(spark, payloads):
    decoded = dec.decode_protobuf(_log(spark, payloads), EVENT_STORE)
    # Times as microseconds: random payloads reach years Python cannot hold.
    cols = [F.unix_micros(c).alias(c) if c == "created_at" else F.col(c) for c in EVENT_COLUMNS]
    out = {r.offset: r for r in decoded.select("offset", "error", *cols).collect()}
    assert len(out) == len(payloads)
    for i, p in enumerate(payloads):
        want = decode_event(p, micros=True)
        got = out[i]
        if want is None:
            assert got.error
        else:
            assert got.error is None and tuple(got[c] for c in EVENT_COLUMNS) == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_payloads)
def test_person_decoder_agrees_with_an_independent_reader(spark, payloads):
    out = {r.offset: r for r in dec.decode_protobuf(_log(spark, payloads), PEOPLE).collect()}
    for i, p in enumerate(payloads):
        want = decode_people(p)
        assert (out[i].error is not None) == (want is None)
        if want is not None:
            assert tuple(out[i][c] for c in PERSON_PROTO_COLUMNS) == want


_texts = st.lists(
    st.one_of(st.none(), st.binary(max_size=12), st.sampled_from([b"null", b" null", b"{}", b'{"id":"1"}', b"a:b"])),
    min_size=1, max_size=40,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_texts)
def test_json_good_plus_rejected_plus_dropped_is_the_input(spark, payloads):
    decoded = dec.decode_json(_log(spark, payloads))
    good = decoded.where("error is null").count()
    bad = decoded.where("error is not null").count()
    dropped = sum(1 for p in payloads if p is not None and p.decode("utf-8", "replace").lstrip(" \t\r\n").startswith("null")
                  and (len(p.decode("utf-8", "replace").lstrip(" \t\r\n")) == 4
                       or not (p.decode("utf-8", "replace").lstrip(" \t\r\n")[4].isalnum()
                               or p.decode("utf-8", "replace").lstrip(" \t\r\n")[4] in "_$")))
    assert good + bad + dropped == len(payloads)


_scalar = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=6),
                    st.decimals(allow_nan=False, allow_infinity=False, places=2, min_value=-1000, max_value=1000))
_value = st.recursive(_scalar, lambda inner: st.one_of(st.lists(inner, max_size=2),
                                                       st.dictionaries(st.text(max_size=3), inner, max_size=2)),
                      max_leaves=3)
_key = st.one_of(st.sampled_from(["id", "name", "timestamp", "country", "job", "image"]),
                 st.sampled_from(["Name", "age", ""]), st.text(max_size=4))


def _render(pairs, spacing, tail):
    import json as _json

    def dump(v):
        if hasattr(v, "as_tuple"):
            return str(v)
        return _json.dumps(v, ensure_ascii=False, default=float)

    body = ("," + spacing).join(f"{_json.dumps(k)}:{spacing}{dump(v)}" for k, v in pairs)
    return "{" + spacing + body + spacing + "}" + tail


# JSON documents made up for the test, some cut short or followed by text.
_documents = st.lists(
    st.builds(_render, st.lists(st.tuples(_key, _value), max_size=4), st.sampled_from(["", " ", "\n "]),
              st.sampled_from(["", " x", "}", "\n"])).map(lambda s: s.encode())
    | st.builds(lambda s, n: s[:n], st.builds(_render, st.lists(st.tuples(_key, _scalar), max_size=3),
                                               st.just(""), st.just("")), st.integers(0, 30)).map(lambda s: s.encode())
    | st.sampled_from([b"null", b" null", b"[]", b"'x'", b"", b"1"]),
    min_size=1, max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_documents)
def test_json_binding_agrees_with_python(spark, payloads):
    from .test_text_json import _looks_numeric, _python_strict

    out = {r.offset: r for r in dec.decode_json(_log(spark, payloads)).collect()}
    fields = ["id", "name", "timestamp", "country", "job", "image"]
    for i, p in enumerate(payloads):
        want = _python_strict(p.decode("utf-8", "replace"))
        if want == "dropped":
            assert i not in out
            continue
        got = out[i]
        if want == "error":
            assert got.error, p
        else:
            assert got.error is None, (p, got.error)
            vals = tuple("number" if (v is not None and w == "number" and _looks_numeric(v)) else v
                         for v, w in zip((got[f] for f in fields), want))
            assert vals == want, p


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=": a\t\r\nλ", max_size=8)), min_size=1, max_size=40))
def test_key_value_split_agrees_with_python(spark, lines):
    payloads = [None if s is None else s.encode() for s in lines]
    out = {r.offset: r for r in dec.decode_kv(_log(spark, payloads)).collect()}
    for i, s in enumerate(lines):
        got = out[i]
        if s is None or (s and set(s) == {":"}):
            assert got.malformed and got.key_text is None and got.value_text is None
        else:
            parts = s.split(":")
            assert (got.key_text, got.value_text, got.malformed) == (parts[0], parts[1] if len(parts) > 1 else "", False)
