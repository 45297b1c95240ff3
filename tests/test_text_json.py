"""Text lines, key/value splitting and strict JSON binding."""

import json

import pyarrow.parquet as pq
import pytest
from spillway.operators import decode as dec
from spillway.records import PERSON_JSON_FIELDS

KV_CASES = [
    ("a:b", "a", "b"),
    ("a:b:c", "a", "b"),
    ("a", "a", ""),
    ("a:", "a", ""),
    ("a::c", "a", ""),
    (":b", "", "b"),
    ("", "", ""),
    ("::c", "", ""),
    (" a : b ", " a ", " b "),
    ("k\t:\r\nv", "k\t", "\r\nv"),
    ("ключ:значение:x", "ключ", "значение"),
]


FULL = '{"id":"1","name":"Ada","timestamp":"2024-01-01 00:00:07.179575","country":"UK","job":"dev","image":"i"}'


def test_json_literal_null_gives_no_row(spark):
    log = spark.createDataFrame(
        [(b"null", "t", 0, 1), (b" null ", "t", 0, 2), (b"nullx", "t", 0, 3), (None, "t", 0, 4)],
        "value binary, topic string, partition int, offset bigint",
    )
    out = {r.offset: r.error for r in dec.decode_json(log).collect()}
    assert set(out) == {3, 4} and out[3] and out[4]


def _python_strict(text, strict=True):
    """A brute-force statement of the JSON rules with Python's parser."""
    if text is None:
        return "error"
    s = text.lstrip(" \t\r\n")
    if s.startswith("null") and (len(s) == 4 or not (s[4].isalnum() or s[4] in "_$")):
        return "dropped"

    def refuse(c):
        raise ValueError(c)

    class Obj(list):
        """The key/value pairs of a JSON object, in order."""

    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=Obj, parse_constant=refuse).raw_decode(s)
    except ValueError:
        return "error"
    if not isinstance(obj, Obj):
        return "error"
    values = {}
    for k, v in obj:
        if k not in PERSON_JSON_FIELDS:
            if strict:
                return "error"
            continue
        if isinstance(v, list):
            return "error"
        values[k] = v

    def text_of(v):
        if v is None or isinstance(v, (int, float)) and not isinstance(v, bool):
            return None if v is None else "number"
        if isinstance(v, bool):
            return "true" if v else "false"
        return v

    return tuple(text_of(values.get(f)) for f in PERSON_JSON_FIELDS)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("strict", [True, False])
def test_json_matches_brute_force(spark, request, folder, strict):
    path = request.getfixturevalue(folder)
    log = spark.read.parquet(f"{path}/topic_processed_data.parquet")
    got = {}
    for r in dec.decode_json(log, PERSON_JSON_FIELDS, strict).collect():
        if r.error:
            val = "error"
        else:
            val = tuple(
                "number" if v is not None and v.lstrip("-").replace(".", "", 1).replace("E", "").replace("e", "").replace("+", "").isdigit()
                and not isinstance(v, bool) and _looks_numeric(v) else v
                for v in (r[f] for f in PERSON_JSON_FIELDS)
            )
        got.setdefault((r.partition, r.offset), []).append(val)
    for row in pq.read_table(f"{path}/topic_processed_data.parquet").to_pylist():
        text = None if row["value"] is None else row["value"].decode("utf-8", "replace")
        want = _python_strict(text, strict)
        key = (row["partition"], row["offset"])
        if want == "dropped":
            assert key not in got or all(v is None for v in got.get(key, []))
        else:
            assert want in got[key]


def _looks_numeric(v):
    try:
        float(v)
        return True
    except ValueError:
        return False
