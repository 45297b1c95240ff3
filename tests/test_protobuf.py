"""Protobuf decode and encode: fixed wire vectors, proto3 rules, generic
message types, and a check against an independent wire-format reader."""

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.functions.protobuf import MessageType, define_messages, from_protobuf_column, to_protobuf_column
from spillway.operators import decode as dec
from spillway.records import EVENT_COLUMNS, EVENT_STORE, PEOPLE, PERSON_PROTO_COLUMNS

from .wire import decode_event, decode_people

EVENT_HEX = "0a0265311205636c69636b1a013722014128ac02320175380242014e4a0b088781c8ac0610d8b1d055"


def _decode(spark, hexes, mt, raw=False):
    df = spark.createDataFrame([(i, None if h is None else bytes.fromhex(h)) for i, h in enumerate(hexes)], "i int, value binary")
    out = df.withColumn("m", from_protobuf_column(F.col("value"), mt, raw_timestamps=raw)).orderBy("i")
    return [r.m.asDict() for r in out.collect()]


def test_person_vectors(spark):
    rows = _decode(
        spark,
        ["0a034164611201741a02554b22036465762a0169", "", "0a01610a0162", "0a01617801", "0801", EVENT_HEX],
        PEOPLE,
    )
    def fields(r):
        return tuple(r[c] for c in PERSON_PROTO_COLUMNS)

    assert fields(rows[0]) == ("Ada", "t", "UK", "dev", "i")
    assert fields(rows[1]) == ("", "", "", "", "")
    assert rows[2]["name"] == "b"  # the last copy wins
    assert rows[3]["name"] == "a"  # unknown field 15 skipped
    assert fields(rows[4]) == ("", "", "", "", "")  # known number, wrong wire type
    assert fields(rows[5]) == ("e1", "click", "7", "A", "")  # an event read as a person
    assert all(r["error"] is None for r in rows)


def test_person_malformed_vectors(spark):
    # Corrupt payloads made up for the test: truncated, invalid UTF-8, tag
    # zero, plain text 'Hello 0', wire type 7, an end-group tag with no
    # start, and a tombstone.
    rows = _decode(spark, ["0a0561", "0a01ff", "00", "48656c6c6f2030", "0f", "0c", None], PEOPLE)
    for r in rows:
        assert r["error"]
        assert all(r[c] is None for c in PERSON_PROTO_COLUMNS)


def test_event_vectors(spark):
    rows = _decode(spark, [EVENT_HEX, "28ffffffffffffffffff01", "4a00", "4a0208014a021005", ""], EVENT_STORE)
    first = rows[0]
    assert (first["event_store_id"], first["event_name"], first["item_number"], first["item_type"]) == ("e1", "click", "7", "A")
    assert (first["user_id"], first["user_login"], first["node_id"], first["node_code"]) == (300, "u", 2, "N")
    assert first["created_at"] == datetime.datetime(2024, 1, 1, 0, 0, 7, 179575)
    assert rows[1]["user_id"] == -1
    assert rows[2]["created_at"] == datetime.datetime(1970, 1, 1)  # present but empty: the epoch
    assert rows[3]["created_at"] == datetime.datetime(1970, 1, 1, 0, 0, 1)  # copies merge; 5 ns cut
    assert rows[4]["created_at"] is None and rows[4]["user_id"] == 0 and rows[4]["event_name"] == ""


def test_event_raw_timestamps_keep_nanos(spark):
    rows = _decode(spark, ["4a0208014a021005", EVENT_HEX, ""], EVENT_STORE, raw=True)
    assert rows[0]["created_at"].asDict() == {"seconds": 1, "nanos": 5}
    assert rows[1]["created_at"].asDict() == {"seconds": 1704067207, "nanos": 179575000}
    assert rows[2]["created_at"] is None


def _encode(spark, rows, schema, mt):
    df = spark.createDataFrame(rows, schema)
    cols = [c for c in df.columns if c != "i"]
    out = df.withColumn("v", to_protobuf_column(F.struct(*cols), mt)).orderBy("i")
    return [None if r.v is None else bytes(r.v).hex() for r in out.collect()]


def test_person_encoding(spark):
    schema = "i int, name string, timestamp string, country string, job string, image string"
    got = _encode(
        spark,
        [(0, "Ada", "t", "UK", "dev", "i"), (1, None, None, None, None, None), (2, "", "", "", "", ""), (3, None, "x", None, None, None)],
        schema,
        PEOPLE,
    )
    assert got == ["0a034164611201741a02554b22036465762a0169", "", "", "120178"]


def test_event_encoding(spark):
    schema = T.StructType(
        [T.StructField("i", T.IntegerType())]
        + [T.StructField(c, EVENT_STORE.spark_schema()[c].dataType) for c in EVENT_COLUMNS]
    )
    epoch = datetime.datetime(1970, 1, 1)
    ts = datetime.datetime(2024, 1, 1, 0, 0, 7, 179575)
    rows = [
        (0, "e1", "click", "7", "A", 300, "u", 2, "N", ts),
        (1, None, None, None, None, -1, None, None, None, None),
        (2, None, None, None, None, None, None, None, None, epoch),
        (3, "", "", "", "", 0, "", 0, "", None),
    ]
    got = _encode(spark, rows, schema, EVENT_STORE)
    assert got[0] == EVENT_HEX
    assert got[1] == "28ffffffffffffffffff01"  # a negative int32 is ten bytes
    assert got[2] == "4a00"  # written even at the epoch
    assert got[3] == ""


def test_generic_message_with_nested_repeated_map_and_enum(spark):
    from google.protobuf import descriptor_pb2

    fds = descriptor_pb2.FileDescriptorSet.FromString(
        define_messages(
            "shop",
            {
                "Line": [("sku", 1, "string"), ("qty", 2, "uint32")],
                "Order": [
                    ("id", 1, "int64"),
                    ("lines", 2, "repeated .shop.Line"),
                    ("tags", 3, "repeated string"),
                    ("paid", 4, "bool"),
                    ("total", 5, "double"),
                    ("at", 6, ".google.protobuf.Timestamp"),
                    ("big", 7, "uint64"),
                ],
            },
        )
    )
    shop = fds.file[-1]
    order = next(m for m in shop.message_type if m.name == "Order")
    entry = order.nested_type.add(name="AttrsEntry")
    entry.options.map_entry = True
    FD = descriptor_pb2.FieldDescriptorProto
    entry.field.add(name="key", number=1, type=FD.TYPE_STRING, label=FD.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=FD.TYPE_INT32, label=FD.LABEL_OPTIONAL)
    order.field.add(name="attrs", number=8, type=FD.TYPE_MESSAGE, type_name=".shop.Order.AttrsEntry", label=FD.LABEL_REPEATED)
    enum = shop.enum_type.add(name="State")
    enum.value.add(name="NEW", number=0)
    enum.value.add(name="DONE", number=1)
    order.field.add(name="state", number=9, type=FD.TYPE_ENUM, type_name=".shop.State", label=FD.LABEL_OPTIONAL)
    mt = MessageType(fds.SerializeToString(), "shop.Order")

    schema = mt.spark_schema()
    assert isinstance(schema["lines"].dataType, T.ArrayType)
    assert isinstance(schema["attrs"].dataType, T.MapType)
    assert schema["state"].dataType == T.StringType()
    assert schema["big"].dataType == T.DecimalType(20, 0)

    row = {
        "id": 7, "lines": [{"sku": "a", "qty": 2}, {"sku": "b", "qty": 0}], "tags": ["x", "y"], "paid": True,
        "total": 2.5, "at": datetime.datetime(2026, 3, 2, 1, 2, 3, 4), "big": 2**64 - 1,
        "attrs": {"k": 1, "z": -3}, "state": "DONE",
    }
    import decimal

    row["big"] = decimal.Decimal(row["big"])
    df = spark.createDataFrame([row], schema)
    enc = df.select(to_protobuf_column(F.struct(*df.columns), mt).alias("value"))
    back = enc.select(from_protobuf_column(F.col("value"), mt).alias("m")).collect()[0].m.asDict(recursive=True)
    assert back.pop("error") is None
    assert back["lines"] == row["lines"] and back["tags"] == row["tags"] and back["attrs"] == row["attrs"]
    assert back["at"] == row["at"] and back["big"] == row["big"] and back["state"] == "DONE"


def test_recursive_types_are_refused():
    from google.protobuf import descriptor_pb2

    fds = descriptor_pb2.FileDescriptorSet.FromString(define_messages("tree", {"Node": [("child", 1, ".tree.Node")]}))
    with pytest.raises(ValueError, match="recursive"):
        MessageType(fds.SerializeToString(), "tree.Node").spark_schema()


_text = st.one_of(st.none(), st.text(max_size=12), st.text(alphabet="äλ日𝄞", max_size=4))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_text, _text, _text, _text, _text), min_size=1, max_size=20))
def test_person_round_trip(spark, rows):
    schema = "name string, timestamp string, country string, job string, image string"
    df = spark.createDataFrame(rows, schema)
    enc = df.select(*PERSON_PROTO_COLUMNS, to_protobuf_column(F.struct(*PERSON_PROTO_COLUMNS), PEOPLE).alias("value"))
    back = enc.select(*PERSON_PROTO_COLUMNS, from_protobuf_column(F.col("value"), PEOPLE).alias("m")).collect()
    for r in back:
        assert r.m.error is None
        for c in PERSON_PROTO_COLUMNS:
            assert r.m[c] == (r[c] if r[c] is not None else "")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_decoders_match_an_independent_wire_reader(spark, request, folder):
    import pyarrow.parquet as pq

    path = request.getfixturevalue(folder)
    for table, mt, reader, cols in (
        ("topic_people_protobuf", PEOPLE, decode_people, PERSON_PROTO_COLUMNS),
        ("topic_event_store", EVENT_STORE, decode_event, EVENT_COLUMNS),
    ):
        log = spark.read.parquet(f"{path}/{table}.parquet")
        got = {}
        for r in dec.decode_protobuf(log, mt).collect():
            got.setdefault((r.partition, r.offset), []).append(None if r.error else tuple(r[c] for c in cols))
        for r in pq.read_table(f"{path}/{table}.parquet").to_pylist():
            assert reader(r["value"]) in got[(r["partition"], r["offset"])]


def _varint(n):
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def test_a_time_beyond_spark_timestamps_rejects_only_its_message(spark):
    # A created_at of 2**62 seconds, made up for the test: it fits the wire
    # format but not a 64-bit count of microseconds.
    inner = b"\x08" + _varint(2**62)
    huge = b"\x4a" + bytes([len(inner)]) + inner
    rows = _decode(spark, [huge.hex(), EVENT_HEX], EVENT_STORE)
    assert rows[0]["error"] and rows[0]["created_at"] is None
    assert rows[1]["error"] is None and rows[1]["event_name"] == "click"
    raw = _decode(spark, [huge.hex(), EVENT_HEX], EVENT_STORE, raw=True)
    assert raw[0]["error"] and raw[1]["created_at"].asDict() == {"seconds": 1704067207, "nanos": 179575000}


def test_generic_presence_times_maps_and_wrappers(spark):
    from google.protobuf import descriptor_pb2, duration_pb2, timestamp_pb2, wrappers_pb2

    FD = descriptor_pb2.FieldDescriptorProto
    fds = descriptor_pb2.FileDescriptorSet()
    for dep in (timestamp_pb2, duration_pb2, wrappers_pb2):
        dep.DESCRIPTOR.CopyToProto(fds.file.add())
    f = fds.file.add(name="x.proto", package="x", syntax="proto3")
    f.dependency.extend(["google/protobuf/timestamp.proto", "google/protobuf/duration.proto",
                         "google/protobuf/wrappers.proto"])
    sub = f.message_type.add(name="Sub")
    sub.field.add(name="v", number=1, type=FD.TYPE_INT32, label=FD.LABEL_OPTIONAL)
    m = f.message_type.add(name="M")
    m.field.add(name="d", number=1, type=FD.TYPE_MESSAGE, type_name=".google.protobuf.Duration", label=FD.LABEL_OPTIONAL)
    m.field.add(name="ts", number=2, type=FD.TYPE_MESSAGE, type_name=".google.protobuf.Timestamp", label=FD.LABEL_REPEATED)
    entry = m.nested_type.add(name="SubsEntry")
    entry.options.map_entry = True
    entry.field.add(name="key", number=1, type=FD.TYPE_INT64, label=FD.LABEL_OPTIONAL)
    entry.field.add(name="value", number=2, type=FD.TYPE_MESSAGE, type_name=".x.Sub", label=FD.LABEL_OPTIONAL)
    m.field.add(name="subs", number=3, type=FD.TYPE_MESSAGE, type_name=".x.M.SubsEntry", label=FD.LABEL_REPEATED)
    m.oneof_decl.add(name="choice")
    m.field.add(name="a", number=4, type=FD.TYPE_STRING, label=FD.LABEL_OPTIONAL, oneof_index=0)
    m.field.add(name="b", number=5, type=FD.TYPE_INT32, label=FD.LABEL_OPTIONAL, oneof_index=0)
    m.oneof_decl.add(name="_opt")
    m.field.add(name="opt", number=6, type=FD.TYPE_INT32, label=FD.LABEL_OPTIONAL, oneof_index=1, proto3_optional=True)
    m.field.add(name="w", number=7, type=FD.TYPE_MESSAGE, type_name=".google.protobuf.StringValue", label=FD.LABEL_OPTIONAL)
    m.field.add(name="fl", number=8, type=FD.TYPE_FLOAT, label=FD.LABEL_REPEATED)
    mt = MessageType(fds.SerializeToString(), "x.M")
    schema = mt.spark_schema()
    assert isinstance(schema["d"].dataType, T.DayTimeIntervalType)
    rows = [
        {"d": datetime.timedelta(seconds=90, microseconds=5),
         "ts": [datetime.datetime(2026, 3, 2, 1, 2, 3, 4), datetime.datetime(1969, 12, 31, 23, 59, 59)],
         "subs": {1: {"v": 2}, -3: {"v": 0}}, "a": None, "b": 0, "opt": 0, "w": {"value": ""}, "fl": [1.5, -2.0]},
        {"d": None, "ts": [], "subs": {}, "a": "hi", "b": None, "opt": None, "w": None, "fl": None},
    ]
    df = spark.createDataFrame(rows, schema)
    enc = df.select(to_protobuf_column(F.struct(*df.columns), mt).alias("value"))
    back = [r.m.asDict(recursive=True) for r in enc.select(from_protobuf_column(F.col("value"), mt).alias("m")).collect()]
    first, second = back
    assert first["d"] == rows[0]["d"] and first["ts"] == rows[0]["ts"]
    assert first["subs"] == {1: {"v": 2}, -3: {"v": 0}}
    # Fields with presence keep a set zero and read NULL when absent.
    assert (first["a"], first["b"], first["opt"], first["w"]) == (None, 0, 0, {"value": ""})
    assert (second["a"], second["b"], second["opt"], second["w"], second["d"]) == ("hi", None, None, None, None)
    assert first["fl"] == [1.5, -2.0] and second["fl"] == [] and second["ts"] == []


def test_errors_by_key_check_each_payload_against_its_own_type(spark):
    from spillway.functions.protobuf import decode_errors_by_key

    person = bytes.fromhex("0a034164611201741a02554b22036465762a0169")
    rows = [("e", bytes.fromhex(EVENT_HEX)), ("p", person), ("p", bytes.fromhex("0a0561")), ("e", None),
            ("x", person)]  # the truncated payload is made up for the test
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "i int, k string, v binary")
    got = [r.err for r in df.select("i", decode_errors_by_key(F.col("k"), F.col("v"), {"e": EVENT_STORE, "p": PEOPLE})
                                    .alias("err")).orderBy("i").collect()]
    assert got[0] is None and got[1] is None
    assert got[2].startswith("undecodable ingest.People")
    assert got[3] == "null value (tombstone)" and got[4] == "no message type"
