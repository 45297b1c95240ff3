"""Protobuf payloads as Spark columns.

Messages are described by a ``FileDescriptorSet`` (the output of
``protoc --descriptor_set_out`` or one built with :func:`define_messages`),
so any message type can be decoded or encoded, not only the two the ingest
jobs use. The wire format is handled by the ``protobuf`` runtime inside
Arrow-batched UDFs: rows cross the JVM/Python boundary in column batches and
each Python worker builds its message classes once.

Decoding follows the proto3 rules: fields may arrive in any order, the last
copy of a scalar wins, copies of a nested message merge, unknown field
numbers and known numbers with another wire type are skipped, and absent
scalars read as their defaults. A payload that breaks the wire format, holds
invalid UTF-8 in a string field, or is NULL (a tombstone) gives NULL fields
and a non-empty ``error``. Of tags and lengths only the low 32 bits count.
"""

from __future__ import annotations

import decimal
import functools
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from google.protobuf import descriptor as _d
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf import duration_pb2, timestamp_pb2
from google.protobuf.message import DecodeError

from spillway.functions.wire import narrowed
from spillway.session import ship_package

_FD = descriptor_pb2.FieldDescriptorProto
_TIMESTAMP = "google.protobuf.Timestamp"
_DURATION = "google.protobuf.Duration"
_UTC = "UTC"

# Scalar type names accepted by define_messages, mapped to descriptor types.
_SCALAR_TYPES = {
    "double": _FD.TYPE_DOUBLE,
    "float": _FD.TYPE_FLOAT,
    "int64": _FD.TYPE_INT64,
    "uint64": _FD.TYPE_UINT64,
    "int32": _FD.TYPE_INT32,
    "fixed64": _FD.TYPE_FIXED64,
    "fixed32": _FD.TYPE_FIXED32,
    "bool": _FD.TYPE_BOOL,
    "string": _FD.TYPE_STRING,
    "bytes": _FD.TYPE_BYTES,
    "uint32": _FD.TYPE_UINT32,
    "sfixed32": _FD.TYPE_SFIXED32,
    "sfixed64": _FD.TYPE_SFIXED64,
    "sint32": _FD.TYPE_SINT32,
    "sint64": _FD.TYPE_SINT64,
}


@dataclass(frozen=True)
class MessageType:
    """A message type: a serialized ``FileDescriptorSet`` and a full name."""

    descriptor_set: bytes
    full_name: str

    @classmethod
    def from_descriptor_file(cls, path: str, full_name: str) -> "MessageType":
        with open(path, "rb") as fh:
            return cls(fh.read(), full_name)

    def descriptor(self) -> _d.Descriptor:
        return _pool(self.descriptor_set).FindMessageTypeByName(self.full_name)

    def spark_schema(self, raw_timestamps: bool = False) -> T.StructType:
        """The Spark struct a decoded message becomes, without ``error``."""
        return _struct_type(self.descriptor(), raw_timestamps, ())


def define_messages(
    package: str, messages: dict[str, list[tuple[str, int, str]]], file_name: str | None = None
) -> bytes:
    """Build a proto3 ``FileDescriptorSet`` from field lists.

    Each field is ``(name, number, type)``; ``type`` is a scalar name such as
    ``"string"`` or ``"int32"``, a fully qualified message name with a leading
    dot (``".google.protobuf.Timestamp"``), and may be prefixed ``"repeated "``.
    """
    fdp = descriptor_pb2.FileDescriptorProto(
        name=file_name or f"{package.replace('.', '/')}.proto", package=package, syntax="proto3"
    )
    deps = set()
    for msg_name, fields in messages.items():
        mp = fdp.message_type.add(name=msg_name)
        for name, number, ftype in fields:
            label = _FD.LABEL_OPTIONAL
            if ftype.startswith("repeated "):
                label, ftype = _FD.LABEL_REPEATED, ftype[len("repeated "):]
            fp = mp.field.add(name=name, number=number, label=label)
            if ftype.startswith("."):
                fp.type = _FD.TYPE_MESSAGE
                fp.type_name = ftype
                if ftype == "." + _TIMESTAMP:
                    deps.add(timestamp_pb2.DESCRIPTOR)
                elif ftype == "." + _DURATION:
                    deps.add(duration_pb2.DESCRIPTOR)
            else:
                fp.type = _SCALAR_TYPES[ftype]
    fds = descriptor_pb2.FileDescriptorSet()
    for dep in sorted(deps, key=lambda d: d.name):
        fdp.dependency.append(dep.name)
        dep.CopyToProto(fds.file.add())
    fds.file.append(fdp)
    return fds.SerializeToString(deterministic=True)


# --------------------------------------------------------------------------
# Descriptor handling, cached per Python process (driver or worker).


@functools.lru_cache(maxsize=32)
def _pool(descriptor_set: bytes) -> descriptor_pool.DescriptorPool:
    fds = descriptor_pb2.FileDescriptorSet.FromString(descriptor_set)
    pool = descriptor_pool.DescriptorPool()
    pending = list(fds.file)
    added: set[str] = set()
    # Add files after their dependencies, whatever order the set lists them in.
    while pending:
        progress = False
        for fdp in list(pending):
            if all(dep in added for dep in fdp.dependency):
                pool.Add(fdp)
                added.add(fdp.name)
                pending.remove(fdp)
                progress = True
        if not progress:
            missing = {d for f in pending for d in f.dependency} - added
            raise ValueError(f"descriptor set lacks dependencies: {sorted(missing)}")
    return pool


@functools.lru_cache(maxsize=64)
def _message_class(descriptor_set: bytes, full_name: str):
    return message_factory.GetMessageClass(_pool(descriptor_set).FindMessageTypeByName(full_name))


def _is_map(fd: _d.FieldDescriptor) -> bool:
    return (
        fd.type == _d.FieldDescriptor.TYPE_MESSAGE
        and fd.message_type.GetOptions().map_entry
    )


def _is_repeated(fd: _d.FieldDescriptor) -> bool:
    return fd.is_repeated


def _scalar_type(fd: _d.FieldDescriptor) -> T.DataType:
    t = fd.type
    D = _d.FieldDescriptor
    if t in (D.TYPE_INT32, D.TYPE_SINT32, D.TYPE_SFIXED32):
        return T.IntegerType()
    if t in (D.TYPE_INT64, D.TYPE_SINT64, D.TYPE_SFIXED64, D.TYPE_UINT32, D.TYPE_FIXED32):
        return T.LongType()
    if t in (D.TYPE_UINT64, D.TYPE_FIXED64):
        return T.DecimalType(20, 0)
    if t == D.TYPE_BOOL:
        return T.BooleanType()
    if t == D.TYPE_FLOAT:
        return T.FloatType()
    if t == D.TYPE_DOUBLE:
        return T.DoubleType()
    if t == D.TYPE_BYTES:
        return T.BinaryType()
    # strings and enums (by name)
    return T.StringType()


def _field_type(fd: _d.FieldDescriptor, raw_ts: bool, seen: tuple) -> T.DataType:
    if _is_map(fd):
        kf, vf = fd.message_type.fields_by_name["key"], fd.message_type.fields_by_name["value"]
        return T.MapType(_single_type(kf, raw_ts, seen), _single_type(vf, raw_ts, seen), True)
    single = _single_type(fd, raw_ts, seen)
    return T.ArrayType(single, True) if _is_repeated(fd) else single


def _single_type(fd: _d.FieldDescriptor, raw_ts: bool, seen: tuple) -> T.DataType:
    if fd.type != _d.FieldDescriptor.TYPE_MESSAGE:
        return _scalar_type(fd)
    name = fd.message_type.full_name
    if name == _TIMESTAMP and not raw_ts:
        return T.TimestampType()
    if name == _DURATION:
        return T.DayTimeIntervalType(T.DayTimeIntervalType.DAY, T.DayTimeIntervalType.SECOND)
    return _struct_type(fd.message_type, raw_ts, seen)


def _struct_type(desc: _d.Descriptor, raw_ts: bool, seen: tuple) -> T.StructType:
    if desc.full_name in seen:
        raise ValueError(f"recursive message type {desc.full_name} cannot become a Spark schema")
    seen = seen + (desc.full_name,)
    if desc.full_name == _TIMESTAMP and raw_ts:
        return T.StructType([T.StructField("seconds", T.LongType()), T.StructField("nanos", T.IntegerType())])
    return T.StructType(
        [T.StructField(f.name, _field_type(f, raw_ts, seen), True) for f in desc.fields]
    )


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.FloatType):
        return pa.float32()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.BinaryType):
        return pa.binary()
    if isinstance(dt, T.DecimalType):
        return pa.decimal128(dt.precision, dt.scale)
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz=_UTC)
    if isinstance(dt, T.DayTimeIntervalType):
        return pa.duration("us")
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(_arrow_type(dt.keyType), _arrow_type(dt.valueType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"unsupported type {dt}")


# --------------------------------------------------------------------------
# Message -> Python values (decode side).


_MICROS_MIN, _MICROS_MAX = -(2**63), 2**63 - 1


def _timestamp_micros(ts) -> int:
    """Whole microseconds; digits below a microsecond are cut toward zero.

    A time that does not fit a Spark timestamp makes the message malformed
    rather than failing its whole batch.
    """
    micros = ts.seconds * 1_000_000 + int(ts.nanos / 1000)
    if not _MICROS_MIN <= micros <= _MICROS_MAX:
        raise ValueError(f"time out of range: {ts.seconds} s")
    return micros


def _raw_timestamp(ts) -> dict:
    """Seconds and nanoseconds as sent; the same times are refused as for a timestamp."""
    _timestamp_micros(ts)
    return {"seconds": ts.seconds, "nanos": ts.nanos}


def _value_reader(fd: _d.FieldDescriptor, raw_ts: bool):
    """A function from a single (non-repeated) field value to a Python value."""
    D = _d.FieldDescriptor
    if fd.type == D.TYPE_MESSAGE:
        name = fd.message_type.full_name
        if name == _TIMESTAMP and not raw_ts:
            return _timestamp_micros
        if name == _TIMESTAMP:
            return _raw_timestamp
        if name == _DURATION:
            return _timestamp_micros
        return _message_reader(fd.message_type, raw_ts)
    if fd.type == D.TYPE_ENUM:
        values = {v.number: v.name for v in fd.enum_type.values}
        return lambda v: values.get(v, str(v))
    if fd.type in (D.TYPE_UINT64, D.TYPE_FIXED64):
        return decimal.Decimal
    return None  # the runtime value is already what Arrow needs


def _field_reader(fd: _d.FieldDescriptor, raw_ts: bool):
    name = fd.name
    if _is_map(fd):
        kf, vf = fd.message_type.fields_by_name["key"], fd.message_type.fields_by_name["value"]
        kr, vr = _value_reader(kf, raw_ts), _value_reader(vf, raw_ts)
        kr = kr or (lambda x: x)
        vr = vr or (lambda x: x)
        return lambda m: [(kr(k), vr(v)) for k, v in sorted(getattr(m, name).items())]
    vr = _value_reader(fd, raw_ts)
    if _is_repeated(fd):
        if vr is None:
            return lambda m: list(getattr(m, name))
        return lambda m: [vr(v) for v in getattr(m, name)]
    if fd.type == _d.FieldDescriptor.TYPE_MESSAGE or fd.has_presence:
        # Fields with presence read NULL when absent.
        vr = vr or (lambda x: x)
        return lambda m: vr(getattr(m, name)) if m.HasField(name) else None
    if vr is None:
        return lambda m: getattr(m, name)
    return lambda m: vr(getattr(m, name))


def _message_reader(desc: _d.Descriptor, raw_ts: bool):
    readers = [(f.name, _field_reader(f, raw_ts)) for f in desc.fields]
    return lambda m: {n: r(m) for n, r in readers}


def _is_plain(fd: _d.FieldDescriptor) -> bool:
    """A field whose runtime value is already the Spark value."""
    D = _d.FieldDescriptor
    return not (
        _is_repeated(fd)
        or fd.has_presence
        or fd.type in (D.TYPE_MESSAGE, D.TYPE_ENUM, D.TYPE_UINT64, D.TYPE_FIXED64)
    )


@functools.lru_cache(maxsize=64)
def _row_plan(descriptor_set: bytes, full_name: str, raw_ts: bool, fields: tuple | None):
    """How to read one message into a tuple, and where each field lands.

    Plain fields are read with one ``attrgetter`` call; the rest through
    their converters. Returns (reader, width, positions, names, arrow types).
    """
    desc = _pool(descriptor_set).FindMessageTypeByName(full_name)
    chosen = [f for f in desc.fields if fields is None or f.name in fields]
    plain = [f for f in chosen if _is_plain(f)]
    special = [f for f in chosen if not _is_plain(f)]
    order = [f.name for f in plain + special]
    if len(plain) > 1:
        get_plain = operator.attrgetter(*[f.name for f in plain])
    elif plain:
        one = operator.attrgetter(plain[0].name)
        def get_plain(m):
            return (one(m),)
    else:
        def get_plain(m):
            return ()
    readers = [_field_reader(f, raw_ts) for f in special]
    if readers:
        def read(m):
            return (*get_plain(m), *[r(m) for r in readers])
    else:
        read = get_plain
    positions = [order.index(f.name) for f in chosen]
    types = [_arrow_type(_field_type(f, raw_ts, (desc.full_name,))) for f in chosen]
    return read, len(order), positions, [f.name for f in chosen], types


def _payload_views(values: pa.Array) -> list:
    """Each payload as a slice of the Arrow data buffer (None for NULL), without copying."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    n = len(values)
    if n == 0:
        return []
    _, offsets_buf, data_buf = values.buffers()[:3]
    width = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets_buf, dtype=width)[values.offset: values.offset + n + 1].tolist()
    data = memoryview(data_buf) if data_buf is not None else memoryview(b"")
    valid = values.is_valid().to_pylist() if values.null_count else None
    return [
        data[offsets[i]:offsets[i + 1]] if valid is None or valid[i] else None
        for i in range(n)
    ]


def _message_fields(desc: _d.Descriptor, open_types: tuple = ()) -> dict[int, dict]:
    """Numbers of the fields that are messages, with those of their types; a type inside itself is not followed."""
    inner = {f.number: f.message_type for f in desc.fields if f.message_type is not None and f.message_type.full_name not in open_types}
    return {number: _message_fields(t, (*open_types, desc.full_name)) for number, t in inner.items()}


@functools.lru_cache(maxsize=64)
def _parser(descriptor_set: bytes, full_name: str):
    """Payload to message. What the runtime refuses is tried again with tags and lengths cut to 32 bits."""
    cls = _message_class(descriptor_set, full_name)
    nested = _message_fields(cls.DESCRIPTOR)

    def parse(payload):
        try:
            return cls.FromString(payload)
        except DecodeError:
            narrow = narrowed(bytes(payload), nested)
            if narrow is None:
                raise
            return cls.FromString(narrow)

    return parse


def decode_payloads(payloads: list, mt: MessageType, raw_ts: bool = False, fields: tuple | None = None) -> pa.StructArray:
    """Payloads (bytes or None) as structs of the message's fields and ``error``."""
    read, width, positions, names, types = _row_plan(mt.descriptor_set, mt.full_name, raw_ts, fields)
    parse = _parser(mt.descriptor_set, mt.full_name)
    empty = (None,) * width
    prefix = f"Error parsing message with type '{mt.full_name}': "
    rows: list = []
    errors: list = []
    for payload in payloads:
        if payload is None:
            rows.append(empty)
            errors.append("null value (tombstone)")
            continue
        try:
            rows.append(read(parse(payload)))
            errors.append(None)
        except Exception as exc:  # DecodeError, or a value Arrow cannot hold
            rows.append(empty)
            errors.append(f"undecodable {mt.full_name}: {str(exc).replace(prefix, '')}")
    cols = list(zip(*rows)) if rows and width else [()] * width
    arrays = [pa.array(cols[p], type=t) for p, t in zip(positions, types)]
    arrays.append(pa.array(errors, type=pa.string()))
    return pa.StructArray.from_arrays(arrays, names=names + ["error"])


def decoded_schema(mt: MessageType, raw_timestamps: bool = False, fields=None) -> T.StructType:
    """Schema of :func:`from_protobuf_column`: the chosen fields plus ``error``."""
    full = mt.spark_schema(raw_timestamps)
    keep = [f for f in full.fields if fields is None or f.name in fields]
    return T.StructType(keep + [T.StructField("error", T.StringType(), True)])


# Which decoder/encoder to use: "arrow" (the protobuf runtime in Arrow UDFs,
# always available) or "native" (Spark's from_protobuf / to_protobuf, which
# need the spark-protobuf package on the cluster and stay in the JVM).
DEFAULT_BACKEND = "arrow"
_NATIVE_OPTIONS = {"mode": "PERMISSIVE", "emit.default.values": "true", "upcast.unsigned.ints": "true"}


def native_available(spark=None) -> bool:
    """True when Spark's Protobuf functions can be planned in this session."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return False
    try:
        from pyspark.sql.protobuf.functions import from_protobuf

        probe = define_messages("probe", {"P": [("a", 1, "string")]})
        spark.range(0).select(from_protobuf(F.lit(b""), "probe.P", binaryDescriptorSet=probe)).schema
        return True
    except Exception:
        return False


def _native_decode(payload: Column, mt: MessageType, fields: tuple | None) -> Column:
    """Decoding in the JVM. Malformed payloads get a generic reason: Spark's
    permissive mode returns NULL without saying why."""
    from pyspark.sql.protobuf.functions import from_protobuf

    m = from_protobuf(payload, mt.full_name, options=_NATIVE_OPTIONS, binaryDescriptorSet=mt.descriptor_set)
    names = [f.name for f in decoded_schema(mt, False, fields).fields if f.name != "error"]
    error = F.when(payload.isNull(), F.lit("null value (tombstone)")).when(
        m.isNull(), F.lit(f"undecodable {mt.full_name}")
    )
    return F.struct(*[F.when(m.isNotNull(), m[n]).alias(n) for n in names], error.alias("error"))


def from_protobuf_column(
    payload: Column, mt: MessageType, raw_timestamps: bool = False, fields=None, backend: str | None = None
) -> Column:
    """Decode a binary column into ``struct<fields..., error string>``.

    ``fields`` limits decoding to some top-level fields (column pruning
    cannot see inside a UDF). ``raw_timestamps`` keeps
    ``google.protobuf.Timestamp`` fields as ``struct<seconds, nanos>`` with
    their exact nanoseconds instead of a microsecond ``timestamp`` (Arrow
    backend only). ``backend`` overrides :data:`DEFAULT_BACKEND`.
    """
    fields_t = tuple(fields) if fields is not None else None
    if (backend or DEFAULT_BACKEND) == "native" and not raw_timestamps:
        return _native_decode(payload, mt, fields_t)
    schema = decoded_schema(mt, raw_timestamps, fields_t)

    def decode(values: pa.Array) -> pa.Array:
        return decode_payloads(_payload_views(values), mt, raw_timestamps, fields_t)

    ship_package()
    udf = F.arrow_udf(decode, schema).asNondeterministic()
    return udf(payload)


def decode_errors_by_key(key: Column, payload: Column, types: dict[str, MessageType]) -> Column:
    """Why each payload does not decode as the message type its key names.

    NULL when it decodes; ``"no message type"`` for keys without a type.
    Checks a column that mixes message types (such as several topics) in one
    Arrow-batched pass, without splitting it by key first.
    """
    def errors(keys: pa.Array, values: pa.Array) -> pa.Array:
        key_list = keys.to_pylist()
        out: list = [None] * len(key_list)
        views = _payload_views(values)
        parsers = {k: _parser(mt.descriptor_set, mt.full_name) for k, mt in types.items()}
        for i, (k, v) in enumerate(zip(key_list, views)):
            parse = parsers.get(k)
            if parse is None:
                out[i] = "no message type"
            elif v is None:
                out[i] = "null value (tombstone)"
            else:
                try:
                    parse(v)
                except Exception as exc:
                    out[i] = f"undecodable {types[k].full_name}: {exc}"
        return pa.array(out, type=pa.string())

    ship_package()
    return F.arrow_udf(errors, T.StringType()).asNondeterministic()(key, payload)


# --------------------------------------------------------------------------
# Python values -> message (encode side).


def _time_value(v):
    """A Timestamp or Duration for a message constructor: whole microseconds
    (seconds rounded down) or a raw ``{seconds, nanos}`` struct."""
    if isinstance(v, dict):
        return {"seconds": v.get("seconds") or 0, "nanos": v.get("nanos") or 0}
    s, us = divmod(int(v), 1_000_000)
    return {"seconds": s, "nanos": us * 1000}


def _ctor_converter(fd: _d.FieldDescriptor):
    """A function from a Python value of the Spark column to what the
    message constructor takes for ``fd``; None when no change is needed."""
    D = _d.FieldDescriptor
    if _is_map(fd):
        vf = fd.message_type.fields_by_name["value"]
        vc = _single_converter(vf)
        if vc is None:
            return lambda v: {k: x for k, x in v if x is not None}
        return lambda v: {k: vc(x) for k, x in v if x is not None}
    single = _single_converter(fd)
    if _is_repeated(fd):
        if fd.type == D.TYPE_MESSAGE:
            return lambda v: [single(x) if x is not None else {} for x in v]
        if single is None:
            return lambda v: [x for x in v if x is not None]
        return lambda v: [single(x) for x in v if x is not None]
    return single


def _single_converter(fd: _d.FieldDescriptor):
    D = _d.FieldDescriptor
    if fd.type == D.TYPE_MESSAGE:
        if fd.message_type.full_name in (_TIMESTAMP, _DURATION):
            return _time_value
        return _message_converter(fd.message_type)
    if fd.type == D.TYPE_ENUM:
        numbers = {v.name: v.number for v in fd.enum_type.values}
        return lambda v: numbers[v] if v in numbers else int(v)
    if fd.type in (D.TYPE_UINT64, D.TYPE_FIXED64):
        return int
    return None


def _message_converter(desc: _d.Descriptor):
    convs = {f.name: _ctor_converter(f) for f in desc.fields}

    def convert(v: dict) -> dict:
        out = {}
        for k, x in v.items():
            if x is None:
                continue
            c = convs[k]
            out[k] = c(x) if c is not None else x
        return out

    return convert


def _has_map(desc: _d.Descriptor, seen: tuple = ()) -> bool:
    if desc.full_name in seen:
        return False
    for f in desc.fields:
        if _is_map(f):
            return True
        if f.type == _d.FieldDescriptor.TYPE_MESSAGE and _has_map(f.message_type, seen + (desc.full_name,)):
            return True
    return False


def _column_values(arr: pa.Array) -> list:
    """Python values of an Arrow column, with times as whole microseconds."""
    t = arr.type
    if pa.types.is_timestamp(t):
        return arr.cast(pa.timestamp("us", tz=_UTC) if t.tz else pa.timestamp("us")).cast(pa.int64()).to_pylist()
    if pa.types.is_duration(t):
        return arr.cast(pa.duration("us")).cast(pa.int64()).to_pylist()
    if pa.types.is_struct(t):
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        names = [t.field(i).name for i in range(t.num_fields)]
        kids = [_column_values(arr.field(i)) for i in range(t.num_fields)]
        valid = arr.is_valid().to_pylist()
        return [dict(zip(names, vals)) if ok else None for ok, vals in zip(valid, zip(*kids))] if kids else [
            {} if ok else None for ok in valid]
    if _has_time(t):
        return [_convert_times(v, t) for v in arr.to_pylist()]
    return arr.to_pylist()


def _has_time(t: pa.DataType) -> bool:
    if pa.types.is_timestamp(t) or pa.types.is_duration(t):
        return True
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        return _has_time(t.value_type)
    if pa.types.is_map(t):
        return _has_time(t.item_type)
    if pa.types.is_struct(t):
        return any(_has_time(t.field(i).type) for i in range(t.num_fields))
    return False


def _convert_times(v, t: pa.DataType):
    import datetime as _dt

    if v is None:
        return None
    if pa.types.is_timestamp(t):
        epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) if v.tzinfo else _dt.datetime(1970, 1, 1)
        return (v - epoch) // _dt.timedelta(microseconds=1)
    if pa.types.is_duration(t):
        return v // _dt.timedelta(microseconds=1)
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        return [_convert_times(x, t.value_type) for x in v]
    if pa.types.is_map(t):
        return [(k, _convert_times(x, t.item_type)) for k, x in v]
    if pa.types.is_struct(t):
        return {t.field(i).name: _convert_times(v.get(t.field(i).name), t.field(i).type) for i in range(t.num_fields)}
    return v


@functools.lru_cache(maxsize=64)
def _encode_plan(descriptor_set: bytes, full_name: str):
    desc = _pool(descriptor_set).FindMessageTypeByName(full_name)
    return {f.name: _ctor_converter(f) for f in desc.fields}, _has_map(desc)


def _encode_batch(rows: pa.Array, mt: MessageType) -> pa.Array:
    cls = _message_class(mt.descriptor_set, mt.full_name)
    convs, has_map = _encode_plan(mt.descriptor_set, mt.full_name)
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    t = rows.type
    names = [t.field(i).name for i in range(t.num_fields)]
    unknown = [n for n in names if n not in convs]
    if unknown:
        raise ValueError(f"{mt.full_name} has no fields {unknown}")
    cols = [(n, _column_values(rows.field(i)), convs[n]) for i, n in enumerate(names)]
    valid = rows.is_valid().to_pylist()
    out = []
    # Map entries are written in key order so equal rows give equal bytes.
    for i, ok in enumerate(valid):
        if not ok:
            out.append(None)
            continue
        kwargs = {}
        for n, col, conv in cols:
            v = col[i]
            if v is not None:
                kwargs[n] = conv(v) if conv is not None else v
        out.append(cls(**kwargs).SerializeToString(deterministic=has_map))
    return pa.array(out, type=pa.binary())


def to_protobuf_column(row: Column, mt: MessageType, backend: str | None = None) -> Column:
    """Encode a struct column as one proto3 message per row.

    Struct fields bind to message fields by name; NULL means unset, and
    unset, empty and zero scalars are not written (proto3). Timestamps are
    written as whole seconds rounded down plus the remaining nanoseconds.
    A NULL struct gives a NULL payload. ``backend`` overrides
    :data:`DEFAULT_BACKEND`.
    """
    if (backend or DEFAULT_BACKEND) == "native":
        from pyspark.sql.protobuf.functions import to_protobuf

        return F.when(row.isNotNull(), to_protobuf(row, mt.full_name, binaryDescriptorSet=mt.descriptor_set))

    def encode(rows: pa.Array) -> pa.Array:
        return _encode_batch(rows, mt)

    ship_package()
    return F.arrow_udf(encode, T.BinaryType())(row)
