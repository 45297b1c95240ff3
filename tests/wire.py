"""A small, independent reader of the proto3 wire format, used to check the
decoders against something that does not share their runtime."""

import datetime


class Malformed(Exception):
    pass


def _varint(b, i):
    value, shift = 0, 0
    while True:
        if i >= len(b):
            raise Malformed("varint past the end")
        byte = b[i]
        i += 1
        value |= (byte & 0x7F) << shift
        shift += 7
        if not byte & 0x80:
            return value, i
        if shift >= 70:
            raise Malformed("varint too long")


def _varint32(b, i):
    """Of tags and lengths only the low 32 bits count."""
    value, i = _varint(b, i)
    return value & (2**32 - 1), i


def _skip_group(b, i, number):
    while True:
        tag, i = _varint32(b, i)
        field, wire = tag >> 3, tag & 7
        if field == 0:
            raise Malformed("field number 0")
        if wire == 4:
            if field != number:
                raise Malformed("unmatched group end")
            return i
        i = _skip(b, i, field, wire)


def _skip(b, i, field, wire):
    if wire == 0:
        return _varint(b, i)[1]
    if wire in (1, 5):
        end = i + (8 if wire == 1 else 4)
        if end > len(b):
            raise Malformed("fixed field past the end")
        return end
    if wire == 2:
        n, i = _varint32(b, i)
        if i + n > len(b):
            raise Malformed("length past the end")
        return i + n
    if wire == 3:
        return _skip_group(b, i, field)
    raise Malformed(f"wire type {wire}")


def _signed(v, bits):
    v &= (1 << bits) - 1
    return v - (1 << bits) if v >= 1 << (bits - 1) else v


def parse(b, spec):
    """``spec`` maps field numbers to (name, kind); kind is str, i32, i64 or ts."""
    out, i = {}, 0
    while i < len(b):
        tag, i = _varint32(b, i)
        field, wire = tag >> 3, tag & 7
        if field == 0:
            raise Malformed("field number 0")
        if wire == 4:
            raise Malformed("group end at top level")
        name, kind = spec.get(field, (None, None))
        if kind in ("str", "ts") and wire == 2:
            n, i = _varint32(b, i)
            if i + n > len(b):
                raise Malformed("length past the end")
            chunk, i = b[i:i + n], i + n
            if kind == "str":
                out[name] = chunk.decode("utf-8")
            else:
                merged = out.get(name, {})
                merged.update(parse(chunk, {1: ("seconds", "i64"), 2: ("nanos", "i32")}))
                out[name] = merged
        elif kind in ("i32", "i64") and wire == 0:
            v, i = _varint(b, i)
            out[name] = _signed(v, 32 if kind == "i32" else 64)
        else:
            i = _skip(b, i, field, wire)
    return out


PEOPLE = {1: ("name", "str"), 2: ("timestamp", "str"), 3: ("country", "str"), 4: ("job", "str"), 5: ("image", "str")}
EVENT = {
    1: ("event_store_id", "str"), 2: ("event_name", "str"), 3: ("item_number", "str"), 4: ("item_type", "str"),
    5: ("user_id", "i32"), 6: ("user_login", "str"), 7: ("node_id", "i32"), 8: ("node_code", "str"),
    9: ("created_at", "ts"),
}


def decode_people(value):
    """The five person fields, or None when the payload is malformed."""
    if value is None:
        return None
    try:
        d = parse(value, PEOPLE)
    except (Malformed, UnicodeDecodeError):
        return None
    return tuple(d.get(name, "") for _, (name, _) in sorted(PEOPLE.items()))


def decode_event(value, micros=False):
    """The nine event fields (created_at cut to microseconds), or None.

    ``micros`` gives created_at as whole microseconds since the epoch, for
    times outside Python's datetime range; such a time beyond 64 bits makes
    the message malformed.
    """
    if value is None:
        return None
    try:
        d = parse(value, EVENT)
    except (Malformed, UnicodeDecodeError):
        return None
    ts = d.get("created_at")
    created = None
    if ts is not None:
        us = ts.get("seconds", 0) * 1_000_000 + int(ts.get("nanos", 0) / 1000)
        if not -(2**63) <= us < 2**63:
            return None
        created = us if micros else datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=us)
    plain = tuple(d.get(name, "" if kind == "str" else 0) for _, (name, kind) in sorted(EVENT.items()) if kind != "ts")
    return plain + (created,)
