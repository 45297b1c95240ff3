"""Erasing a user, against a plain version that reads one message after another."""

from collections import Counter

import pytest

from spillway.plans import captures, upkeep
from spillway.records import ENVELOPE_COLUMNS
from tests import wire
from tests.conftest import CAPTURES, DATA_ROOT, as_multiset
from tests.test_upkeep import top_level


def user_of(payload):
    event = wire.decode_event(payload)
    return event and event[4]


def cut_batch(payload, user_id):
    """The batch without the user's events, found by trying each field's end; None if the batch is malformed."""
    try:
        fields = list(top_level(payload))
        for number, kind, value in fields:
            if (number, kind) == (1, 2):
                value.decode()
    except (TypeError, wire.Malformed, UnicodeDecodeError):
        return None
    left, at = b"", 0
    while at < len(payload):
        tag, start = wire._varint32(payload, at)
        end = wire._skip(payload, start, tag >> 3, tag & 7)
        if tag != 18 or user_of(payload[wire._varint32(payload, start)[1] : end]) != user_id:
            left += payload[at:end]
        at = end
    return left


@pytest.mark.parametrize("name", CAPTURES)
def test_a_user_is_erased_everywhere(spark, name):
    folder = f"{DATA_ROOT}/{name}"
    single = {tuple(r) for topic in ("event_store", "people_protobuf") for r in captures.read_topic(spark, folder, topic).collect()}
    batches = {tuple(r) for r in upkeep._batch_source(folder).read(spark).collect()}
    users = Counter(user_of(r[1]) for r in single)
    for user_id in {4242, users.most_common(1)[0][0]}:
        keys = {r[0] for r in single if r[0] and user_of(r[1]) == user_id}
        want = [r for r in single if r[0] not in keys and user_of(r[1]) != user_id]
        cut = {r[2:5]: cut_batch(r[1], user_id) for r in batches}
        want += [(r[0], r[1] if cut[r[2:5]] is None else cut[r[2:5]], *r[2:]) for r in batches]
        found = upkeep.user_erasure(spark, folder, user_id)
        assert found.columns == ENVELOPE_COLUMNS
        assert as_multiset(found.collect()) == as_multiset(want)
        assert len(want) < len(single | batches) or user_id == 4242
        assert any(cut[r[2:5]] not in (None, r[1]) for r in batches) or user_id == 4242
