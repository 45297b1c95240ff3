"""Fields found from bytes alone, against a plain walk through the fields that are messages."""

from collections import Counter, defaultdict

import pytest

from spillway.plans import captures, upkeep
from tests import wire
from tests.conftest import CAPTURES, DATA_ROOT
from tests.test_upkeep import top_level


def fields_of(payload):
    try:
        return list(top_level(payload))
    except wire.Malformed:
        return None


def is_text(value):
    try:
        return bool(value.decode() or True)
    except UnicodeDecodeError:
        return False


def walk(topic, opened, prefix=""):
    """``opened`` has (message, bytes) of each well-formed value at one path."""
    found = defaultdict(list)
    for message, payload in opened:
        for number, kind, value in fields_of(payload):
            found[number, kind].append((message, value))
    for (number, kind), own in found.items():
        filled = [(m, v) for m, v in own if v] if kind == 2 else []
        sound = [(m, v) for m, v in filled if fields_of(v) is not None]
        nested = bool(filled) and 10 * len(sound) >= 9 * len(filled)
        yield topic, f"{prefix}{number}", kind, len(own), len({m for m, _ in own}), sum(is_text(v) for _, v in own) if kind == 2 else 0, nested
        if nested:
            yield from walk(topic, sound, f"{prefix}{number}.")


@pytest.mark.parametrize("name", CAPTURES)
def test_profile_of_the_binary_topics(spark, name):
    folder, want = f"{DATA_ROOT}/{name}", Counter()
    logs = [captures.read_topic(spark, folder, t) for t in ("event_store", "people_protobuf")] + [upkeep._batch_source(folder).read(spark)]
    for log in logs:
        once = {(r.topic, r.partition, r.offset): r.value for r in log.collect() if r.value is not None}
        topic = next(iter(once))[0]
        want.update(walk(topic, [(k, bytes(v)) for k, v in once.items() if fields_of(v) is not None]))
    found = Counter(map(tuple, upkeep.topic_wire_profile(spark, folder).collect()))
    assert found == want
    paths = {row[:2] for row in found if row[6]}
    assert ("event_batches", "2") in paths
