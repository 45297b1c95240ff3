"""Sessions against a plain walk over each user's events."""

import datetime
import random

from spillway.operators.sessions import user_sessions

GAP = datetime.timedelta(minutes=30)


def test_sessions_match_a_walk_over_sorted_events(spark):
    rng, start = random.Random(5), datetime.datetime(1969, 12, 31, 12)
    events = [(rng.choice([-3, 0, 7, 8]), start + datetime.timedelta(minutes=rng.randrange(3000), microseconds=rng.randrange(3))) for _ in range(300)]
    # Exactly the gap apart, one microsecond more, and rows that belong to no session.
    events += [(9, start), (9, start + GAP), (9, start + 2 * GAP + datetime.timedelta(microseconds=1)), (9, None), (None, start)]
    want = []
    for user in {u for u, _ in events if u}:
        last = None
        for at in sorted(t for u, t in events if u == user and t):
            if last is None or at - last > GAP:
                want.append([user, at, at, 0])
            want[-1][2:], last = [at, want[-1][3] + 1], at
    rows = user_sessions(spark.createDataFrame(events, "user_id int, created_at timestamp")).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, want))


def test_no_events_no_sessions(spark):
    assert user_sessions(spark.createDataFrame([], "user_id int, created_at timestamp")).count() == 0
