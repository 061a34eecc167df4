"""Author sessions: the gap rule, ties and sessions that run past midnight."""

import datetime as dt

from tidings.streaming.reports import sessions_of


def test_sessions_join_across_midnight_and_split_after_the_gap(spark):
    def at(day, hour, minute, second=0):
        return dt.datetime(2021, 1, day, hour, minute, second)

    times = {
        1: [at(11, 23, 20), at(11, 23, 50), at(11, 23, 50), at(12, 0, 20), at(12, 0, 50, 1), at(14, 0, 0)],
        2: [at(11, 23, 59), at(12, 0, 29, 1)],
    }
    events = spark.createDataFrame([(u, t) for u, ts in times.items() for t in ts], "user_id bigint, post_ts timestamp")
    assert sorted(tuple(r) for r in sessions_of(events).collect()) == [
        (1, at(11, 23, 20), at(12, 0, 20), 4),
        (1, at(12, 0, 50, 1), at(12, 0, 50, 1), 1),
        (1, at(14, 0, 0), at(14, 0, 0), 1),
        (2, at(11, 23, 59), at(11, 23, 59), 1),
        (2, at(12, 0, 29, 1), at(12, 0, 29, 1), 1),
    ]
