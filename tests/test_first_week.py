"""First steps of new players and times of play, worked out by hand."""

from __future__ import annotations

import datetime as dt

from touchline.operators.engagement import ONBOARDING_SECONDS, onboarding_funnel, play_time_by_local_hour

from tests.events import at, zones_df

DAY = dt.date(2024, 10, 16)
SESSIONS = "user_id string, session_start long, session_end long"


def test_each_step_counts_only_after_the_one_before(spark):
    joined = at(10, 0)
    last = joined + ONBOARDING_SECONDS
    first = spark.createDataFrame(
        [(user, joined, "iOS") for user in ("winner", "loser", "early", "late", "absent", "edge")] + [("other", joined, "Android")],
        "user_id string, event_timestamp long, device string",
    )
    sessions = spark.createDataFrame(
        [("winner", at(9, 0), at(9, 5)), ("winner", at(11, 0), at(11, 30)), ("loser", joined, joined), ("early", at(12, 0), at(12, 9)),
         ("late", last + 1, last + 60), ("edge", last, last), ("guest", at(11, 0), at(11, 5))],
        SESSIONS,
    )
    matches = spark.createDataFrame(
        [(at(11, 10), "winner", "loser", "1"), (at(11, 50), "early", "loser", "1"), (last + 1, "loser", "winner", "1"), (last, "guest", "edge", "2")],
        "end_ts long, home_user string, away_user string, result string",
    )
    # Early won before the first session; late began a second after the week; edge did all in its last second.
    found = sorted(tuple(r) for r in onboarding_funnel(first, sessions, matches).collect())
    assert found == [(DAY, "Android", 1, 0, 0, 0), (DAY, "iOS", 6, 4, 3, 2)]


def test_play_time_follows_the_players_clocks(spark):
    night = 1729990200  # 2024-10-27 00:50 UTC, 02:50 in Berlin, where 03:00 becomes 02:00 at 01:00 UTC
    sessions = spark.createDataFrame(
        [("b", night, night + 1800), ("u", night, night + 1800), ("t", at(15, 30), at(15, 30)), ("t", at(14, 59, 50), at(15, 0, 10)), ("t", at(15, 1), at(15, 2))], SESSIONS
    )
    registered = spark.createDataFrame([("b", "DE"), ("t", "JP"), ("u", "XX")], "user_id string, country string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in play_time_by_local_hour(sessions, registered, zones_df(spark)).collect()}
    assert found == {
        ("Europe/Berlin", 7, 2): (1800, 1),  # the repeated hour counts both times
        (None, 7, 0): (600, 1),
        (None, 7, 1): (1200, 1),
        ("Asia/Tokyo", 3, 23): (10, 1),
        ("Asia/Tokyo", 4, 0): (70, 1),
    }
