"""Sessions, matches and errors that overlap, worked out by hand, and ratings against a direct solution."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from touchline.operators.presence import client_error_report, peak_concurrent_players, session_match_activity
from touchline.operators.ratings import player_ratings

from tests.events import at, events_df

DAY = dt.date(2024, 10, 16)


def _sessions(spark, rows):
    rows = [(user, i, start, end, end - start) for user, i, start, end in rows]
    return spark.createDataFrame(rows, "user_id string, session_id long, session_start long, session_end long, session_duration long")


def test_time_in_matches_counts_every_second_once(spark):
    sessions = _sessions(spark, [("a", 1, at(9, 50), at(11, 10)), ("a", 2, at(12, 0), at(12, 0)), ("a", 3, at(13, 0), at(13, 5)), ("b", 1, at(10, 0), at(10, 30))])
    rows = [
        (at(9, 55), at(10, 5), "a", "b"),  # over a full hour; b joins at 10:00
        (at(10, 2), at(10, 10), "c", "a"),  # runs at the same time as the first one
        (at(10, 55), at(12, 0), "a", "a"),  # against oneself; touches the session of one ping
        (at(13, 5), at(13, 9), "a", "b"),  # touches the end of a session
        (at(8, 0), at(8, 30), "a", "b"),  # no session
    ]
    matches = spark.createDataFrame(rows, "start_ts long, end_ts long, home_user string, away_user string")
    found = {(r.user_id, r.session_id): (r.session_duration, r.matches, r.match_seconds) for r in session_match_activity(sessions, matches).collect()}
    assert found == {("a", 1): (4800, 3, 900 + 900), ("a", 2): (0, 1, 0), ("a", 3): (300, 1, 0), ("b", 1): (1800, 1, 300)}


def test_peaks_at_midnight_and_in_a_shared_second(spark):
    sessions = _sessions(spark, [("a", 1, at(1, 0), at(1, 10)), ("b", 1, at(1, 10), at(1, 20)), ("c", 1, at(5, 0), at(5, 0)),
                                 ("a", 2, at(23, 50), at(24 * 2, 5)), ("b", 2, at(23, 59, 59), at(23, 59, 59))])
    found = {r.date: (r.peak_players, r.peak_time) for r in peak_concurrent_players(sessions).collect()}
    assert found == {
        DAY: (2, dt.datetime(2024, 10, 16, 1, 10)),
        DAY + dt.timedelta(1): (1, dt.datetime(2024, 10, 17)),
        DAY + dt.timedelta(2): (1, dt.datetime(2024, 10, 18)),
    }


def test_errors_interrupt_the_session_they_fall_in(spark):
    def error(event_id, second, user, build):
        return (event_id, "app_error", second, {"user_id": user, "build": build})

    sessions = _sessions(spark, [("a", 1, at(9, 50), at(10, 10)), ("a", 2, at(11, 0), at(11, 0)), ("b", 1, at(23, 0), at(23, 59, 30))])
    events = events_df(spark, [
        error(1, at(10, 5), "a", "1.0"), error(1, at(10, 6), "a", "0.9"),  # two copies
        error(2, at(10, 11), "a", "1.0"),  # the last second of the same session
        error(3, at(10, 11, 1), "a", "1.0"), error(4, at(11, 1), "a", None), error(5, at(9, 0), None, None),
        error(6, at(24, 0, 30), "b", "1.0"), error(None, at(9, 0), "a", "1.0"), error(7, None, "a", "1.0"),
        error(8, at(24 * 5, 0), "nobody", "2.0"), (9, "App_error", at(9, 0), {}),
    ])
    found = {(r.date, r.build): tuple(r)[2:] for r in client_error_report(events, sessions).collect()}
    assert found == {(DAY, "1.0"): (3, 1, 3, 1 / 3), (DAY, None): (2, 1, 3, 1 / 3), (DAY + dt.timedelta(1), "1.0"): (1, 1, 1, 1.0), (DAY + dt.timedelta(5), "2.0"): (1, 0, 0, None)}


def test_ratings_match_the_direct_solution(spark, scratch):
    rng = random.Random(4)
    # Everybody meets player 0 now and then; two players only know each other.
    games = [(0 if rng.random() < 0.3 else rng.randrange(40), rng.randrange(40), rng.choice("12x")) for _ in range(900)]
    games += [(50, 51, "1")] * 3 + [(60, 60, "1")]
    n = 61
    system, right, played = 2 * np.eye(n), np.ones(n), np.zeros((n, 3), int)
    for home, away, result in games:
        if home != away:
            for own, other, win in ((home, away, "1"), (away, home, "2")):
                won, lost = result == win, result not in (win, "x")
                system[own, own] += 1
                system[own, other] -= 1
                right[own] += (won - lost) / 2
                played[own] += (1, won, lost)
    exact = np.linalg.solve(system, right)
    results = spark.createDataFrame([(f"p{h}", f"p{a}", r) for h, a, r in games], "home_user string, away_user string, result string")
    found = {int(r.user_id[1:]): r for r in player_ratings(results, scratch).collect()}
    assert set(found) == {i for i in range(n) if played[i, 0]}
    for i, r in found.items():
        assert (r.matches, r.wins, r.losses) == tuple(played[i])
        assert abs(r.rating - exact[i]) <= 1e-4 * exact[i]
    assert player_ratings(results.limit(0), scratch).count() == 0
    assert {r.rating for r in player_ratings(results.withColumn("result", F.lit("x")), scratch).collect()} == {0.5}
