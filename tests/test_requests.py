"""Argument checks and answers of the statistics request log (made-up requests)."""

from __future__ import annotations

import datetime as dt

from touchline.operators.cleaning import clean_events
from touchline.operators.matches import match_data
from touchline.operators.registrations import registration_data
from touchline.operators.reports import DailyTables
from touchline.operators.requests import game_stat_requests, request_argument_check, user_stat_requests
from touchline.operators.sessions import session_data
from touchline.schemas import STAT_REQUEST_SCHEMA

from tests.events import events_df, three_players, zones_df

AT = dt.datetime(2024, 10, 19, 8, 0, 0)
U, G = "/api/user-stats", "/api/game-stats"
REQUESTS = [
    (1, U, "nora", None, AT),
    (2, U, "nora", "2024-10-16", AT),
    (3, U, "nora", "2024-10-16T10:30", AT),
    (4, U, "nora", "2024-10-16 10:30:59", AT),
    (5, U, "nora", "2024-02-30", AT),
    (6, U, "nora", "10/15/2024", AT),
    (7, U, None, None, AT),
    (8, U, "", "2024-10-16", AT),
    (9, U, "NORA", "", AT),
    (10, G, None, None, AT),
    (11, G, "x", "2024-10-17", AT),
    (12, G, None, "today", AT),
    (13, U, "nora", "2024-10-16T24:00", AT),
    (14, U, "nora", "2024-10-16\n", AT),
]


def _requests(spark):
    return spark.createDataFrame(REQUESTS, STAT_REQUEST_SCHEMA)


def _tables(spark):
    clean = clean_events(events_df(spark, three_players()))
    return DailyTables(registration_data(clean, zones_df(spark)), session_data(clean), match_data(clean))


def test_argument_check(spark):
    rows = {r.request_id: r for r in request_argument_check(_requests(spark)).collect()}
    day = dt.date(2024, 10, 16)
    assert (rows[1].status, rows[1].period_date, rows[1].lookback_date) == (200, None, dt.date(2024, 10, 19))
    assert all((rows[i].status, rows[i].period_date, rows[i].lookback_date) == (200, day, day) for i in (2, 3, 4))
    assert all((rows[i].status, rows[i].error) == (400, "bad_date") for i in (5, 6, 12, 13, 14))
    assert all((rows[i].status, rows[i].error) == (400, "no_user") for i in (7, 8))
    assert (rows[9].status, rows[9].user_id) == (200, "NORA")
    assert (rows[11].status, rows[11].user_id) == (200, None)
    assert rows[5].lookback_date is None


def test_user_requests_are_answered_per_request(spark):
    checked = request_argument_check(_requests(spark))
    rows = {r.request_id: r for r in user_stat_requests(checked, _tables(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 13, 14]
    assert (rows[1].number_of_sessions, rows[1].days_since_last_login, rows[1].percentage_time_spent_in_match) == (3, 3, 20.0)
    assert (rows[2].number_of_sessions, rows[2].days_since_last_login) == (3, None)
    assert rows[5].number_of_sessions is None and rows[5].status == 400
    assert (rows[9].country, rows[9].number_of_sessions, rows[9].percentage_time_spent_in_match) == (None, 0, 0.0)


def test_game_requests_are_answered_per_request(spark):
    checked = request_argument_check(_requests(spark))
    rows = {r.request_id: r for r in game_stat_requests(checked, _tables(spark)).collect()}
    assert sorted(rows) == [10, 11, 12]
    assert (rows[10].active_users, rows[10].number_of_sessions, rows[10].user_with_most_points) == (3, 6, ["kenji"])
    assert (rows[11].active_users, rows[11].avg_sessions_for_users, rows[11].user_with_most_points) == (0, None, [])
    assert rows[12].status == 400 and rows[12].active_users is None
