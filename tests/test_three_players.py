"""Daily tables and both reports over one invented day of three players."""

from __future__ import annotations

import datetime as dt

import pytest

from touchline.operators.cleaning import clean_events
from touchline.operators.matches import match_data
from touchline.operators.registrations import registration_data
from touchline.operators.reports import DailyTables, game_stats, game_stats_on_date, user_stats, user_stats_on_date
from touchline.operators.sessions import session_data

from tests.events import at, events_df, match, registration, three_players, zones_df

DAY = dt.date(2024, 10, 16)


def _tables(spark, rows=None):
    clean = clean_events(events_df(spark, rows or three_players()))
    return DailyTables(registration_data(clean, zones_df(spark)), session_data(clean), match_data(clean))


def test_daily_tables(spark):
    tables = _tables(spark)
    sessions = {(r.user_id, r.date): (r.session_count, r.time_spent_in_game) for r in tables.session_data.collect()}
    assert sessions == {("kenji", DAY): (1, 900), ("lucia", DAY): (2, 1500), ("nora", DAY): (3, 900)}
    matches = {r.user_id: (r.total_duration, r.total_points_home, r.total_points_away) for r in tables.match_data.collect()}
    assert matches == {"kenji": (455, 0, 4), "lucia": (275, 1, 0), "nora": (180, 0, 0)}


@pytest.mark.parametrize("zone", ["UTC", "Australia/Sydney"])
def test_user_report_whatever_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = {r.user_id: r for r in user_stats(_tables(spark), "2024-10-20").collect()}
        # Sydney's clocks skip this hour of 6 October.
        skipped = _tables(spark, [registration(1, at(-10 * 24 - 7, 30), "yuki", "JP", "iOS")])
        (early,) = user_stats(skipped, "2024-10-20").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert early.registration_date_local_timezone == "2024-10-06 02:30:00"
    kenji, lucia, nora = (rows[name] for name in ("kenji", "lucia", "nora"))
    assert (kenji.country, kenji.registration_date_local_timezone) == ("JP", "2024-10-16 10:15:00")
    assert (lucia.country, lucia.registration_date_local_timezone) == ("IT", "2024-10-16 08:40:30")
    assert (nora.country, nora.registration_date_local_timezone) == ("US", "2024-10-16 08:05:20")
    assert {r.days_since_last_login for r in rows.values()} == {4}
    assert [(r.number_of_sessions, r.time_spent_in_game) for r in (kenji, lucia, nora)] == [(1, 900), (2, 1500), (3, 900)]
    assert [(r.total_points_won_home, r.total_points_won_away) for r in (kenji, lucia, nora)] == [(0, 4), (1, 0), (0, 0)]
    assert [r.percentage_time_spent_in_match for r in (kenji, lucia, nora)] == [50.56, 18.33, 20.0]


def test_user_report_on_date(spark):
    rows = {r.user_id: r for r in user_stats_on_date(_tables(spark), "2024-10-16").collect()}
    assert rows["nora"].days_since_last_login is None
    assert rows["nora"].number_of_sessions == 3
    assert rows["lucia"].percentage_time_spent_in_match == 18.33


def test_game_report(spark):
    (row,) = game_stats(_tables(spark)).collect()
    assert (row.active_users, row.distinct_active_users, row.number_of_sessions) == (3, 3, 6)
    assert row.avg_sessions_for_users == 2.0
    assert row.user_with_most_points == ["kenji"]
    (dated,) = game_stats_on_date(_tables(spark), "2024-10-16").collect()
    assert dated == row
    (idle,) = game_stats_on_date(_tables(spark), "2024-10-17").collect()
    assert (idle.active_users, idle.avg_sessions_for_users, idle.user_with_most_points) == (0, None, [])


def test_a_goal_with_a_line_break_is_no_number(spark):
    rows = [match(1, at(5, 0), "m", "nora", "lucia", "3\n", "0"), match(2, at(5, 1), "n", "nora", "lucia", "3", "0")]
    assert [r.event_id for r in clean_events(events_df(spark, rows)).collect()] == [2]
