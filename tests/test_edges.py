"""Edge cases of cleaning, sessions, matches, registrations and reports (made-up events)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from touchline.operators.cleaning import clean_events, clean_session_pings, rejected_events
from touchline.operators.matches import clean_match_events, match_data, match_results, strict_match_pairing
from touchline.operators.registrations import registration_data
from touchline.operators.reports import DailyTables, game_stats, user_stats, user_stats_on_date
from touchline.operators.sessions import clean_pings, session_bounds, session_data, sessionize

from tests.events import events_df, match, ping, registration, zones_df

DAY0 = 1728432000  # 2024-10-09 00:00:00 UTC


def _clean(spark, rows):
    return clean_events(events_df(spark, rows))


def test_unknown_and_null_types_are_dropped(spark):
    rows = [
        (1, "Session_Ping", DAY0, {"user_id": "a"}),
        (2, "match ", DAY0, {"match_id": "m"}),
        (3, None, DAY0, {"user_id": "a"}),
        (4, "app_error", DAY0, None),
        ping(5, DAY0, "a"),
    ]
    assert [r.event_id for r in _clean(spark, rows).collect()] == [5]
    reasons = {r.event_id: r.reason for r in rejected_events(events_df(spark, rows)).collect()}
    assert reasons == {1: "unknown_type", 2: "unknown_type", 3: "unknown_type", 4: "unknown_type"}


def test_validation_rules_in_order(spark):
    rows = [
        (None, "session_ping", DAY0, {"user_id": "a"}),
        (11, "session_ping", None, {"user_id": "a"}),
        (12, "session_ping", 1728432000000, {"user_id": "a"}),
        (13, "registration", DAY0, {"user_id": "a", "country": "US"}),
        (14, "session_ping", DAY0, None),
        match(15, DAY0, "m", "a", "b", "1", None),
        match(16, DAY0, "m", "a", "b", "abc", "1"),
        match(17, DAY0, "m", "a", "b", "2.5", "1"),
        match(18, DAY0, "m", "a", "b", "", "1"),
        match(19, DAY0, None, "a", "b"),
        match(20, DAY0, "m", None, "b"),
    ]
    reasons = {r.event_id: r.reason for r in rejected_events(events_df(spark, rows)).collect()}
    assert reasons == {
        None: "null_id",
        11: "bad_timestamp",
        12: "bad_timestamp",
        13: "missing_field",
        14: "missing_field",
        15: "bad_goals",
        16: "bad_goals",
        17: "bad_goals",
        18: "bad_goals",
        19: "missing_field",
        20: "missing_field",
    }
    assert _clean(spark, rows).count() == 0


def test_valid_row_wins_over_invalid_copy_and_earliest_copy_wins(spark):
    rows = [
        (1, "session_ping", DAY0, {"type": ""}),
        ping(1, DAY0 + 5, "late"),
        ping(2, DAY0 + 3, "retry"),
        ping(2, DAY0 + 1, "first"),
        registration(2, DAY0, "r", "US", "iOS"),
        ping(3_000_000_000, DAY0, "big"),
    ]
    got = {(r.event_type, r.event_id): r.user_id for r in _clean(spark, rows).collect()}
    assert got == {
        ("session_ping", 1): "late",
        ("session_ping", 2): "first",
        ("registration", 2): "r",
        ("session_ping", 3_000_000_000): "big",
    }


def test_ties_on_time_go_to_the_smallest_row(spark):
    rows = [ping(7, DAY0, "b"), ping(7, DAY0, "a"), ping(7, DAY0, "a", marker=None)]
    (row,) = _clean(spark, rows).collect()
    assert (row.user_id, row.marker) == ("a", None)


def test_session_pings_are_those_of_the_clean_events(spark):
    rows = [ping(1, DAY0 + 9, "a"), ping(1, DAY0 + 5, "c", "x"), ping(1, DAY0 + 5, "b", "y"), ping(2, DAY0, "a", None), ping(2, DAY0, "a"), ping(3, None, "a"), ping(None, DAY0, "a")]
    pings = clean_session_pings(events_df(spark, rows))
    assert sorted(pings.collect()) == sorted(clean_pings(_clean(spark, rows)).collect()) == [("a", 2, DAY0), ("b", 1, DAY0 + 5)]


def test_session_pings_with_rare_and_frequent_ids(spark):
    """One id has half of all pings, others come twice with different times and players."""
    rows = [ping(1, DAY0 + 500 - i, f"p{i % 3}") for i in range(300)] + [ping(10 + i % 150, DAY0 + i, f"q{i % 7}") for i in range(300)]
    events = events_df(spark, [*rows, ping(None, DAY0, "a")]).repartition(4)
    pings = clean_session_pings(events).collect()
    assert len(pings) == 151 and sorted(pings) == sorted(clean_pings(clean_events(events)).collect())
    assert clean_session_pings(events_df(spark, [])).count() == 0


def test_gap_of_exactly_sixty_seconds_continues_a_session(spark):
    rows = [ping(i, DAY0 + t, "u") for i, t in enumerate([0, 60, 120, 181])]
    bounds = sorted((r.session_start - DAY0, r.session_duration) for r in session_bounds(clean_pings(_clean(spark, rows))).collect())
    assert bounds == [(0, 120), (181, 0)]


def test_session_across_midnight_belongs_to_its_start_date(spark):
    rows = [ping(1, DAY0 - 30, "u"), ping(2, DAY0 + 30, "u")]
    (row,) = session_data(_clean(spark, rows)).collect()
    assert (row.date, row.session_count, row.time_spent_in_game) == (dt.date(2024, 10, 8), 1, 60)


def test_markers_are_ignored(spark):
    rows = [ping(1, DAY0, "u", "session_end"), ping(2, DAY0 + 30, "u", "session_start")]
    assert session_data(_clean(spark, rows)).collect()[0].session_count == 1


def test_sessions_stitch_across_time_buckets(spark):
    # Pings every 50 s for two hours: one session whatever the bucket width.
    rows = [ping(i, DAY0 + 50 * i, "u") for i in range(144)]
    pings = clean_pings(_clean(spark, rows))
    for bucket in (60, 600, 3600):
        bounds = session_bounds(pings, bucket_seconds=bucket).collect()
        assert [(b.session_id, b.session_duration) for b in bounds] == [(1, 50 * 143)]
        ids = {r.session_id for r in sessionize(pings, bucket_seconds=bucket).collect()}
        assert ids == {1}


def test_scores_compare_as_integers(spark):
    rows = [
        match(1, DAY0, "m1", "h", "a"), match(2, DAY0 + 10, "m1", "h", "a", "2", "2"),
        match(3, DAY0, "m2", "h", "a"), match(4, DAY0 + 10, "m2", "h", "a", "0", "1"),
        match(5, DAY0, "m3", "h", "a"), match(6, DAY0 + 10, "m3", "h", "a", "10", "9"),
    ]
    got = {r.match_id: (r.result, r.home_points, r.away_points) for r in match_results(clean_match_events(_clean(spark, rows))).collect()}
    assert got == {"m1": ("x", 1, 1), "m2": ("2", 0, 3), "m3": ("1", 3, 0)}


def test_repeated_start_gives_a_phantom_draw(spark):
    rows = [
        match(1, DAY0, "m", "h", "a"),
        match(2, DAY0 + 5, "m", "h", "a"),
        match(3, DAY0 + 100, "m", "h", "a", "1", "0"),
        match(4, DAY0, "lonely", "h", "a"),
    ]
    results = match_results(clean_match_events(_clean(spark, rows))).collect()
    assert sorted((r.duration, r.result) for r in results) == [(5, "x"), (95, "1")]
    totals = {r.user_id: (r.total_duration, r.total_points_home, r.total_points_away) for r in match_data(_clean(spark, rows)).collect()}
    assert totals == {"h": (100, 4, 0), "a": (100, 0, 1)}
    (strict,) = strict_match_pairing(clean_match_events(_clean(spark, rows))).collect()
    assert (strict.duration, strict.result) == (100, "1")


def test_match_across_midnight_counts_on_its_end_date(spark):
    rows = [match(1, DAY0 - 10, "m", "h", "a"), match(2, DAY0 + 10, "m", "h", "a", "1", "1")]
    dates = {r.date for r in match_data(_clean(spark, rows)).collect()}
    assert dates == {dt.date(2024, 10, 9)}


def test_self_match_gives_the_user_both_sides(spark):
    rows = [match(1, DAY0, "m", "s", "s"), match(2, DAY0 + 60, "m", "s", "s", "2", "1")]
    (row,) = match_data(_clean(spark, rows)).collect()
    assert (row.total_duration, row.total_points_home, row.total_points_away) == (120, 3, 0)


def test_first_registration_wins_and_unknown_country_keeps_its_row(spark):
    rows = [
        registration(1, DAY0 + 100, "u", "US", "iOS"),
        registration(2, DAY0, "u", "DE", "Android"),
        registration(3, DAY0, "br", "BR", "iOS"),
        registration(4, DAY0, "lower", "us", "iOS"),
    ]
    got = {r.user_id: (r.country, r.registration_date_local_timezone) for r in registration_data(_clean(spark, rows), zones_df(spark)).collect()}
    assert got["u"] == ("DE", dt.datetime(2024, 10, 9, 2, 0, 0))
    assert got["br"] == ("BR", None)
    assert got["lower"] == ("us", None)


def test_daylight_saving_repeats_an_hour(spark):
    rows = [registration(1, 1730611800, "a", "US", "iOS"), registration(2, 1730615400, "b", "US", "iOS")]
    got = {r.user_id: r.registration_date_local_timezone for r in registration_data(_clean(spark, rows), zones_df(spark)).collect()}
    assert got == {"a": dt.datetime(2024, 11, 3, 1, 30), "b": dt.datetime(2024, 11, 3, 1, 30)}


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    rows = [ping(1, DAY0 - 30, "u"), ping(2, DAY0 + 30, "u"), registration(3, DAY0 - 1, "u", "JP", "iOS")]
    before = sorted(session_data(_clean(spark, rows)).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = sorted(session_data(_clean(spark, rows)).collect())
        local = registration_data(_clean(spark, rows), zones_df(spark)).collect()[0].registration_date_local_timezone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert local == dt.datetime(2024, 10, 9, 8, 59, 59)


def _tables(spark, rows):
    clean = _clean(spark, rows)
    return DailyTables(registration_data(clean, zones_df(spark)), session_data(clean), match_data(clean))


def test_active_users_counts_user_days(spark):
    rows = [ping(1, DAY0, "u"), ping(2, DAY0 + 86400, "u")]
    (row,) = game_stats(_tables(spark, rows)).collect()
    assert (row.active_users, row.distinct_active_users, row.number_of_sessions) == (2, 1, 2)


def test_days_since_last_login_is_strictly_before_the_date(spark):
    rows = [ping(1, DAY0 - 4 * 86400, "u"), ping(2, DAY0, "u")]
    (row,) = user_stats_on_date(_tables(spark, rows), "2024-10-09").collect()
    assert row.days_since_last_login == 4


def test_match_share_is_not_capped_and_zero_without_sessions(spark):
    rows = [
        ping(1, DAY0, "u"), ping(2, DAY0 + 60, "u"),
        match(3, DAY0, "m", "u", "v"), match(4, DAY0 + 120, "m", "u", "v", "1", "0"),
    ]
    got = {r.user_id: r.percentage_time_spent_in_match for r in user_stats(_tables(spark, rows), "2024-10-12").collect()}
    assert got == {"u": 200.0, "v": 0.0}


def test_average_rounds_half_up_exactly(spark):
    # 9 sessions over 8 user-days: 1.125 rounds to 1.13.
    rows = []
    for day in range(8):
        rows.append(ping(100 + day, DAY0 + day * 86400, "u"))
    rows.append(ping(200, DAY0 + 1000, "u"))
    (row,) = game_stats(_tables(spark, rows)).collect()
    assert (row.active_users, row.number_of_sessions, row.avg_sessions_for_users) == (8, 9, 1.13)


def test_tied_top_players_are_all_listed_sorted(spark):
    rows = [match(1, DAY0, "m", "zed", "amy"), match(2, DAY0 + 60, "m", "zed", "amy", "1", "1")]
    (row,) = game_stats(_tables(spark, rows)).collect()
    assert row.user_with_most_points == ["amy", "zed"]


def test_unregistered_player_has_null_registration_fields(spark):
    rows = [ping(1, DAY0, "ghost")]
    (row,) = user_stats(_tables(spark, rows), "2024-10-12").collect()
    assert (row.country, row.registration_date_local_timezone, row.number_of_sessions) == (None, None, 1)


def test_hot_user_is_split_across_tasks(spark):
    # One id carries most pings; sessions must not depend on how they are partitioned.
    rows = [ping(i, DAY0 + 30 * i, "00000000-0000-0000-0000-000000000000") for i in range(400)]
    rows += [ping(1000 + i, DAY0 + 200 * i, "cold") for i in range(10)]
    clean = _clean(spark, rows).repartition(7)
    got = {r.user_id: (r.session_count, r.time_spent_in_game) for r in session_data(clean).collect()}
    assert got["00000000-0000-0000-0000-000000000000"] == (1, 30 * 399)
    assert got["cold"] == (10, 0)
    assert clean.filter(F.col("user_id") == "cold").count() == 10
