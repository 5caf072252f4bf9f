"""Builders of small event logs for tests (all content is made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import COUNTRY_ZONE_SCHEMA, EVENT_SCHEMA

# A country lookup for tests.
ZONES = [
    ("US", "America/New_York"),
    ("JP", "Asia/Tokyo"),
    ("DE", "Europe/Berlin"),
    ("IT", "Europe/Rome"),
]


def registration(event_id, ts, user, country, device):
    return (event_id, "registration", ts, {"user_id": user, "country": country, "device_os": device})


def ping(event_id, ts, user, marker=""):
    data = {"user_id": user}
    if marker is not None:
        data["type"] = marker
    return (event_id, "session_ping", ts, data)


def match(event_id, ts, match_id, home, away, home_goals=None, away_goals=None):
    return (
        event_id,
        "match",
        ts,
        {
            "match_id": match_id,
            "home_user_id": home,
            "away_user_id": away,
            "home_goals_scored": home_goals,
            "away_goals_scored": away_goals,
        },
    )


def events_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def zones_df(spark: SparkSession, rows=ZONES) -> DataFrame:
    return spark.createDataFrame(rows, COUNTRY_ZONE_SCHEMA)


def pings_every_minute(first_id, start, end, user):
    """Pings every 60 s from ``start`` to ``end`` inclusive."""
    return [ping(first_id + i, ts, user) for i, ts in enumerate(range(start, end + 1, 60))]


#: 2024-10-16 00:00:00 UTC, the day of ``three_players``.
MIDNIGHT = 1729036800


def at(hour, minute, second=0):
    return MIDNIGHT + 3600 * hour + 60 * minute + second


def three_players():
    """A day of three invented players: 3 registrations, 6 sessions and 2 matches.

    Kenji plays once for 15 minutes, Lucia for 20 and 5, Nora for 10, 2 and 3. Lucia and Kenji
    draw in 275 seconds; Kenji then wins at Nora's in 180.
    """
    rows = [
        registration(10, at(1, 15), "kenji", "JP", "iOS"),
        registration(11, at(6, 40, 30), "lucia", "IT", "Android"),
        registration(12, at(12, 5, 20), "nora", "US", "Android"),
    ]
    rows += pings_every_minute(100, at(2, 0), at(2, 15), "kenji")
    rows += pings_every_minute(200, at(7, 0), at(7, 20), "lucia")
    rows += pings_every_minute(250, at(7, 40), at(7, 45), "lucia")
    rows += pings_every_minute(300, at(13, 0), at(13, 10), "nora")
    rows += pings_every_minute(350, at(14, 0), at(14, 2), "nora")
    rows += pings_every_minute(370, at(15, 0), at(15, 3), "nora")
    rows += [
        match(900, at(7, 5), "draw", "lucia", "kenji"),
        match(901, at(7, 9, 35), "draw", "lucia", "kenji", "1", "1"),
        match(902, at(13, 2), "away-win", "nora", "kenji"),
        match(903, at(13, 5), "away-win", "nora", "kenji", "0", "2"),
    ]
    return rows
