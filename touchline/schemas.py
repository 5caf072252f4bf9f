"""Schemas and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Event types the job understands; anything else (case and spaces included) is dropped.
REGISTRATION = "registration"
SESSION_PING = "session_ping"
MATCH = "match"
KNOWN_EVENT_TYPES = (REGISTRATION, SESSION_PING, MATCH)

# Valid event timestamps: 0001-01-01 00:00:00 to 9999-12-31 23:59:59 UTC, in epoch seconds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# A goal count is an optional minus sign followed by 1 to 9 ASCII digits.
GOAL_COUNT_PATTERN = r"^-?[0-9]{1,9}\z"

# Two pings at most this many seconds apart belong to the same play session.
SESSION_GAP_SECONDS = 60

# Endpoints of the statistics service whose request log the request jobs replay.
USER_STATS_ENDPOINT = "/api/user-stats"
GAME_STATS_ENDPOINT = "/api/game-stats"

# Payload keys and the flat column each one becomes.
PAYLOAD_COLUMNS = (
    ("user_id", "user_id"),
    ("country", "country"),
    ("device_os", "device"),
    ("type", "marker"),
    ("match_id", "match_id"),
    ("home_user_id", "home_user"),
    ("away_user_id", "away_user"),
)
GOAL_KEYS = (("home_goals_scored", "home_goals"), ("away_goals_scored", "away_goals"))

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_data", T.MapType(T.StringType(), T.StringType())),
    ]
)

COUNTRY_ZONE_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("timezone", T.StringType())]
)

EVENT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STAT_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

# Flat events after projection and cleaning.
CLEAN_EVENT_COLUMNS = (
    "event_type",
    "event_id",
    "event_timestamp",
    "user_id",
    "country",
    "device",
    "marker",
    "match_id",
    "home_user",
    "away_user",
    "home_goals",
    "away_goals",
)

CLEAN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("marker", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("home_user", T.StringType()),
        T.StructField("away_user", T.StringType()),
        T.StructField("home_goals", T.IntegerType()),
        T.StructField("away_goals", T.IntegerType()),
    ]
)

REGISTRATION_DATA_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("registration_date_local_timezone", T.TimestampNTZType()),
        T.StructField("device", T.StringType()),
    ]
)

SESSION_DATA_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("session_count", T.LongType()),
        T.StructField("time_spent_in_game", T.LongType()),
    ]
)

MATCH_DATA_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_duration", T.LongType()),
        T.StructField("total_points_home", T.LongType()),
        T.StructField("total_points_away", T.LongType()),
    ]
)

MATCH_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("end_event_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("home_user", T.StringType()),
        T.StructField("away_user", T.StringType()),
        T.StructField("home_goals", T.IntegerType()),
        T.StructField("away_goals", T.IntegerType()),
        T.StructField("duration", T.LongType()),
        T.StructField("result", T.StringType()),
        T.StructField("home_points", T.IntegerType()),
        T.StructField("away_points", T.IntegerType()),
    ]
)

USER_REPORT_COLUMNS = (
    "user_id",
    "country",
    "registration_date_local_timezone",
    "days_since_last_login",
    "number_of_sessions",
    "time_spent_in_game",
    "total_points_won_home",
    "total_points_won_away",
    "percentage_time_spent_in_match",
)

GAME_REPORT_COLUMNS = (
    "active_users",
    "distinct_active_users",
    "number_of_sessions",
    "avg_sessions_for_users",
    "user_with_most_points",
)
