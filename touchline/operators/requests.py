"""Replaying the statistics request log as set-based jobs.

Each logged call to the user or game endpoint is checked the way the endpoint checks its
arguments, and answered from the daily tables. Reports are computed once per distinct
(user, period, lookback) key and joined back to the requests, so a user asked about very often
costs one report row, not one report per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.arguments import parse_date_argument
from touchline.functions.ratio import percentage_of
from touchline.operators.reports import DailyTables, game_stats, game_stats_daily, user_day_activity
from touchline.schemas import GAME_REPORT_COLUMNS, GAME_STATS_ENDPOINT, USER_STATS_ENDPOINT

BAD_DATE = "bad_date"
NO_USER = "no_user"


def request_argument_check(requests: DataFrame) -> DataFrame:
    """Status, error, period date and lookback date of every logged request.

    The date argument is absent when NULL or empty; otherwise it must be a real calendar date
    written YYYY-MM-DD, optionally followed by 'T' or a space and HH:MM[:SS]. A bad date gives
    400 'bad_date' on both endpoints; a user-stats call without a user gives 400 'no_user'.
    """
    text = F.col("date")
    absent = text.isNull() | (text == "")
    period = parse_date_argument(text)
    bad_date = ~absent & period.isNull()
    is_user = F.col("endpoint") == USER_STATS_ENDPOINT
    no_user = is_user & (F.col("user_id").isNull() | (F.col("user_id") == ""))
    status = F.when(bad_date | no_user, 400).otherwise(200)
    ok = status == 200
    period_date = F.when(ok & ~absent, period)
    return requests.select(
        "request_id",
        "endpoint",
        status.alias("status"),
        F.when(bad_date, BAD_DATE).when(no_user, NO_USER).alias("error"),
        F.when(is_user, F.col("user_id")).alias("user_id"),
        period_date.alias("period_date"),
        F.when(ok, F.coalesce(period_date, F.col("requested_at").cast("date"))).alias("lookback_date"),
    )


def _answered_user_requests(checked: DataFrame) -> DataFrame:
    return checked.filter((F.col("endpoint") == USER_STATS_ENDPOINT) & (F.col("status") == 200))


def last_login_before(session_data: DataFrame, probes: DataFrame) -> DataFrame:
    """As-of lookup: for each (user_id, lookback_date) probe, the user's latest session date before it.

    Probes and session days of a user are merged and scanned in date order with a window whose
    frame ends one day before the current row. Probes are distinct, so a user's window holds at
    most two rows per calendar day of the log.
    """
    days = session_data.select("user_id", F.col("date").alias("_d"), F.lit(True).alias("_session"))
    asked = probes.select("user_id", F.col("lookback_date").alias("_d"), F.lit(False).alias("_session"))
    earlier = Window.partitionBy("user_id").orderBy(F.unix_date("_d")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        days.unionByName(asked)
        .withColumn("last_login", F.max(F.when(F.col("_session"), F.col("_d"))).over(earlier))
        .filter(~F.col("_session"))
        .select("user_id", F.col("_d").alias("lookback_date"), "last_login")
    )


def _user_key_reports(keys: DataFrame, tables: DailyTables) -> DataFrame:
    """The eight user report fields for each distinct (user_id, period_date, lookback_date)."""
    activity = user_day_activity(tables.session_data, tables.match_data)
    measures = ["session_count", "time_spent_in_game", "total_duration", "total_points_home", "total_points_away"]
    dated = keys.filter(F.col("period_date").isNotNull()).join(
        activity.withColumnRenamed("date", "period_date"), ["user_id", "period_date"], "left"
    )
    all_time = activity.groupBy("user_id").agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    undated = keys.filter(F.col("period_date").isNull()).join(all_time, "user_id", "left")
    sums = dated.unionByName(undated)
    logins = last_login_before(tables.session_data, keys.select("user_id", "lookback_date").distinct())
    registrations = tables.registration_data.select(
        "user_id",
        "country",
        F.col("registration_date_local_timezone").cast("string").alias("registration_date_local_timezone"),
    )
    zero = F.lit(0).cast("long")
    return (
        sums.join(logins, ["user_id", "lookback_date"], "left")
        .join(registrations, "user_id", "left")
        .select(
            "user_id",
            "period_date",
            "lookback_date",
            "country",
            "registration_date_local_timezone",
            F.datediff(F.col("lookback_date"), F.col("last_login")).alias("days_since_last_login"),
            F.coalesce(F.col("session_count"), zero).alias("number_of_sessions"),
            F.coalesce(F.col("time_spent_in_game"), zero).alias("time_spent_in_game"),
            F.coalesce(F.col("total_points_home"), zero).alias("total_points_won_home"),
            F.coalesce(F.col("total_points_away"), zero).alias("total_points_won_away"),
            percentage_of(F.coalesce(F.col("total_duration"), zero), F.coalesce(F.col("time_spent_in_game"), zero)).alias(
                "percentage_time_spent_in_match"
            ),
        )
    )


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    return (
        (left["user_id"] == right["user_id"])
        & left["period_date"].eqNullSafe(right["period_date"])
        & (left["lookback_date"] == right["lookback_date"])
    )


def user_stat_requests(checked: DataFrame, tables: DailyTables) -> DataFrame:
    """One answer per logged user-stats request: status plus the eight report fields."""
    requests = checked.filter(F.col("endpoint") == USER_STATS_ENDPOINT)
    keys = _answered_user_requests(checked).select("user_id", "period_date", "lookback_date").distinct()
    reports = _user_key_reports(keys, tables).alias("r")
    fields = [
        "country",
        "registration_date_local_timezone",
        "days_since_last_login",
        "number_of_sessions",
        "time_spent_in_game",
        "total_points_won_home",
        "total_points_won_away",
        "percentage_time_spent_in_match",
    ]
    joined = requests.alias("q").join(reports, _same_key(requests.alias("q"), reports), "left")
    return joined.select(
        F.col("q.request_id").alias("request_id"),
        F.col("q.status").alias("status"),
        F.col("q.user_id").alias("user_id"),
        *[F.col(f"r.{f}").alias(f) for f in fields],
    )


def game_stat_requests(checked: DataFrame, tables: DailyTables) -> DataFrame:
    """One answer per logged game-stats request: status plus the game report fields."""
    requests = checked.filter(F.col("endpoint") == GAME_STATS_ENDPOINT)
    daily = game_stats_daily(tables).select(
        F.col("date").alias("_key"),
        "active_users",
        F.col("active_users").alias("distinct_active_users"),
        "number_of_sessions",
        "avg_sessions_for_users",
        "user_with_most_points",
    )
    overall = game_stats(tables).select(F.lit(None).cast("date").alias("_key"), *GAME_REPORT_COLUMNS)
    answers = daily.unionByName(overall)
    joined = requests.join(
        answers, requests["period_date"].eqNullSafe(answers["_key"]) & (requests["status"] == 200), "left"
    )
    ok = F.col("status") == 200
    zero = F.lit(0).cast("long")
    empty = F.array().cast("array<string>")
    return joined.select(
        "request_id",
        "status",
        F.when(ok, F.coalesce("active_users", zero)).alias("active_users"),
        F.when(ok, F.coalesce("distinct_active_users", zero)).alias("distinct_active_users"),
        F.when(ok, F.coalesce("number_of_sessions", zero)).alias("number_of_sessions"),
        F.when(ok, F.col("avg_sessions_for_users")).alias("avg_sessions_for_users"),
        F.when(ok, F.coalesce("user_with_most_points", empty)).alias("user_with_most_points"),
    )


def requested_registrations(checked: DataFrame, registration_data: DataFrame) -> DataFrame:
    """Registrations of the users named by answered user-stats requests (exact ids)."""
    asked = _answered_user_requests(checked).select("user_id").distinct()
    return registration_data.join(asked, "user_id", "left_semi").select(
        "user_id",
        "country",
        F.col("registration_date_local_timezone").cast("string").alias("registration_date_local_timezone"),
    )


def _requested_days(checked: DataFrame, daily: DataFrame, columns: list[str]) -> DataFrame:
    answered = _answered_user_requests(checked).select("request_id", "user_id", "period_date")
    dated = answered.filter(F.col("period_date").isNotNull()).join(
        daily.withColumnRenamed("date", "period_date"), ["user_id", "period_date"]
    ).select("request_id", F.col("period_date").alias("date"), *columns)
    undated = answered.filter(F.col("period_date").isNull()).join(daily, "user_id").select(
        "request_id", "date", *columns
    )
    return dated.unionByName(undated)


def requested_session_days(checked: DataFrame, session_data: DataFrame) -> DataFrame:
    """The session_data rows behind each answered user-stats request."""
    return _requested_days(checked, session_data, ["session_count", "time_spent_in_game"])


def requested_match_days(checked: DataFrame, match_data: DataFrame) -> DataFrame:
    """The match_data rows behind each answered user-stats request."""
    return _requested_days(checked, match_data, ["total_duration", "total_points_home", "total_points_away"])
