"""User and game statistics as set-based reports over the three daily tables.

Every report answers for all users (or all days) at once. Per-user sums are built by tagging
rows of the daily tables and grouping once by user, so the only shuffle carries partial
aggregates; a user holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.ratio import half_up_ratio, percentage_of
from touchline.schemas import USER_REPORT_COLUMNS

@dataclass(frozen=True)
class DailyTables:
    """The three stored tables every report reads."""

    registration_data: DataFrame
    session_data: DataFrame
    match_data: DataFrame


def date_literal(value: "str | dt.date") -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def _local_text(column: str = "registration_date_local_timezone") -> Column:
    """The wall-clock time as written; no session time zone has a part in it."""
    return F.col(column).cast("string")


# ---------------------------------------------------------------- per-user totals


def user_session_totals(session_data: DataFrame) -> DataFrame:
    return session_data.groupBy("user_id").agg(
        F.sum("session_count").cast("long").alias("number_of_sessions"),
        F.sum("time_spent_in_game").cast("long").alias("time_spent_in_game"),
    )


def user_match_totals(match_data: DataFrame) -> DataFrame:
    return match_data.groupBy("user_id").agg(
        F.sum("total_points_home").cast("long").alias("total_points_won_home"),
        F.sum("total_points_away").cast("long").alias("total_points_won_away"),
        F.sum("total_duration").cast("long").alias("time_in_match"),
    )


def user_total_points(match_data: DataFrame) -> DataFrame:
    points = F.col("total_points_home") + F.col("total_points_away")
    return match_data.groupBy("user_id").agg(F.sum(points).cast("long").alias("total_points"))


def top_players(match_data: DataFrame) -> DataFrame:
    """Every user whose all-time points equal the highest total; none when there are no matches.

    The highest total is a scalar subquery over the per-user totals, so no ranking window
    gathers all users into one partition.
    """
    totals = user_total_points(match_data)
    best = totals.agg(F.max("total_points")).scalar()
    return totals.filter(F.col("total_points") == best)


def daily_top_players(match_data: DataFrame) -> DataFrame:
    """Per date, the users tied for that day's most points.

    The per-date maxima hold one row per calendar day; Spark's adaptive execution broadcasts
    them once their real size is known, and falls back to a shuffle join beyond that size.
    """
    totals = match_data.select(
        "date", "user_id", (F.col("total_points_home") + F.col("total_points_away")).cast("long").alias("total_points")
    )
    best = totals.groupBy("date").agg(F.max("total_points").alias("_best"))
    return (
        totals.join(best, "date")
        .filter(F.col("total_points") == F.col("_best"))
        .select("date", "user_id", "total_points")
    )


def latest_session_day(session_data: DataFrame, cutoff: "str | dt.date") -> DataFrame:
    """Each user's latest session_data row dated strictly before ``cutoff``, whole."""
    latest = F.max(F.struct("date", "session_count", "time_spent_in_game"))
    return (
        session_data.filter(F.col("date") < date_literal(cutoff))
        .groupBy("user_id")
        .agg(latest.alias("_row"))
        .select(
            "user_id",
            F.col("_row")["date"].alias("date"),
            F.col("_row")["session_count"].alias("session_count"),
            F.col("_row")["time_spent_in_game"].alias("time_spent_in_game"),
        )
    )


def days_since_previous_login(session_data: DataFrame) -> DataFrame:
    """For every user-day with sessions, the days since the user's previous session day.

    A per-user window over daily rows: its size is the number of days a user played, which is
    bounded by the span of the log, not by its volume.
    """
    by_day = Window.partitionBy("user_id").orderBy("date")
    previous = F.lag("date").over(by_day)
    return session_data.select("user_id", "date", previous.alias("previous_date")).withColumn(
        "days_since_last_login", F.datediff(F.col("date"), F.col("previous_date"))
    )


# ---------------------------------------------------------------- combined daily activity


def user_day_activity(session_data: DataFrame, match_data: DataFrame) -> DataFrame:
    """One row per (user, date) in either daily table, 0 where a table has no row."""
    zero = F.lit(0).cast("long")
    sessions = session_data.select(
        "user_id", "date", "session_count", "time_spent_in_game",
        zero.alias("total_duration"), zero.alias("total_points_home"), zero.alias("total_points_away"),
    )
    matches = match_data.select(
        "user_id", "date", zero.alias("session_count"), zero.alias("time_spent_in_game"),
        "total_duration", "total_points_home", "total_points_away",
    )
    sums = [
        F.sum(c).cast("long").alias(c)
        for c in ("session_count", "time_spent_in_game", "total_duration", "total_points_home", "total_points_away")
    ]
    return sessions.unionByName(matches).groupBy("user_id", "date").agg(*sums)


# ---------------------------------------------------------------- user report


def _user_report(tables: DailyTables, period: Column | None, lookback: Column) -> DataFrame:
    """User report rows for every user in any table.

    ``period`` selects the dated rows whose sums count (None: all dates); ``lookback`` is the
    date before which the last login is searched.
    """
    zero = F.lit(0).cast("long")
    null_text = F.lit(None).cast("string")
    null_date = F.lit(None).cast("date")

    def counted(value: str) -> Column:
        return F.col(value) if period is None else F.when(period, F.col(value)).otherwise(zero)

    registrations = tables.registration_data.select(
        "user_id", "country", _local_text().alias("local_time"),
        zero.alias("sessions"), zero.alias("seconds"), zero.alias("home"), zero.alias("away"),
        zero.alias("match_seconds"), null_date.alias("last_login"),
    )
    sessions = tables.session_data.select(
        "user_id", null_text.alias("country"), null_text.alias("local_time"),
        counted("session_count").alias("sessions"), counted("time_spent_in_game").alias("seconds"),
        zero.alias("home"), zero.alias("away"), zero.alias("match_seconds"),
        F.when(F.col("date") < lookback, F.col("date")).alias("last_login"),
    )
    matches = tables.match_data.select(
        "user_id", null_text.alias("country"), null_text.alias("local_time"),
        zero.alias("sessions"), zero.alias("seconds"),
        counted("total_points_home").alias("home"), counted("total_points_away").alias("away"),
        counted("total_duration").alias("match_seconds"), null_date.alias("last_login"),
    )
    facts = registrations.unionByName(sessions).unionByName(matches)
    grouped = facts.groupBy("user_id").agg(
        F.max("country").alias("country"),
        F.max("local_time").alias("registration_date_local_timezone"),
        F.max("last_login").alias("_last_login"),
        F.sum("sessions").cast("long").alias("number_of_sessions"),
        F.sum("seconds").cast("long").alias("time_spent_in_game"),
        F.sum("home").cast("long").alias("total_points_won_home"),
        F.sum("away").cast("long").alias("total_points_won_away"),
        F.sum("match_seconds").cast("long").alias("_match_seconds"),
    )
    return grouped.withColumn("days_since_last_login", F.datediff(lookback, F.col("_last_login"))).withColumn(
        "percentage_time_spent_in_match", percentage_of(F.col("_match_seconds"), F.col("time_spent_in_game"))
    ).select(*USER_REPORT_COLUMNS)


def user_stats(tables: DailyTables, as_of: "str | dt.date") -> DataFrame:
    """All-time user report for every known user; the last login is searched before ``as_of``."""
    return _user_report(tables, None, date_literal(as_of))


def user_stats_on_date(tables: DailyTables, date: "str | dt.date") -> DataFrame:
    """User report for one date for every known user; users idle that day get zeros."""
    day = date_literal(date)
    return _user_report(tables, F.col("date") == day, day)


def user_stats_every_day(tables: DailyTables) -> DataFrame:
    """The dated user report for every (user, date) with activity, all at once."""
    activity = user_day_activity(tables.session_data, tables.match_data)
    by_day = Window.partitionBy("user_id").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    session_day = F.when(F.col("session_count") > 0, F.col("date"))
    registrations = tables.registration_data.select("user_id", "country", _local_text().alias("registration_date_local_timezone"))
    return (
        activity.withColumn("_last_login", F.max(session_day).over(by_day))
        .join(registrations, "user_id", "left")
        .select(
            "user_id",
            "date",
            "country",
            "registration_date_local_timezone",
            F.datediff(F.col("date"), F.col("_last_login")).alias("days_since_last_login"),
            F.col("session_count").alias("number_of_sessions"),
            "time_spent_in_game",
            F.col("total_points_home").alias("total_points_won_home"),
            F.col("total_points_away").alias("total_points_won_away"),
            percentage_of(F.col("total_duration"), F.col("time_spent_in_game")).alias("percentage_time_spent_in_match"),
        )
    )


# ---------------------------------------------------------------- game report


def _tied_leaders(match_rows: DataFrame) -> Column:
    """Scalar subquery: ids of the users tied for most points over ``match_rows``, sorted."""
    totals = user_total_points(match_rows)
    best = totals.agg(F.max("total_points")).scalar()
    leaders = totals.filter(F.col("total_points") == best).agg(F.sort_array(F.collect_list("user_id")))
    return leaders.scalar()


def _game_report(session_rows: DataFrame, match_rows: DataFrame) -> DataFrame:
    active = session_rows.filter(F.col("session_count") > 0)
    return active.agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_distinct("user_id").alias("distinct_active_users"),
        F.coalesce(F.sum("session_count"), F.lit(0)).cast("long").alias("number_of_sessions"),
    ).select(
        "active_users",
        "distinct_active_users",
        "number_of_sessions",
        half_up_ratio(F.col("number_of_sessions"), F.col("active_users")).alias("avg_sessions_for_users"),
        F.coalesce(_tied_leaders(match_rows), F.array().cast("array<string>")).alias("user_with_most_points"),
    )


def game_stats(tables: DailyTables) -> DataFrame:
    """All-time game report: one row."""
    return _game_report(tables.session_data, tables.match_data)


def game_stats_on_date(tables: DailyTables, date: "str | dt.date") -> DataFrame:
    """Game report for one date: exactly one row, also for a date without activity."""
    day = date_literal(date)
    return _game_report(
        tables.session_data.filter(F.col("date") == day), tables.match_data.filter(F.col("date") == day)
    )


def game_stats_daily(tables: DailyTables) -> DataFrame:
    """The game report for every date with sessions or matches."""
    active = tables.session_data.filter(F.col("session_count") > 0)
    sessions = active.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("session_count").cast("long").alias("number_of_sessions"),
    )
    leaders = (
        daily_top_players(tables.match_data)
        .groupBy("date")
        .agg(F.sort_array(F.collect_list("user_id")).alias("user_with_most_points"))
    )
    dates = tables.session_data.select("date").unionByName(tables.match_data.select("date")).distinct()
    active_users = F.coalesce(F.col("active_users"), F.lit(0)).cast("long")
    number_of_sessions = F.coalesce(F.col("number_of_sessions"), F.lit(0)).cast("long")
    return (
        dates.join(sessions, "date", "left")
        .join(leaders, "date", "left")
        .select(
            "date",
            active_users.alias("active_users"),
            number_of_sessions.alias("number_of_sessions"),
            half_up_ratio(number_of_sessions, active_users).alias("avg_sessions_for_users"),
            F.coalesce(F.col("user_with_most_points"), F.array().cast("array<string>")).alias("user_with_most_points"),
        )
    )


def distinct_active_users(session_data: DataFrame) -> DataFrame:
    """Distinct players with sessions per date, plus one all-time row with date NULL."""
    active = session_data.filter(F.col("session_count") > 0)
    per_day = active.groupBy("date").agg(F.count_distinct("user_id").alias("distinct_active_users"))
    overall = active.agg(F.count_distinct("user_id").alias("distinct_active_users")).select(
        F.lit(None).cast("date").alias("date"), "distinct_active_users"
    )
    return per_day.unionByName(overall)


def approx_distinct_active_users(session_data: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct active players per date and over all time.

    A fixed-size sketch per group: memory stays constant however many users a day has. With
    the default relative standard deviation of 1%, estimates stay well inside 5% of the truth.
    """
    active = session_data.filter(F.col("session_count") > 0)
    estimate = F.approx_count_distinct("user_id", relative_sd).cast("double").alias("approx_distinct_users")
    per_day = active.groupBy("date").agg(estimate)
    overall = active.agg(estimate).select(F.lit(None).cast("date").alias("date"), "approx_distinct_users")
    return per_day.unionByName(overall)


def country_daily_activity(session_data: DataFrame, registration_data: DataFrame) -> DataFrame:
    """Daily active players, sessions and play time per registration country (NULL: unregistered)."""
    countries = registration_data.select("user_id", "country")
    return (
        session_data.join(countries, "user_id", "left")
        .groupBy("country", "date")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.sum("session_count").cast("long").alias("number_of_sessions"),
            F.sum("time_spent_in_game").cast("long").alias("time_spent_in_game"),
        )
    )


def unregistered_activity(tables: DailyTables) -> DataFrame:
    """Players with sessions or matches but no registration row."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    days = tables.session_data.select("user_id", "date", one.alias("s"), zero.alias("m")).unionByName(
        tables.match_data.select("user_id", "date", zero.alias("s"), one.alias("m"))
    )
    return (
        days.join(tables.registration_data.select("user_id"), "user_id", "left_anti")
        .groupBy("user_id")
        .agg(
            F.sum("s").cast("long").alias("session_days"),
            F.sum("m").cast("long").alias("match_days"),
            F.min("date").alias("first_active_date"),
        )
    )


def match_leaderboard(match_data: DataFrame, results: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` best players by all-time points, every player tied at the cut included.

    rank = 1 + number of players with strictly more points. The cut value is the ``size``-th
    highest total, found with a distributed top-k (each task keeps ``size`` rows). At most
    ``size`` different totals reach it, and only these are put in order, however many players tie.
    """
    totals = user_total_points(match_data)
    cut = totals.orderBy(F.desc("total_points")).limit(size).agg(F.min("total_points")).scalar()
    leaders = totals.filter(F.col("total_points") >= cut)
    scores = leaders.groupBy("total_points").agg(F.count(F.lit(1)).alias("players"))
    better = Window.orderBy(F.desc("total_points")).rowsBetween(Window.unboundedPreceding, -1)
    rank = (F.coalesce(F.sum("players").over(better), F.lit(0)) + 1).cast("int")
    ranked = leaders.join(scores.select("total_points", rank.alias("rank")), "total_points")
    return ranked.join(player_matches(results), "user_id", "left").select(
        "user_id", "rank", "total_points", F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches")
    )


def player_matches(results: DataFrame) -> DataFrame:
    """Per user, the results in which they played home or away, a self-match counted once."""
    sides = F.array_distinct(F.array("home_user", "away_user"))
    return (
        results.select(F.explode(sides).alias("user_id"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
