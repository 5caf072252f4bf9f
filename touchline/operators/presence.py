"""Who is online when: overlaps of sessions with matches, errors and other sessions.

Sessions and matches are intervals of time. They are cut at every full hour and meet by (player, hour),
so a player with a large share of all events is spread over as many tasks as the log has hours, and
no step compares all intervals of a player with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.time import SECONDS_PER_DAY, utc_date, utc_timestamp, valid_epoch_seconds
from touchline.schemas import SESSION_GAP_SECONDS

HOUR = 3600
APP_ERROR = "app_error"
_SO_FAR = (Window.unboundedPreceding, 0)


def _steps(start: Column, end: Column, width: int) -> Column:
    """One row for each span of ``width`` seconds that [start, end] touches."""
    return F.explode(F.sequence(F.floor(start / width), F.floor(end / width)))


def session_match_activity(sessions: DataFrame, timed_matches: DataFrame) -> DataFrame:
    """Per session: matches that share a moment with it, and the seconds during which one was running.

    ``sessions`` as of ``session_bounds``, ``timed_matches`` with start_ts, end_ts, home_user and
    away_user. Matches that run at the same time are first joined to stretches, so no second counts
    twice. A match is counted in the hour in which it and the session first meet.
    """
    players = F.explode(F.array_distinct(F.array("home_user", "away_user")))
    played = timed_matches.select("start_ts", "end_ts", players.alias("user_id"))
    played = played.select("*", _steps(F.col("start_ts"), F.col("end_ts"), HOUR).alias("hour"))
    online = sessions.select("user_id", "session_id", "session_start", "session_end")
    online = online.select("*", _steps(F.col("session_start"), F.col("session_end"), HOUR).alias("hour"))

    first_met = F.greatest("start_ts", "session_start")
    met = online.join(played, ["user_id", "hour"]).filter(
        (F.col("start_ts") <= F.col("session_end")) & (F.col("end_ts") >= F.col("session_start")) & (F.floor(first_met / HOUR) == F.col("hour"))
    )

    hour_start = F.col("hour") * HOUR
    pieces = played.select("user_id", "hour", F.greatest("start_ts", hour_start).alias("from"), F.least("end_ts", hour_start + HOUR).alias("to"))
    in_order = Window.partitionBy("user_id", "hour").orderBy("from", "to")
    reached = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = pieces.withColumn("new", F.when(reached.isNull() | (F.col("from") > reached), 1).otherwise(0))
    stretches = stretches.withColumn("stretch", F.sum("new").over(in_order.rowsBetween(*_SO_FAR)))
    stretches = stretches.groupBy("user_id", "hour", "stretch").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    shared = F.least("to", "session_end") - F.greatest("from", "session_start")
    during = online.join(stretches, ["user_id", "hour"]).withColumn("shared", shared).filter("shared > 0")

    none = F.lit(0).cast("long")
    row = lambda duration, matches, seconds: ("user_id", "session_id", duration.alias("session_duration"), matches.alias("matches"), seconds.alias("match_seconds"))
    rows = sessions.select(*row(F.col("session_duration"), none, none))
    rows = rows.union(met.select(*row(none, F.lit(1).cast("long"), none))).union(during.select(*row(none, none, F.col("shared"))))
    return rows.groupBy("user_id", "session_id").agg(*(F.sum(c).alias(c) for c in ("session_duration", "matches", "match_seconds")))


def peak_concurrent_players(sessions: DataFrame) -> DataFrame:
    """Per UTC date: the most players online in one second, and the first such second.

    A player counts from the first to the last second of a session, both included. Arrivals and
    departures are added up per second, then along each hour, then over the hours. Midnight is a
    second of its own for every date that a session reaches.
    """
    start, end = F.col("session_start"), F.col("session_end")
    change = lambda second, by: F.struct(second.alias("second"), F.lit(by).cast("long").alias("change"))
    moves = sessions.select(F.inline(F.array(change(start, 1), change(end + 1, -1))))
    midnights = sessions.filter(utc_date(start) < utc_date(end)).select(_steps(start, end, SECONDS_PER_DAY).alias("day")).distinct()
    moves = moves.union(midnights.select(F.col("day") * SECONDS_PER_DAY, F.lit(0).cast("long")))
    seconds = moves.groupBy("second").agg(F.sum("change").alias("change")).withColumn("hour", F.floor(F.col("second") / HOUR))
    hours = seconds.groupBy("hour").agg(F.sum("change").alias("in_hour"))
    # One row for each hour of the log, however many players there are.
    before = F.sum("in_hour").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("hour", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.sum("change").over(Window.partitionBy("hour").orderBy("second").rowsBetween(*_SO_FAR))
    online = seconds.withColumn("within", within).join(hours, "hour").withColumn("players", F.col("before") + F.col("within"))
    peak = F.max(F.struct("players", (-F.col("second")).alias("earliest")))
    return (
        online.filter("players > 0")
        .groupBy(utc_date(F.col("second")).alias("date"))
        .agg(peak.alias("peak"))
        .select("date", F.col("peak.players").alias("peak_players"), utc_timestamp(-F.col("peak.earliest")).alias("peak_time"))
    )


def client_errors(events: DataFrame) -> DataFrame:
    """One row per error id: second, build and user_id of its earliest copy, NULL first."""
    valid = events.filter((F.col("event_type") == APP_ERROR) & F.col("event_id").isNotNull() & valid_epoch_seconds(F.col("event_timestamp")))
    data = F.col("event_data")
    copy = F.min(F.struct(F.col("event_timestamp").alias("second"), data["build"].alias("build"), data["user_id"].alias("user_id")))
    return valid.groupBy("event_id").agg(copy.alias("error")).select("event_id", "error.*")


def client_error_report(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Errors per UTC date and build, with the sessions that they interrupt.

    A session lasts ``SESSION_GAP_SECONDS`` beyond its last ping here, as a crash follows that ping; no
    two sessions of a player overlap even so. An error belongs to the session that began last before
    it, if that was still running: sessions and errors are put in one order within each player's hour,
    and every error takes over the session above it.
    """
    errors = client_errors(events)
    lasting = sessions.select("user_id", "session_start", (F.col("session_end") + SESSION_GAP_SECONDS).alias("until"))
    hours = lasting.select("*", _steps(F.col("session_start"), F.col("until"), HOUR).alias("hour"))
    begun = hours.select(
        "user_id", "hour", F.greatest("session_start", F.col("hour") * HOUR).alias("second"), F.struct("session_start", "until").alias("session"),
        F.lit(None).cast("long").alias("event_id"), F.lit(None).cast("string").alias("build"),
    )
    none = F.lit(None).cast(begun.schema["session"].dataType)
    known = errors.filter("user_id is not null").select("user_id", F.floor(F.col("second") / HOUR).alias("hour"), "second", none.alias("session"), "event_id", "build")
    above = Window.partitionBy("user_id", "hour").orderBy("second", F.col("event_id").asc_nulls_first()).rowsBetween(*_SO_FAR)
    met = begun.union(known).withColumn("session", F.last("session", ignorenulls=True).over(above))
    met = met.filter("event_id is not null and second <= session.until")
    interrupted = met.select(utc_date(F.col("second")).alias("date"), "build", "user_id", "session.session_start").distinct()

    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = errors.select(utc_date(F.col("second")).alias("date"), "build", one.alias("errors"), zero.alias("interrupted_sessions"))
    rows = rows.union(interrupted.select("date", "build", zero, one))
    rows = rows.groupBy("date", "build").agg(F.sum("errors").alias("errors"), F.sum("interrupted_sessions").alias("interrupted_sessions"))
    days = lasting.select(_steps(F.col("session_start"), F.col("until"), SECONDS_PER_DAY).alias("day"))
    days = days.groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("date")).agg(F.count(F.lit(1)).alias("sessions"))
    reported = rows.join(days, "date", "left").withColumn("sessions", F.coalesce("sessions", zero))
    return reported.withColumn("interrupted_share", F.try_divide("interrupted_sessions", "sessions"))
