"""Engagement reports: retention, first steps of new players, session lengths, times of play and client builds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.scoring import AWAY_WIN, HOME_WIN
from touchline.functions.time import local_wall_clock, utc_date, valid_epoch_seconds

# Days after registration at which a cohort's return is measured.
RETENTION_DAYS = (1, 7, 30)

# Session length bands: name and lower bound in seconds, in ascending order.
SESSION_BANDS = (("0s", 0), ("under_5m", 1), ("5m_to_30m", 300), ("30m_plus", 1800))


def retention_cohorts(first: DataFrame, session_data: DataFrame, days: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """Per UTC day of first registration: cohort size and how many played again N days later.

    ``first`` holds each user's first registration (user_id, event_timestamp); a user counts
    for day N when session_data has a row for them dated registration day + N; days after the last
    one of session_data are not known yet and give NULL. Each user has
    one first registration and at most one session_data row per day, so the join is bounded by
    the session_data rows of registered users.
    """
    cohort = first.select("user_id", utc_date(F.col("event_timestamp")).alias("registration_date"))
    sizes = cohort.groupBy("registration_date").agg(F.count(F.lit(1)).alias("cohort_users"))
    offset = F.datediff(F.col("date"), F.col("registration_date"))
    returns = (
        cohort.join(session_data.select("user_id", "date"), "user_id")
        .withColumn("_offset", offset)
        .filter(F.col("_offset").isin(*days))
        .groupBy("registration_date")
        .agg(*[F.count(F.when(F.col("_offset") == n, 1)).alias(f"day_{n}_users") for n in days])
    )
    last = session_data.agg(F.max("date")).scalar()
    counts = [
        F.when(F.date_add("registration_date", n) <= last, F.coalesce(F.col(f"day_{n}_users"), F.lit(0)))
        .cast("long")
        .alias(f"day_{n}_users")
        for n in days
    ]
    return sizes.join(returns, "registration_date", "left").select("registration_date", "cohort_users", *counts)


def session_band(duration: str = "session_duration"):
    """Name of the length band of a session duration in seconds."""
    column = F.col(duration)
    expr = None
    for name, lower in reversed(SESSION_BANDS):
        expr = F.when(column >= lower, F.lit(name)) if expr is None else expr.when(column >= lower, F.lit(name))
    return expr


def session_length_distribution(sessions: DataFrame) -> DataFrame:
    """Sessions and seconds per UTC start date and length band."""
    return (
        sessions.withColumn("band", session_band())
        .groupBy("date", "band")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("session_duration").cast("long").alias("total_seconds"))
    )


def build_adoption(events: DataFrame) -> DataFrame:
    """Players per UTC date and client build, and their share of that date's players.

    Takes the raw log: events of every type tell which build a player uses. A player with several
    builds on a date counts for each. Repeats are dropped in each task before the first shuffle, so
    neither a busy player nor a common build fills one task.
    """
    seen = (
        events.filter(F.col("event_id").isNotNull() & valid_epoch_seconds(F.col("event_timestamp")))
        .select(
            utc_date(F.col("event_timestamp")).alias("date"),
            F.col("event_data")["user_id"].alias("user_id"),
            F.col("event_data")["build"].alias("build"),
        )
        .filter("user_id is not null and build is not null")
        .distinct()
    )
    players = seen.select("date", "user_id").distinct().groupBy("date").agg(F.count(F.lit(1)).alias("players"))
    builds = seen.groupBy("date", "build").agg(F.count(F.lit(1)).alias("active_players"))
    share = (F.col("active_players") / F.col("players")).alias("player_share")
    return builds.join(players, "date").select("date", "build", "active_players", share)


#: Size of the summaries of session lengths; estimates are off by about a tenth of a percentage point of rank.
SUMMARY_SIZE = 4096
PERIODS = (1, 7, 28)


def session_length_summaries(sessions: DataFrame) -> DataFrame:
    """One small summary of all session lengths per date: date, sessions and a quantile sketch."""
    return sessions.groupBy("date").agg(F.count(F.lit(1)).alias("sessions"), F.kll_sketch_agg_bigint("session_duration", SUMMARY_SIZE).alias("lengths"))


def session_length_quantiles(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Quantiles of the session lengths of the last days up to each date, for several numbers of days.

    Each date's summary is dealt to the periods that hold the date, and merged there; events are not
    read again. Dates without a session have no row.
    """
    days = F.explode(F.array(*map(F.lit, periods))).alias("days")
    dealt = summaries.select("date", "sessions", "lengths", days)
    dealt = dealt.select("days", "sessions", "lengths", F.explode(F.sequence("date", F.date_add("date", F.col("days") - 1))).alias("date"))
    merged = dealt.join(summaries.select("date"), "date", "left_semi").groupBy("date", "days").agg(
        F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("lengths").alias("lengths")
    )
    quantile = lambda rank: F.kll_sketch_get_quantile_bigint("lengths", F.lit(rank))
    return merged.select("date", "days", "sessions", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99"))


#: Seconds that a new player has for the first steps.
ONBOARDING_SECONDS = 7 * 86400


def onboarding_funnel(first: DataFrame, sessions: DataFrame, timed_matches: DataFrame) -> DataFrame:
    """New players per registration date and device, and how many then played, had a match and won one.

    ``first`` as of ``first_registration``, ``sessions`` as of ``session_bounds``, ``timed_matches`` with
    end_ts, home_user, away_user and result. Each step counts within a week of the registration and only
    after the one before it: a session that starts then, and matches that end after its start. Both
    joins are reduced to one row per player in every task before they are shuffled on.
    """
    registered = first.select("user_id", "device", F.col("event_timestamp").alias("since"))
    in_time = lambda ts, since: F.col(ts).between(F.col(since), F.col("since") + ONBOARDING_SECONDS)
    started = registered.join(sessions.select("user_id", "session_start"), "user_id").filter(in_time("session_start", "since"))
    started = started.groupBy("user_id", "since").agg(F.min("session_start").alias("played_at"))

    side = lambda user, win: F.struct(F.col(user).alias("user_id"), (F.col("result") == win).alias("won"))
    sides = timed_matches.select("end_ts", F.inline(F.array(side("home_user", HOME_WIN), side("away_user", AWAY_WIN))))
    matched = started.join(sides, "user_id").filter(in_time("end_ts", "played_at")).groupBy("user_id").agg(F.max("won").alias("won"))

    steps = registered.join(started.select("user_id", "played_at"), "user_id", "left").join(matched, "user_id", "left")
    return steps.groupBy(utc_date(F.col("since")).alias("date"), "device").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count("played_at").alias("played"),
        F.count("won").alias("matched"),
        F.count(F.when(F.col("won"), 1)).alias("won"),
    )


#: Clocks of all time zones differ from UTC by whole quarters of an hour, and are changed at such times.
QUARTER = 900


def play_time_by_local_hour(sessions: DataFrame, registered: DataFrame, zones: DataFrame) -> DataFrame:
    """Seconds played and players per time zone, weekday (1 is Monday) and hour of the players' own clocks.

    ``registered`` has each user's country. Players without a known time zone count under NULL, by UTC.
    Sessions are cut at every quarter of an hour, so each piece lies in one hour of any clock. Pieces are
    added up per player before players are counted.
    """
    zone = registered.join(zones.select("country", "timezone"), "country").select("user_id", "timezone")
    quarter = F.explode(F.sequence(F.floor(F.col("session_start") / QUARTER), F.floor(F.col("session_end") / QUARTER)))
    pieces = sessions.filter("session_end > session_start").select("user_id", "session_start", "session_end", quarter.alias("quarter"))
    start = F.col("quarter") * QUARTER
    seconds = F.least("session_end", start + QUARTER) - F.greatest("session_start", start)
    pieces = pieces.select("user_id", "quarter", seconds.alias("seconds")).filter("seconds > 0")
    pieces = pieces.groupBy("user_id", "quarter").agg(F.sum("seconds").alias("seconds"))

    clock = local_wall_clock(F.col("quarter") * QUARTER, F.coalesce("timezone", F.lit("UTC")))
    local = pieces.join(zone, "user_id", "left").select("user_id", "timezone", "seconds", clock.alias("clock"))
    hour = ["timezone", (F.weekday("clock") + 1).alias("weekday"), F.hour("clock").alias("hour")]
    per_player = local.groupBy(*hour, "user_id").agg(F.sum("seconds").alias("seconds"))
    return per_player.groupBy("timezone", "weekday", "hour").agg(F.sum("seconds").alias("play_seconds"), F.count(F.lit(1)).alias("players"))
