"""Match pairing, scoring and daily match facts.

Clean match events are grouped by ``match_id`` and ordered by time, then start events (both
goals NULL) before others, then event id. Every event except the first gives one result,
scored from that later event, whose duration is the time since the previous event. A start and
an end give one result; a repeated start gives an extra goalless draw; a lone event gives none.
``strict_match_pairing`` gives one result per match instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.scoring import AWAY_WIN, DRAW, HOME_WIN, away_points, home_points, match_result
from touchline.functions.time import utc_date
from touchline.schemas import MATCH

# Width of the time buckets that split each match's events before stitching.
DEFAULT_BUCKET_SECONDS = 600

MATCH_EVENT_COLUMNS = ["match_id", "event_id", "event_timestamp", "home_user", "away_user", "home_goals", "away_goals"]


def clean_match_events(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("event_type") == MATCH).select(*MATCH_EVENT_COLUMNS)


def _is_start() -> Column:
    return F.col("home_goals").isNull() & F.col("away_goals").isNull()


def _scored(results: DataFrame) -> DataFrame:
    result = match_result(F.col("home_goals"), F.col("away_goals"))
    return (
        results.withColumn("result", result)
        .withColumn("home_points", home_points(F.col("result")))
        .withColumn("away_points", away_points(F.col("result")))
    )


def match_results(matches: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One scored result per match event that has a predecessor in its match.

    Plan: the predecessor is found by a window over (match_id, time bucket); the first event of
    a bucket takes the last time of the match's previous non-empty bucket from a summary with
    one row per (match_id, bucket). A match id repeated in a large share of the events is thus
    split by time instead of landing in one task.
    """
    ts = F.col("event_timestamp")
    ordered = matches.withColumn("_b", F.floor(ts / bucket_seconds).cast("long")).withColumn(
        "_k", F.when(_is_start(), 0).otherwise(1)
    )
    in_bucket = Window.partitionBy("match_id", "_b").orderBy("event_timestamp", "_k", "event_id")
    ordered = ordered.withColumn("_prev", F.lag(ts).over(in_bucket))
    by_bucket = Window.partitionBy("match_id").orderBy("_b")
    edges = (
        ordered.groupBy("match_id", "_b")
        .agg(F.max(ts).alias("_last"))
        .withColumn("_prev_last", F.lag("_last").over(by_bucket))
        .select("match_id", "_b", "_prev_last")
    )
    previous = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    paired = (
        ordered.join(edges, ["match_id", "_b"])
        .withColumn("_previous", previous)
        .filter(F.col("_previous").isNotNull())
        .select(
            "match_id",
            F.col("event_id").alias("end_event_id"),
            utc_date(ts).alias("date"),
            "home_user",
            "away_user",
            "home_goals",
            "away_goals",
            (ts - F.col("_previous")).alias("duration"),
        )
    )
    return _scored(paired)


def match_player_rows(results: DataFrame) -> DataFrame:
    """Two rows per result, home side and away side, each with the full duration.

    Written as one pass with ``inline`` over a two-element array instead of a union of two
    projections, so the results are read once.
    """
    home = F.struct(
        F.lit("home").alias("side"),
        F.col("home_user").alias("user_id"),
        F.col("home_points").alias("points_home"),
        F.lit(0).alias("points_away"),
    )
    away = F.struct(
        F.lit("away").alias("side"),
        F.col("away_user").alias("user_id"),
        F.lit(0).alias("points_home"),
        F.col("away_points").alias("points_away"),
    )
    return results.select(
        "end_event_id", "match_id", "date", "duration", F.inline(F.array(home, away))
    ).select("end_event_id", "side", "match_id", "user_id", "date", "duration", "points_home", "points_away")


def daily_matches(player_rows: DataFrame) -> DataFrame:
    """match_data: per player and UTC result date, seconds in matches and points by side."""
    return player_rows.groupBy("user_id", "date").agg(
        F.sum("duration").cast("long").alias("total_duration"),
        F.sum("points_home").cast("long").alias("total_points_home"),
        F.sum("points_away").cast("long").alias("total_points_away"),
    )


def match_data(clean: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Daily match facts from clean events."""
    return daily_matches(match_player_rows(match_results(clean_match_events(clean), bucket_seconds)))


def strict_match_pairing(matches: DataFrame) -> DataFrame:
    """One result per match: the first start paired with the first end at or after it."""
    return timed_matches(matches).drop("start_ts", "end_ts")


def timed_matches(matches: DataFrame) -> DataFrame:
    """The results of ``strict_match_pairing`` with start_ts and end_ts, between which a match ran.

    Two aggregates instead of a window: the earliest start per match, then, among the ends at
    or after it, the smallest (time, event id). Both are combinable aggregates, so a very large
    match id is reduced in every map task before the shuffle.
    """
    starts = (
        matches.filter(_is_start())
        .groupBy("match_id")
        .agg(F.min("event_timestamp").alias("start_ts"))
    )
    ends = matches.filter(~_is_start()).select(
        "match_id",
        "event_timestamp",
        F.struct("event_timestamp", "event_id", "home_user", "away_user", "home_goals", "away_goals").alias("_end"),
    )
    first_end = (
        ends.join(starts, "match_id")
        .filter(F.col("event_timestamp") >= F.col("start_ts"))
        .groupBy("match_id")
        .agg(F.min("start_ts").alias("start_ts"), F.min("_end").alias("_end"))
    )
    end = F.col("_end")
    paired = first_end.select(
        "match_id",
        utc_date(end["event_timestamp"]).alias("date"),
        end["home_user"].alias("home_user"),
        end["away_user"].alias("away_user"),
        end["home_goals"].alias("home_goals"),
        end["away_goals"].alias("away_goals"),
        (end["event_timestamp"] - F.col("start_ts")).alias("duration"),
        "start_ts",
        end["event_timestamp"].alias("end_ts"),
    )
    return _scored(paired)


def multi_result_matches(results: DataFrame) -> DataFrame:
    """Matches with two or more results, e.g. phantom draws from repeated starts."""
    goalless = F.col("home_goals").isNull() | F.col("away_goals").isNull()
    return (
        results.groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.count(F.when(goalless, 1)).alias("goalless_results"),
            F.sum("duration").cast("long").alias("total_duration"),
        )
        .filter(F.col("results") >= 2)
    )


def incomplete_matches(matches: DataFrame) -> DataFrame:
    """Matches none of whose clean events carries a score."""
    return (
        matches.groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("start_events"),
            F.min("event_timestamp").alias("first_start"),
            F.count(F.when(~_is_start(), 1)).alias("_ends"),
        )
        .filter(F.col("_ends") == 0)
        .drop("_ends")
    )


def head_to_head(results: DataFrame) -> DataFrame:
    """Record of every unordered pair of distinct players who met."""
    a = F.least("home_user", "away_user")
    home_is_a = F.col("home_user") == a
    a_won = (home_is_a & (F.col("result") == HOME_WIN)) | (~home_is_a & (F.col("result") == AWAY_WIN))
    b_won = (home_is_a & (F.col("result") == AWAY_WIN)) | (~home_is_a & (F.col("result") == HOME_WIN))
    return (
        results.filter(F.col("home_user") != F.col("away_user"))
        .select(
            a.alias("user_a"),
            F.greatest("home_user", "away_user").alias("user_b"),
            a_won.alias("_a_won"),
            b_won.alias("_b_won"),
            (F.col("result") == DRAW).alias("_draw"),
            "duration",
        )
        .groupBy("user_a", "user_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count(F.when(F.col("_a_won"), 1)).alias("a_wins"),
            F.count(F.when(F.col("_b_won"), 1)).alias("b_wins"),
            F.count(F.when(F.col("_draw"), 1)).alias("draws"),
            F.sum("duration").cast("long").alias("total_duration"),
        )
    )
