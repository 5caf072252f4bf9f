"""Play sessions rebuilt from the gaps between a user's pings.

A session begins at a user's first ping and at every ping more than ``gap`` seconds after the
previous one; a gap of exactly ``gap`` seconds continues it. Markers are ignored.

Skew: a single user id (for example the id shared by logged-out clients) may carry a third of
all pings, so no step partitions pings by user alone. Pings are first ordered within
(user, time bucket); only one row per bucket or per fragment then travels to the per-user
step, whose size is bounded by the time span of the log, not by its volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.time import utc_date
from touchline.schemas import SESSION_GAP_SECONDS, SESSION_PING

# Width of the time buckets that split each user's pings before per-user stitching.
DEFAULT_BUCKET_SECONDS = 600

_UNBOUNDED = Window.unboundedPreceding


def clean_pings(clean: DataFrame) -> DataFrame:
    """(user_id, event_id, event_timestamp) of the clean session pings."""
    return clean.filter(F.col("event_type") == SESSION_PING).select("user_id", "event_id", "event_timestamp")


def _bucketed(pings: DataFrame, bucket_seconds: int) -> DataFrame:
    return pings.withColumn("_b", F.floor(F.col("event_timestamp") / bucket_seconds).cast("long"))


def sessionize(
    pings: DataFrame,
    gap: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per ping: the previous ping's time, the gap to it, and the user's session number.

    Input: user_id, event_id, event_timestamp. Output adds prev_timestamp, time_diff and
    session_id (1, 2, 3 ... per user in time order). Pings are ordered per user by
    event_timestamp, then event_id.

    Plan: a window over (user, bucket) finds each ping's predecessor inside its bucket and
    counts local session starts; one summary row per (user, bucket) then gives, through a
    small per-user window, the last ping of the previous non-empty bucket and the number of
    sessions started before the bucket. Both are joined back on (user, bucket).
    """
    if bucket_seconds < gap:
        raise ValueError("bucket_seconds must be at least the session gap")
    ts = F.col("event_timestamp")
    in_bucket = Window.partitionBy("user_id", "_b").orderBy("event_timestamp", "event_id")
    pings = (
        _bucketed(pings, bucket_seconds)
        .withColumn("_prev", F.lag(ts).over(in_bucket))
        .withColumn("_local_new", F.when(ts - F.col("_prev") > gap, 1).otherwise(0))
        .withColumn("_local_cum", F.sum("_local_new").over(in_bucket.rowsBetween(_UNBOUNDED, 0)))
    )
    by_bucket = Window.partitionBy("user_id").orderBy("_b")
    edges = (
        pings.groupBy("user_id", "_b")
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.sum("_local_new").alias("_local_starts"))
        .withColumn("_prev_last", F.lag("_last").over(by_bucket))
        .withColumn(
            "_first_new",
            F.when(F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap), 1).otherwise(0),
        )
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_first_new") + F.col("_local_starts")).over(by_bucket.rowsBetween(_UNBOUNDED, -1)),
                F.lit(0),
            ),
        )
        .select("user_id", "_b", "_prev_last", "_first_new", "_offset")
    )
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    return pings.join(edges, ["user_id", "_b"]).select(
        "user_id",
        "event_id",
        "event_timestamp",
        prev.alias("prev_timestamp"),
        (ts - prev).alias("time_diff"),
        (F.col("_offset") + F.col("_first_new") + F.col("_local_cum")).cast("long").alias("session_id"),
    )


def ping_gaps(pings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Seconds since the same user's previous ping, for every clean ping."""
    return sessionize(pings, bucket_seconds=bucket_seconds).select(
        "user_id", "event_id", "event_timestamp", "prev_timestamp", "time_diff"
    )


def session_bounds(
    pings: DataFrame,
    gap: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per session: user_id, session_id, session_start, session_end, session_duration, date.

    Plan: pings are cut into fragments inside each (user, bucket) -- runs of pings with gaps of
    at most ``gap`` -- and only the fragments (first and last ping) move on. Fragments of a user
    are then stitched in time order: a fragment continues the previous one when it starts at
    most ``gap`` seconds after that one ends. No ping-level join is needed.
    """
    if bucket_seconds < gap:
        raise ValueError("bucket_seconds must be at least the session gap")
    ts = F.col("event_timestamp")
    in_bucket = Window.partitionBy("user_id", "_b").orderBy("event_timestamp")
    fragments = (
        _bucketed(pings.select("user_id", "event_timestamp"), bucket_seconds)
        .withColumn("_prev", F.lag(ts).over(in_bucket))
        .withColumn("_new", F.when(F.col("_prev").isNull() | (ts - F.col("_prev") > gap), 1).otherwise(0))
        .withColumn("_fragment", F.sum("_new").over(in_bucket.rowsBetween(_UNBOUNDED, 0)))
        .groupBy("user_id", "_b", "_fragment")
        .agg(F.min(ts).alias("_start"), F.max(ts).alias("_end"))
    )
    return stitched(fragments, gap)


def stitched(fragments: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions from parts of them: user_id, _start and _end of runs of pings that don't overlap."""
    by_start = Window.partitionBy("user_id").orderBy("_start")
    previous_end = F.lag("_end").over(by_start)
    return (
        fragments.withColumn("_new", F.when(previous_end.isNull() | (F.col("_start") - previous_end > gap), 1).otherwise(0))
        .withColumn("session_id", F.sum("_new").over(by_start.rowsBetween(_UNBOUNDED, 0)).cast("long"))
        .groupBy("user_id", "session_id")
        .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"))
        .withColumn("session_duration", F.col("session_end") - F.col("session_start"))
        .withColumn("date", utc_date(F.col("session_start")))
    )


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """session_data: per user and UTC start date, sessions started and seconds played."""
    return sessions.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.coalesce(F.sum("session_duration"), F.lit(0)).cast("long").alias("time_spent_in_game"),
    )


def session_data(clean: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Daily session facts from clean events."""
    return daily_sessions(session_bounds(clean_pings(clean), bucket_seconds=bucket_seconds))


def marker_sessions(pings_with_markers: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sessions delimited by the session_start and session_end markers instead of by gaps.

    Input: user_id, event_id, event_timestamp, marker. Per user in (time, event_id) order, a
    session opens at a 'session_start' ping and at the first ping after a 'session_end'; it
    closes at a 'session_end' ping. Pings before any marker open a session too. Output:
    user_id, session_id, session_start, session_end, session_duration, pings, closed
    (whether a 'session_end' closed it), date.

    The per-user running count is computed over (user, time bucket) partitions, carrying the
    last marker across buckets through a small per-(user, bucket) summary, so a hot user is
    split by time as in ``sessionize``.
    """
    ts = F.col("event_timestamp")
    marker = F.col("marker")
    bucket = F.floor(ts / bucket_seconds).cast("long")
    in_bucket = Window.partitionBy("user_id", "_b").orderBy("event_timestamp", "event_id")
    prev_marker = F.lag(marker).over(in_bucket)
    pings = (
        pings_with_markers.withColumn("_b", bucket)
        .withColumn("_prev_marker", prev_marker)
        .withColumn("_rn", F.row_number().over(in_bucket))
        .withColumn(
            "_local_new",
            F.when(F.col("_rn") == 1, 0)
            .when((marker == "session_start") | (F.col("_prev_marker") == "session_end"), 1)
            .otherwise(0),
        )
        .withColumn("_local_cum", F.sum("_local_new").over(in_bucket.rowsBetween(_UNBOUNDED, 0)))
    )
    by_bucket = Window.partitionBy("user_id").orderBy("_b")
    last_marker = F.max(F.struct("event_timestamp", "event_id", F.coalesce(marker, F.lit("")).alias("m")))
    first_marker = F.min(F.struct("event_timestamp", "event_id", F.coalesce(marker, F.lit("")).alias("m")))
    buckets = (
        pings.groupBy("user_id", "_b")
        .agg(last_marker.alias("_last"), first_marker.alias("_first"), F.sum("_local_new").alias("_local_starts"))
        .withColumn("_prev_last_marker", F.lag(F.col("_last")["m"]).over(by_bucket))
        .withColumn(
            "_first_new",
            F.when(
                F.col("_prev_last_marker").isNull()
                | (F.col("_first")["m"] == "session_start")
                | (F.col("_prev_last_marker") == "session_end"),
                1,
            ).otherwise(0),
        )
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_first_new") + F.col("_local_starts")).over(by_bucket.rowsBetween(_UNBOUNDED, -1)),
                F.lit(0),
            ),
        )
        .select("user_id", "_b", "_first_new", "_offset")
    )
    numbered = pings.join(buckets, ["user_id", "_b"]).withColumn(
        "session_id", (F.col("_offset") + F.col("_first_new") + F.col("_local_cum")).cast("long")
    )
    closing = F.max(F.struct("event_timestamp", "event_id", F.coalesce(marker, F.lit("")).alias("m")))
    return (
        numbered.groupBy("user_id", "session_id")
        .agg(
            F.min(ts).alias("session_start"),
            F.max(ts).alias("session_end"),
            F.count(F.lit(1)).alias("pings"),
            (closing["m"] == "session_end").alias("closed"),
        )
        .withColumn("session_duration", F.col("session_end") - F.col("session_start"))
        .withColumn("date", utc_date(F.col("session_start")))
    )
