"""Named queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables ``game_events``, ``country_zones``, ``event_lines`` and
``stat_requests``. Queries that stand for a stored table write it below the session's shared
work folder (``spark.checkpoint.dir``) and return it as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.time import utc_date, utc_timestamp
from touchline.operators import churn, cleaning, engagement, matches, presence, quality, ratings, registrations, reports, requests, sessions
from touchline.plans import daily_store, export
from touchline.plans.daily_store import DAILY_TABLES, DailyStore
from touchline.plans.inputs import GameData, StoredTables
from touchline.schemas import (
    MATCH_DATA_SCHEMA,
    REGISTRATION_DATA_SCHEMA,
    SESSION_DATA_SCHEMA,
    SESSION_PING,
)
from touchline.sources import jsonl
from touchline.sources.jsonl import parse_event_lines
from touchline.sources.jsonl import quarantined_lines as quarantine_of
from touchline.sources.sinks import materialize, read_parquet_table, write_parquet_table
from touchline.sources.tables import TableStore, read_event_lines
from touchline.streaming import jobs

# Default parameters of the dated queries.
ROUTED_EVENT_TYPE = SESSION_PING
LATEST_SESSION_CUTOFF = "2024-11-01"
REPORT_AS_OF = "2024-11-15"
REPORT_DATE = "2024-10-20"
LEADERBOARD_SIZE = 10
CHURN_DATE = dt.date(2024, 10, 31)

STORE_NAME = "touchline-tables"
BATCH_STORE = "touchline-batch"


def _data(spark: SparkSession, data_dir: str) -> GameData:
    return GameData(spark, data_dir)


def _store(spark: SparkSession) -> TableStore:
    return TableStore.fresh(spark, STORE_NAME)


# ------------------------------------------------------------------ cleaning


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed, validated, deduplicated flat events of the three known types."""
    return _data(spark, data_dir).clean


def route_by_event_type(spark: SparkSession, data_dir: str, event_type: str = ROUTED_EVENT_TYPE) -> DataFrame:
    """Raw rows of one event type, unchanged (default: session pings)."""
    return cleaning.route_by_event_type(_data(spark, data_dir).game_events, event_type)


def validate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_registrations(_data(spark, data_dir).game_events)


def validate_session_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_session_pings(_data(spark, data_dir).game_events)


def validate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_matches(_data(spark, data_dir).game_events)


def project_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat typed columns of every known-type event, before validation."""
    return cleaning.project_payload(cleaning.known_events(_data(spark, data_dir).game_events))


def event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC timestamp and calendar date of every clean event."""
    ts = F.col("event_timestamp")
    return _data(spark, data_dir).clean.select(
        "event_type", "event_id", utc_timestamp(ts).alias("event_time"), utc_date(ts).alias("event_date")
    )


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row validation drops, with its first broken rule; written to a quarantine table."""
    path = _store(spark).path("rejected_events")
    write_parquet_table(cleaning.rejected_events(_data(spark, data_dir).game_events), path)
    return spark.read.parquet(path)


def event_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_quality_summary(_data(spark, data_dir).game_events)


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_event_report(_data(spark, data_dir).game_events)


# ------------------------------------------------------------------ registrations


def _clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations.clean_registrations(_data(spark, data_dir).clean)


def registration_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension, written to the store (replacing earlier content) and read back."""
    data = _data(spark, data_dir)
    path = _store(spark).path("registration_data")
    write_parquet_table(data.registration_data, path)
    return read_parquet_table(spark, path, REGISTRATION_DATA_SCHEMA)


def first_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations.first_registration(_clean_registrations(spark, data_dir))


def join_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    joined = registrations.join_timezones(registrations.clean_registrations(data.clean), data.country_zones)
    return joined.select("event_id", "user_id", "country", "timezone")


def local_registration_time(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    joined = registrations.join_timezones(registrations.clean_registrations(data.clean), data.country_zones)
    return registrations.local_registration_time(joined)


def registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations.registration_conflicts(_clean_registrations(spark, data_dir))


def unknown_country_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return registrations.unknown_country_registrations(data.registration_data, data.country_zones)


def daily_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations.daily_registrations(first_registration(spark, data_dir))


def unregistered_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unregistered_activity(_data(spark, data_dir).tables)


# ------------------------------------------------------------------ sessions


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).pings


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per play session, written once for reports that read them several times."""
    return materialize(sessions.session_bounds(_pings(spark, data_dir)), _store(spark).path("sessions"))


def session_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily session facts, written partitioned by date (replacing earlier content) and read back."""
    data = _data(spark, data_dir)
    path = _store(spark).path("session_data")
    write_parquet_table(data.session_data, path, partition_by=("date",))
    return read_parquet_table(spark, path, SESSION_DATA_SCHEMA)


def ping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.ping_gaps(_pings(spark, data_dir))


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessionize(_pings(spark, data_dir)).select("user_id", "event_id", "event_timestamp", "session_id")


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_bounds(_pings(spark, data_dir))


def marker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions opened and closed by the ping markers instead of by gaps."""
    pings = _data(spark, data_dir).clean.filter(F.col("event_type") == SESSION_PING)
    return sessions.marker_sessions(pings.select("user_id", "event_id", "event_timestamp", "marker"))


# ------------------------------------------------------------------ matches


def _match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.clean_match_events(_data(spark, data_dir).clean)


def _match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_results(_match_events(spark, data_dir))


def match_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily match facts, written partitioned by date (replacing earlier content) and read back."""
    data = _data(spark, data_dir)
    path = _store(spark).path("match_data")
    write_parquet_table(data.match_data, path, partition_by=("date",))
    return read_parquet_table(spark, path, MATCH_DATA_SCHEMA)


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _match_results(spark, data_dir)


def match_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_player_rows(_match_results(spark, data_dir))


def strict_match_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.strict_match_pairing(_match_events(spark, data_dir))


def multi_result_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.multi_result_matches(_match_results(spark, data_dir))


def incomplete_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.incomplete_matches(_match_events(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.head_to_head(_match_results(spark, data_dir))


def match_leaderboard(spark: SparkSession, data_dir: str, size: int = LEADERBOARD_SIZE) -> DataFrame:
    data = _data(spark, data_dir)
    return reports.match_leaderboard(data.match_data, _match_results(spark, data_dir), size)


# ------------------------------------------------------------------ reports


def _tables(spark: SparkSession, data_dir: str) -> StoredTables:
    return _data(spark, data_dir).tables


def user_session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_session_totals(_data(spark, data_dir).session_data)


def user_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_match_totals(_data(spark, data_dir).match_data)


def user_total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_total_points(_data(spark, data_dir).match_data)


def latest_session_day(spark: SparkSession, data_dir: str, cutoff: str = LATEST_SESSION_CUTOFF) -> DataFrame:
    return reports.latest_session_day(_data(spark, data_dir).session_data, cutoff)


def days_since_previous_login(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.days_since_previous_login(_data(spark, data_dir).session_data)


def top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_players(_data(spark, data_dir).match_data)


def daily_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_top_players(_data(spark, data_dir).match_data)


def user_stats(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """All-time report for every known user, last login searched before ``as_of``."""
    return reports.user_stats(_tables(spark, data_dir), as_of)


def user_stats_on_date(spark: SparkSession, data_dir: str, date: str = REPORT_DATE) -> DataFrame:
    return reports.user_stats_on_date(_tables(spark, data_dir), date)


def user_stats_every_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_stats_every_day(_tables(spark, data_dir))


def game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.game_stats(_tables(spark, data_dir))


def game_stats_on_date(spark: SparkSession, data_dir: str, date: str = REPORT_DATE) -> DataFrame:
    return reports.game_stats_on_date(_tables(spark, data_dir), date)


def game_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.game_stats_daily(_tables(spark, data_dir))


def distinct_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_active_users(_data(spark, data_dir).session_data)


def approx_distinct_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_active_users(_data(spark, data_dir).session_data)


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.user_day_activity(t.session_data, t.match_data)


def country_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.country_daily_activity(t.session_data, t.registration_data)


# ------------------------------------------------------------------ request log


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_argument_check(_data(spark, data_dir).stat_requests)


def request_argument_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked(spark, data_dir)


def user_stat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.user_stat_requests(_checked(spark, data_dir), _tables(spark, data_dir))


def game_stat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.game_stat_requests(_checked(spark, data_dir), _tables(spark, data_dir))


def requested_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.requested_registrations(_checked(spark, data_dir), _data(spark, data_dir).registration_data)


def requested_session_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.requested_session_days(_checked(spark, data_dir), _data(spark, data_dir).session_data)


def requested_match_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.requested_match_days(_checked(spark, data_dir), _data(spark, data_dir).match_data)


# ------------------------------------------------------------------ JSON Lines deliveries


def event_log_jsonl_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope rows of a JSON Lines delivery; bad lines go to the line quarantine.

    Each line is parsed once and landed in one table partitioned by line kind: the 'quarantine'
    partition holds the bad lines with file, line number and text, and the returned rows are
    read back from the 'event' partition. Bad lines never fail the job.
    """
    return jsonl.events_of(jsonl.land_lines(read_event_lines(spark, data_dir), _store(spark).path("landed_lines")))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_of(read_event_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, events of the new delivery and how many of them were already loaded."""
    data = _data(spark, data_dir)
    delivered = parse_event_lines(read_event_lines(spark, data_dir)).select(
        "event_id", "event_type", "event_timestamp", "event_data"
    )
    fresh = cleaning.clean_events(delivered).select("event_type", "event_id", "event_timestamp")
    loaded = data.clean.select("event_type", "event_id", F.lit(True).alias("_loaded"))
    return (
        fresh.join(loaded, ["event_type", "event_id"], "left")
        .groupBy(utc_date(F.col("event_timestamp")).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("_loaded"), 1)).alias("already_loaded"),
        )
    )


# ------------------------------------------------------------------ whole jobs


def daily_tables_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job into the session's store; (table_name, row_count) per written table."""
    data = _data(spark, data_dir)
    return DailyStore(spark, TableStore.fresh(spark, BATCH_STORE).root).load(data.game_events, data.country_zones)


def _merged(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> tuple[DailyStore, DataFrame]:
    """Run the batch job for ``tables``, then merge the delivery into what it stored."""
    data = _data(spark, data_dir)
    store = DailyStore(spark, TableStore.fresh(spark, BATCH_STORE).root, tables)
    store.load(data.game_events, data.country_zones)
    landed = jsonl.land_lines(read_event_lines(spark, data_dir), _store(spark).path("landed_lines"))
    return store, store.merge(jsonl.envelope_events(jsonl.events_of(landed)), data.country_zones)


def daily_tables_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a delivery into the three stored tables; rows inserted, updated and deleted in each."""
    return _merged(spark, data_dir, DAILY_TABLES)[1]


def registration_data_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored user dimension after a delivery was merged into it."""
    return _merged(spark, data_dir, (daily_store.REGISTRATION_DATA,))[0].read(daily_store.REGISTRATION_DATA)


def session_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily sessions after a delivery was merged into them."""
    return _merged(spark, data_dir, (daily_store.SESSION_DATA,))[0].read(daily_store.SESSION_DATA)


def match_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily match facts after a delivery was merged into them."""
    return _merged(spark, data_dir, (daily_store.MATCH_DATA,))[0].read(daily_store.MATCH_DATA)


def report_json_export(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Write the all-time user report as JSON Lines (null fields kept) and return what was written."""
    path = _store(spark).path("user_stats_json")
    export.write_user_report_json(reports.user_stats(_tables(spark, data_dir), as_of), path)
    return export.read_user_report_json(spark, path)


# ------------------------------------------------------------------ streaming jobs


def _stream_store(spark: SparkSession, data_dir: str, job: str) -> TableStore:
    """A store of its own for each call: a log replaced under the same name is read anew."""
    return TableStore.fresh(spark, f"touchline-stream-{job}")


def _event_log_files(data_dir: str) -> str:
    # A file stream source watches a folder or a glob pattern; the log is one Parquet file here.
    return f"{data_dir.rstrip('/')}/game_events.parque[t]"


def _run(query) -> None:
    query.awaitTermination()


def streaming_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean event once, from the log read as a stream."""
    store = _stream_store(spark, data_dir, "dedup")
    _run(jobs.start_event_dedup(spark, _event_log_files(data_dir), store))
    return jobs.read_dedup_output(spark, store)


def streaming_session_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """session_data kept current from the log read as a stream."""
    store = _stream_store(spark, data_dir, "sessions")
    _run(jobs.start_session_data(spark, _event_log_files(data_dir), store))
    return jobs.read_current(spark, store, daily_store.SESSION_DATA)


def streaming_game_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day active users and sessions kept current from the log read as a stream."""
    store = _stream_store(spark, data_dir, "activity")
    _run(jobs.start_game_activity(spark, _event_log_files(data_dir), store))
    return jobs.read_current(spark, store, daily_store.GAME_ACTIVITY)


def streaming_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored match results kept current from the log read as a stream."""
    store = _stream_store(spark, data_dir, "matches")
    _run(jobs.start_match_results(spark, _event_log_files(data_dir), store))
    return jobs.read_current(spark, store, daily_store.MATCH_RESULTS)


def streaming_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play session once, when it is surely over, from the log read as a stream."""
    store = _stream_store(spark, data_dir, "closed-sessions")
    _run(jobs.start_closed_sessions(spark, _event_log_files(data_dir), store))
    return jobs.read_closed_sessions(spark, store)


# ------------------------------------------------------------------ engagement


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many new players get to a first session, a first match and a first win within a week."""
    t = _tables(spark, data_dir)
    first = registrations.first_registration(registrations.clean_registrations(t.clean))
    return engagement.onboarding_funnel(first, t.sessions, matches.timed_matches(matches.clean_match_events(t.clean)))


def play_time_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """When in their own week players play, by time zone."""
    t = _tables(spark, data_dir)
    return engagement.play_time_by_local_hour(t.sessions, t.registration_data, _data(spark, data_dir).country_zones)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day 1, 7 and 30 return of each registration-day cohort."""
    data = _data(spark, data_dir)
    return engagement.retention_cohorts(first_registration(spark, data_dir), data.session_data)


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per UTC day in length bands: 0 s, under 5 min, 5 to 30 min, 30 min and more."""
    return engagement.session_length_distribution(sessions.session_bounds(_pings(spark, data_dir)))


def build_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active players per day and client build, to follow how fast a new build spreads."""
    return engagement.build_adoption(_data(spark, data_dir).game_events)


# ------------------------------------------------------------------ play


def session_match_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of each play session, and the seconds of it that were spent in them."""
    t = _tables(spark, data_dir)
    return presence.session_match_activity(t.sessions, matches.timed_matches(matches.clean_match_events(t.clean)))


def peak_concurrent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most players online at the same moment of each day, to size the game servers."""
    return presence.peak_concurrent_players(_sessions(spark, data_dir))


def client_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client errors per day and build, with the share of sessions they interrupt."""
    return presence.client_error_report(_data(spark, data_dir).game_events, _sessions(spark, data_dir))


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players rated by their results and the strength of their opponents."""
    results = matches.strict_match_pairing(matches.clean_match_events(_data(spark, data_dir).clean))
    return ratings.player_ratings(results, _store(spark).path("player_ratings"))


def churn_prediction(spark: SparkSession, data_dir: str, day: dt.date = CHURN_DATE) -> DataFrame:
    """The chance that a recently active player stays away for a week after ``day``."""
    return churn.churn_prediction(_tables(spark, data_dir).session_data, day)


def session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session lengths over 1, 7 and 28 days up to each date, from summaries stored per date."""
    summaries = engagement.session_length_summaries(sessions.session_bounds(_pings(spark, data_dir)))
    return engagement.session_length_quantiles(materialize(summaries, _store(spark).path("session_length_summaries")))
