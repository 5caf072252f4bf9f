"""Streaming jobs over the event log.

Each job reads the log as a stream of appended files, keeps its progress in a checkpoint folder
and survives restarts:

* ``event_dedup`` emits every clean (event_type, event_id) once, with Spark's stateful
  ``dropDuplicates``; the Parquet file sink commits each micro-batch exactly once.
* ``session_data``, ``game_activity`` and ``match_results`` merge every micro-batch into a store of
  their own (``DailyStore``): no event is dropped for arriving late, however late, readers see whole
  tables only, and a replayed micro-batch counts nothing twice.
* ``closed_sessions`` announces each play session once, when no event to come can change it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.cleaning import valid_events
from touchline.plans.daily_store import GAME_ACTIVITY, MATCH_RESULTS, SESSION_DATA, DailyStore
from touchline.schemas import CLEAN_EVENT_COLUMNS, CLEAN_EVENT_SCHEMA
from touchline.sources.streams import read_event_stream
from touchline.sources.tables import TableStore
from touchline.streaming.closed_sessions import ClosedSessions

DEDUP_OUTPUT = "clean_events_stream"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _checkpoint(store: TableStore, name: str) -> str:
    return store.path(f"_checkpoints/{name}")


def start_event_dedup(
    spark: SparkSession, source: str, store: TableStore, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Emit each valid (event_type, event_id) once into a Parquet table in ``store``.

    Every id is remembered for good, so the state lies in RocksDB on the executors' disks, not in
    their memory. The session's own setting is as before once the job has started.
    """
    events = read_event_stream(spark, source, max_files_per_trigger)
    unique = valid_events(events).dropDuplicates(["event_type", "event_id"]).select(*CLEAN_EVENT_COLUMNS)
    writer = (
        unique.writeStream.format("parquet")
        .option("path", store.path(DEDUP_OUTPUT))
        .option("checkpointLocation", _checkpoint(store, "event_dedup"))
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


def read_dedup_output(spark: SparkSession, store: TableStore) -> DataFrame:
    return spark.read.schema(CLEAN_EVENT_SCHEMA).parquet(store.path(DEDUP_OUTPUT))


#: What the job for each table has to keep besides it.
_TABLES = {SESSION_DATA: (SESSION_DATA,), GAME_ACTIVITY: (SESSION_DATA, GAME_ACTIVITY), MATCH_RESULTS: (MATCH_RESULTS,)}


def _store_of(spark: SparkSession, store: TableStore, table: str) -> DailyStore:
    return DailyStore(spark, store.path(f"{table}_stream"), _TABLES[table])


def read_current(spark: SparkSession, store: TableStore, table: str) -> DataFrame:
    """The table that a job keeps in ``store``, as of its last finished micro-batch."""
    return _store_of(spark, store, table).read(table)


def _start_merging(
    spark: SparkSession, source: str, store: TableStore, table: str, available_now: bool, max_files_per_trigger: int | None
) -> StreamingQuery:
    merge = lambda batch: _store_of(batch.sparkSession, store, table).merge(batch)
    return _start_batches(spark, source, store, table, merge, available_now, max_files_per_trigger)


def _start_batches(
    spark: SparkSession, source: str, store: TableStore, table: str, take: Callable[[DataFrame], object], available_now: bool, max_files_per_trigger: int | None
) -> StreamingQuery:
    """Give every micro-batch to ``take``, which must bear being given the last one again."""

    def each(batch: DataFrame, _: int) -> None:
        take(batch)

    events = read_event_stream(spark, source, max_files_per_trigger)
    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", _checkpoint(store, table))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_session_data(
    spark: SparkSession, source: str, store: TableStore, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep ``session_data`` in ``store`` current with the stream."""
    return _start_merging(spark, source, store, SESSION_DATA, available_now, max_files_per_trigger)


def start_game_activity(
    spark: SparkSession, source: str, store: TableStore, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep per-day active users and session counts in ``store`` current with the stream."""
    return _start_merging(spark, source, store, GAME_ACTIVITY, available_now, max_files_per_trigger)


def start_match_results(
    spark: SparkSession, source: str, store: TableStore, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep scored match results in ``store`` current with the stream."""
    return _start_merging(spark, source, store, MATCH_RESULTS, available_now, max_files_per_trigger)


CLOSED_SESSIONS = "closed_sessions"


def start_closed_sessions(
    spark: SparkSession, source: str, store: TableStore, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Add each play session to a table in ``store`` once it is over for good."""
    take = lambda batch: ClosedSessions(batch.sparkSession, store.path(CLOSED_SESSIONS)).take(batch)
    return _start_batches(spark, source, store, CLOSED_SESSIONS, take, available_now, max_files_per_trigger)


def read_closed_sessions(spark: SparkSession, store: TableStore) -> DataFrame:
    return ClosedSessions(spark, store.path(CLOSED_SESSIONS)).read()
