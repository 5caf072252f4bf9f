"""Lazy inputs shared by the named queries: raw tables, clean events and daily tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.cleaning import clean_events, clean_session_pings
from touchline.operators.matches import match_data
from touchline.operators.registrations import registration_data
from touchline.operators.sessions import clean_pings, daily_sessions, session_bounds, session_data
from touchline.schemas import CLEAN_EVENT_SCHEMA
from touchline.sources.sinks import materialize, read_parquet_table
from touchline.sources.tables import TableStore, read_country_zones, read_game_events, read_stat_requests


@dataclass
class GameData:
    """The tables of one data folder, and plans derived from them on first use."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def game_events(self) -> DataFrame:
        return read_game_events(self.spark, self.data_dir)

    @cached_property
    def country_zones(self) -> DataFrame:
        return read_country_zones(self.spark, self.data_dir)

    @cached_property
    def stat_requests(self) -> DataFrame:
        return read_stat_requests(self.spark, self.data_dir)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean events as a lazy plan, for queries that use one event type."""
        return clean_events(self.game_events)

    @cached_property
    def pings(self) -> DataFrame:
        """Clean session pings as a lazy plan, for queries that use no other events."""
        return clean_session_pings(self.game_events)

    @cached_property
    def registration_data(self) -> DataFrame:
        """registration_data as a lazy plan over the registration events only."""
        return registration_data(self.clean, self.country_zones)

    @cached_property
    def session_data(self) -> DataFrame:
        """session_data as a lazy plan over the session pings only."""
        return daily_sessions(session_bounds(self.pings))

    @cached_property
    def match_data(self) -> DataFrame:
        """match_data as a lazy plan over the match events only."""
        return match_data(self.clean)

    @cached_property
    def tables(self) -> StoredTables:
        """The three daily tables for reports that read them several times or combine them."""
        return StoredTables(self)


class StoredTables:
    """The daily tables of a data folder, each written when a report first asks for it.

    The log is scanned and deduplicated once into a table split by event type; each daily table
    reads its own part. Neither write shuffles the rows again.
    """

    def __init__(self, data: GameData):
        self._data = data
        self._store = TableStore.fresh(data.spark, "touchline-daily")

    @cached_property
    def clean(self) -> DataFrame:
        """Clean events, written once and split by type."""
        path = self._store.path("clean_events")
        self._data.clean.write.partitionBy("event_type").parquet(path)
        return read_parquet_table(self._data.spark, path, CLEAN_EVENT_SCHEMA)

    @cached_property
    def registration_data(self) -> DataFrame:
        return materialize(registration_data(self.clean, self._data.country_zones), self._store.path("registration_data"))

    @cached_property
    def session_data(self) -> DataFrame:
        return materialize(session_data(self.clean), self._store.path("session_data"))

    @cached_property
    def match_data(self) -> DataFrame:
        return materialize(match_data(self.clean), self._store.path("match_data"))

    @cached_property
    def sessions(self) -> DataFrame:
        """One row per play session, as of ``session_bounds``."""
        return materialize(session_bounds(clean_pings(self.clean)), self._store.path("sessions"))
