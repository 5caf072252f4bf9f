"""Readers and writers: Parquet tables, JSON Lines deliveries, JDBC tables and JSON exports."""

from touchline.sources.jsonl import parse_event_lines, quarantined_lines, read_jsonl_events
from touchline.sources.tables import (
    TableStore,
    read_country_zones,
    read_event_lines,
    read_game_events,
    read_stat_requests,
)

__all__ = [
    "TableStore",
    "parse_event_lines",
    "quarantined_lines",
    "read_country_zones",
    "read_event_lines",
    "read_game_events",
    "read_jsonl_events",
    "read_stat_requests",
]
