"""Parquet inputs with declared schemas, and the location of stored output tables."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import (
    COUNTRY_ZONE_SCHEMA,
    EVENT_LINE_SCHEMA,
    EVENT_SCHEMA,
    STAT_REQUEST_SCHEMA,
)


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log, read with the fixed envelope schema (no inference)."""
    return spark.read.schema(EVENT_SCHEMA).parquet(_table_path(data_dir, "game_events"))


def read_country_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country code to IANA time zone lookup."""
    return spark.read.schema(COUNTRY_ZONE_SCHEMA).parquet(_table_path(data_dir, "country_zones"))


def read_country_zones_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Country lookup stored as JSON Lines (``{"country": ..., "timezone": ...}``), fixed schema."""
    return spark.read.schema(COUNTRY_ZONE_SCHEMA).json(path)


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A landed JSON Lines delivery, one row per line: (source_file, line_no, line)."""
    return spark.read.schema(EVENT_LINE_SCHEMA).parquet(_table_path(data_dir, "event_lines"))


def read_stat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of calls to the user and game statistics endpoints."""
    return spark.read.schema(STAT_REQUEST_SCHEMA).parquet(_table_path(data_dir, "stat_requests"))


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate and output tables below it so that they survive the loss of an
    executor. When the session names none and runs in local mode -- as in tests -- a fresh
    folder is made and registered as the session's checkpoint directory. On a cluster the
    setting is required: a folder local to one machine would not be seen by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        configured = tempfile.mkdtemp(prefix="touchline-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


@dataclass(frozen=True)
class TableStore:
    """A folder of stored output tables, one subfolder per table."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @staticmethod
    def for_session(spark: SparkSession, name: str) -> "TableStore":
        """A store named ``name`` below the session's shared work folder."""
        return TableStore(f"{shared_work_dir(spark)}/{name}")

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "TableStore":
        """A store no earlier run has used, for jobs that must start from nothing."""
        return TableStore(f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}")


__all__ = [
    "TableStore",
    "read_country_zones",
    "read_country_zones_jsonl",
    "read_event_lines",
    "read_game_events",
    "read_stat_requests",
    "shared_work_dir",
]
