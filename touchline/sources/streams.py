"""Streaming sources: the event log read as a stream of appended files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import EVENT_SCHEMA


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of the event log appearing under ``path`` (a folder or glob).

    The envelope schema is declared, never inferred. ``max_files_per_trigger`` caps the size of
    a micro-batch.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
