"""Epoch-second conversions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.schemas import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS

SECONDS_PER_DAY = 86400


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def valid_epoch_seconds(seconds: Column) -> Column:
    """True for a non-NULL epoch-second value inside years 1 to 9999 UTC."""
    return seconds.isNotNull() & seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def utc_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a zone-less timestamp holding the UTC wall-clock time."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds; negative values count back from 1970."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_date_of_timestamp_ntz(ts: Column) -> Column:
    """Calendar date of a zone-less UTC timestamp."""
    return ts.cast("date")


def local_wall_clock(seconds: Column, zone: Column) -> Column:
    """Wall-clock time of an epoch instant in an IANA zone, daylight saving included.

    Returns a zone-less timestamp; NULL when the zone is NULL.
    """
    return F.convert_timezone(F.lit("UTC"), zone, utc_timestamp(seconds))
