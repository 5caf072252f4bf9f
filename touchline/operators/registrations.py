"""The user dimension: each user's first registration, with its local wall-clock time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.time import local_wall_clock, utc_date, utc_timestamp
from touchline.schemas import REGISTRATION


def clean_registrations(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("event_type") == REGISTRATION).select(
        "event_id", "event_timestamp", "user_id", "country", "device"
    )


def first_registration(registrations: DataFrame) -> DataFrame:
    """Per user: the registration with the smallest (timestamp, event id), and how many there were.

    A combinable ``min(struct)`` aggregate, so a user with very many registrations is reduced
    map-side instead of being ranked in one task.
    """
    first = F.min(F.struct("event_timestamp", "event_id", "country", "device"))
    return (
        registrations.groupBy("user_id")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("registrations"))
        .select(
            "user_id",
            F.col("_first")["event_id"].alias("event_id"),
            F.col("_first")["event_timestamp"].alias("event_timestamp"),
            F.col("_first")["country"].alias("country"),
            F.col("_first")["device"].alias("device"),
            "registrations",
        )
    )


def join_timezones(registrations: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach the zone of each registration's country (exact match); NULL when unknown.

    ``zones`` is the country lookup, one row per country. Spark broadcasts it as long as it is small.
    """
    return registrations.join(zones.select("country", "timezone"), "country", "left")


def local_registration_time(registrations_with_zone: DataFrame) -> DataFrame:
    """UTC time and local wall-clock text of each registration."""
    local = local_wall_clock(F.col("event_timestamp"), F.col("timezone"))
    return registrations_with_zone.select(
        "event_id",
        "user_id",
        utc_timestamp(F.col("event_timestamp")).alias("utc_time"),
        local.cast("string").alias("local_time"),
    )


def registration_data(clean: DataFrame, zones: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """registration_data: one row per registered user with country, local time and device.

    ``keep`` names further columns of the first registration, such as its event_timestamp.
    """
    first = first_registration(clean_registrations(clean))
    with_zone = join_timezones(first, zones)
    return with_zone.select(
        "user_id",
        "country",
        local_wall_clock(F.col("event_timestamp"), F.col("timezone")).alias("registration_date_local_timezone"),
        "device",
        *keep,
    )


def registration_conflicts(registrations: DataFrame) -> DataFrame:
    """Users with two or more clean registrations that differ in country or device."""
    return (
        registrations.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.sort_array(F.collect_set("country")).alias("countries"),
            F.sort_array(F.collect_set("device")).alias("devices"),
        )
        .filter((F.size("countries") > 1) | (F.size("devices") > 1))
    )


def unknown_country_registrations(registration_rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Registered users whose country has no zone, counted per country value as written."""
    return (
        registration_rows.join(zones.select("country"), "country", "left_anti")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def daily_registrations(first: DataFrame) -> DataFrame:
    """New players per UTC day of their first registration and device."""
    return (
        first.withColumn("date", utc_date(F.col("event_timestamp")))
        .groupBy("date", "device")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
