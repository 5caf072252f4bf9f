"""Routing, projection, validation and deduplication of the raw event log.

Every later job starts from ``clean_events``: one flat, typed row per (event_type, event_id)
of the three known event types. Validation runs before deduplication, so an invalid copy of
an event never displaces a valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.time import valid_epoch_seconds
from touchline.schemas import (
    CLEAN_EVENT_COLUMNS,
    GOAL_COUNT_PATTERN,
    GOAL_KEYS,
    KNOWN_EVENT_TYPES,
    MATCH,
    PAYLOAD_COLUMNS,
    REGISTRATION,
    SESSION_PING,
)

# Rejection reasons, in the order the rules are checked.
UNKNOWN_TYPE = "unknown_type"
NULL_ID = "null_id"
BAD_TIMESTAMP = "bad_timestamp"
MISSING_FIELD = "missing_field"
BAD_GOALS = "bad_goals"

#: Share of all rows from which an id's copies are combined before they meet.
FREQUENT = 0.01


def route_by_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """The raw rows of one event type, by exact, case-sensitive equality."""
    return events.filter(F.col("event_type") == F.lit(event_type))


def _goal_text(key: str) -> Column:
    return F.col("event_data")[key]


def _goal_count(text: Column) -> Column:
    return F.when(text.rlike(GOAL_COUNT_PATTERN), text.cast("int"))


def project_payload(events: DataFrame, keep_goal_text: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lift the payload map into named columns; goals become integers or NULL.

    With ``keep_goal_text`` the raw goal strings stay as ``_home_goals_text`` and
    ``_away_goals_text`` for validation; ``keep`` names raw columns passed through unchanged.
    """
    data = F.col("event_data")
    columns = [F.col("event_id"), F.col("event_type"), F.col("event_timestamp")]
    columns += [F.col(name).alias(f"_raw_{name}") for name in keep]
    columns += [data[key].alias(name) for key, name in PAYLOAD_COLUMNS]
    columns += [_goal_count(_goal_text(key)).alias(name) for key, name in GOAL_KEYS]
    if keep_goal_text:
        columns += [_goal_text(key).alias(f"_{name}_text") for key, name in GOAL_KEYS]
    return events.select(*columns)


def known_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type").isin(*KNOWN_EVENT_TYPES))


def _any_null(*names: str) -> Column:
    result = F.col(names[0]).isNull()
    for name in names[1:]:
        result = result | F.col(name).isNull()
    return result


def _missing_field() -> Column:
    t = F.col("event_type")
    return (
        F.when(t == REGISTRATION, _any_null("user_id", "country", "device"))
        .when(t == SESSION_PING, _any_null("user_id"))
        .when(t == MATCH, _any_null("match_id", "home_user", "away_user"))
        .otherwise(F.lit(False))
    )


def _bad_goals() -> Column:
    home, away = F.col("_home_goals_text"), F.col("_away_goals_text")
    both_absent = home.isNull() & away.isNull()
    both_counts = F.coalesce(home.rlike(GOAL_COUNT_PATTERN) & away.rlike(GOAL_COUNT_PATTERN), F.lit(False))
    return (F.col("event_type") == MATCH) & ~(both_absent | both_counts)


def rejection_reason() -> Column:
    """The first validation rule a projected row breaks, or NULL for a valid row."""
    return (
        F.when(F.col("event_type").isNull() | ~F.col("event_type").isin(*KNOWN_EVENT_TYPES), UNKNOWN_TYPE)
        .when(F.col("event_id").isNull(), NULL_ID)
        .when(~valid_epoch_seconds(F.col("event_timestamp")), BAD_TIMESTAMP)
        .when(F.coalesce(_missing_field(), F.lit(True)), MISSING_FIELD)
        .when(_bad_goals(), BAD_GOALS)
    )


def with_rejection_reason(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Projected rows of every raw event with a ``reason`` column (NULL when valid).

    Raw columns named in ``keep`` stay as ``_raw_<name>``.
    """
    return project_payload(events, keep_goal_text=True, keep=keep).withColumn("reason", rejection_reason())


def valid_events(events: DataFrame) -> DataFrame:
    """Projected rows of the known event types that pass every rule, repeats kept."""
    return (
        with_rejection_reason(known_events(events))
        .filter(F.col("reason").isNull())
        .select(*CLEAN_EVENT_COLUMNS)
    )


def rejected_events(events: DataFrame) -> DataFrame:
    """Every raw row that validation drops, with the first rule it breaks."""
    return (
        with_rejection_reason(events)
        .filter(F.col("reason").isNotNull())
        .select("event_id", "event_type", "event_timestamp", "reason")
    )


def deduplicate(valid: DataFrame) -> DataFrame:
    """One row per (event_type, event_id): the smallest timestamp wins, then the smallest row.

    Written as ``min(struct(...))`` per key rather than a ranking window, so Spark combines
    repeated copies in each map task before the shuffle: a key repeated in a third of all rows
    costs no more than any other key.
    """
    payload = [c for c in CLEAN_EVENT_COLUMNS if c not in ("event_type", "event_id")]
    return (
        valid.groupBy("event_type", "event_id")
        .agg(F.min(F.struct(*payload)).alias("_row"))
        .select("event_type", "event_id", *[F.col("_row")[c].alias(c) for c in payload])
    )


def _frequent(events: DataFrame) -> Column:
    """Whether a row's id has a hundredth of all rows or more; only the ids are read for it."""
    ids = events.select("event_id").filter("event_id is not null")
    likely = F.col("event_id").isin(ids.stat.freqItems(["event_id"], FREQUENT).first()[0] or [])
    counts = dict(ids.groupBy(F.when(likely, F.col("event_id"))).count().collect())
    least = FREQUENT * sum(counts.values())
    return F.col("event_id").isin([i for i, n in counts.items() if i is not None and n >= least])


def deduplicate_in_ranges(valid: DataFrame) -> DataFrame:
    """The rows of ``deduplicate``, each task holding a range of ids.

    Ids rise with time, so a task holds few dates, and the rows can be written by date without another
    shuffle. All copies of an id meet in one task here; ids with a hundredth of all rows or more are
    therefore set apart and combined before the shuffle.
    """
    often = _frequent(valid)
    return deduplicate(valid.filter(~often).repartitionByRange("event_id")).unionByName(deduplicate(valid.filter(often)))


def clean_events(events: DataFrame, types: tuple[str, ...] = KNOWN_EVENT_TYPES) -> DataFrame:
    """Route, validate, then deduplicate: the flat typed events every later job uses."""
    routed = events.filter(F.col("event_type").isin(*types))
    return deduplicate(valid_events(routed))


def validated(events: DataFrame, event_type: str, columns: list[str]) -> DataFrame:
    """The valid rows of one type before deduplication, with the chosen columns."""
    return valid_events(route_by_event_type(events, event_type)).select(*columns)


def validate_registrations(events: DataFrame) -> DataFrame:
    return validated(events, REGISTRATION, ["event_id", "event_timestamp", "user_id", "country", "device"])


def validate_session_pings(events: DataFrame) -> DataFrame:
    return validated(events, SESSION_PING, ["event_id", "event_timestamp", "user_id", "marker"])


def validate_matches(events: DataFrame) -> DataFrame:
    return validated(
        events,
        MATCH,
        ["event_id", "event_timestamp", "match_id", "home_user", "away_user", "home_goals", "away_goals"],
    )


def clean_session_pings(events: DataFrame) -> DataFrame:
    """user_id, event_id and event_timestamp of every session ping, as ``clean_events`` has them.

    The smallest copy of an event also has the smallest time and player, the first columns by which
    copies are compared. The others need not be sorted and shuffled with them.

    Combining copies before the shuffle would sort all that a task reads, though few pings have any.
    Only ids with a hundredth of all pings or more are combined there.
    """
    first = F.min(F.struct("event_timestamp", "user_id")).alias("_row")
    often = _frequent(route_by_event_type(events, SESSION_PING))
    pings = validate_session_pings(events).select("event_id", "event_timestamp", "user_id")
    rare = pings.filter(~often).repartition("event_id").groupBy("event_id").agg(first)
    both = rare.unionByName(pings.filter(often).groupBy("event_id").agg(first))
    return both.select("_row.user_id", "event_id", "_row.event_timestamp")
