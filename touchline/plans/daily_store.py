"""The stored tables of the batch job, and merging new events into them.

A store holds the clean events by type and date, and tables computed from them by date. ``load``
computes all of it from a whole event log. ``merge`` takes more events, in any order and however
late, and changes what they change:

1. The delivered events meet stored ones of the same id, which gives the changed clean events. Ids
   rise with time, so ranges of ids skip the files of other days. An empty store has nothing to meet:
   there a merge is a ``load``.
2. New events are added to their dates as further files; only where a stored event is replaced, or a
   date consists of many small writes, is a date written anew.
3. Sessions, matches and registrations that the changed events can touch are computed from the clean
   events again, compared with the stored rows, and written for the dates that differ.

Everything becomes visible with one commit at the end (``TableVersion``). Merging the same events
again changes nothing, and a merge that was stopped starts over from the version before it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.time import SECONDS_PER_DAY, utc_date
from touchline.operators.cleaning import deduplicate_in_ranges, valid_events
from touchline.operators.matches import clean_match_events, daily_matches, match_player_rows, match_results
from touchline.operators.registrations import registration_data
from touchline.operators.sessions import clean_pings, daily_sessions, session_bounds
from touchline.schemas import (
    CLEAN_EVENT_COLUMNS,
    CLEAN_EVENT_SCHEMA,
    KNOWN_EVENT_TYPES,
    MATCH,
    MATCH_DATA_SCHEMA,
    MATCH_RESULT_SCHEMA,
    MAX_EPOCH_SECONDS,
    REGISTRATION,
    REGISTRATION_DATA_SCHEMA,
    SESSION_DATA_SCHEMA,
    SESSION_GAP_SECONDS,
    SESSION_PING,
)
from touchline.sources.sinks import materialize, remove_own_folder
from touchline.sources.versions import TableVersion

CLEAN_EVENTS = "clean_events"
REGISTRATION_DATA = "registration_data"
SESSION_DATA = "session_data"
MATCH_DATA = "match_data"
MATCH_RESULTS = "match_results"
GAME_ACTIVITY = "game_activity"
DAILY_TABLES = (REGISTRATION_DATA, SESSION_DATA, MATCH_DATA)

#: The type of events that each table is computed from.
SOURCES = {REGISTRATION_DATA: REGISTRATION, SESSION_DATA: SESSION_PING, GAME_ACTIVITY: SESSION_PING, MATCH_DATA: MATCH, MATCH_RESULTS: MATCH}

#: Up to so many players are sent to every task, which then drops the pings of all others.
FEW_PLAYERS = 50_000

#: A date of clean events made of so many writes is written anew by the next merge.
MAX_WRITES = 24

_DATE = T.StructField("date", T.DateType())
_EVENT_KEY = ["event_type", "event_id"]
_ROW = [c for c in CLEAN_EVENT_COLUMNS if c not in _EVENT_KEY]
SCHEMAS = {
    CLEAN_EVENTS: T.StructType([*CLEAN_EVENT_SCHEMA.fields, _DATE]),
    # Stored by the UTC date of the registration.
    REGISTRATION_DATA: T.StructType([*REGISTRATION_DATA_SCHEMA.fields, _DATE]),
    SESSION_DATA: SESSION_DATA_SCHEMA,
    MATCH_DATA: MATCH_DATA_SCHEMA,
    MATCH_RESULTS: MATCH_RESULT_SCHEMA,
    GAME_ACTIVITY: T.StructType([_DATE, T.StructField("active_users", T.LongType()), T.StructField("number_of_sessions", T.LongType())]),
}
KEYS = {REGISTRATION_DATA: ["user_id"], SESSION_DATA: ["user_id", "date"], MATCH_DATA: ["user_id", "date"], MATCH_RESULTS: ["end_event_id"], GAME_ACTIVITY: ["date"]}
CHANGES_SCHEMA = "table_name string, inserted bigint, updated bigint, deleted bigint, unchanged bigint, row_count bigint"


def _dated(events: DataFrame) -> DataFrame:
    return events.withColumn("date", utc_date(F.col("event_timestamp")))


def _registrations(clean: DataFrame, zones: DataFrame) -> DataFrame:
    return _dated(registration_data(clean, zones, keep=("event_timestamp",))).drop("event_timestamp")


def game_activity(session_rows: DataFrame) -> DataFrame:
    """Per date of session_data: active users and their sessions."""
    return session_rows.groupBy("date").agg(F.count(F.lit(1)).alias("active_users"), F.sum("session_count").cast("long").alias("number_of_sessions"))


#: 1970-01-01 as a Python ordinal; days are counted from there.
_EPOCH = dt.date(1970, 1, 1).toordinal()
_FIRST_DAY, _LAST_DAY = dt.date.min.toordinal() - _EPOCH, dt.date.max.toordinal() - _EPOCH


def _partition(day: int) -> str:
    return f"date={dt.date.fromordinal(day + _EPOCH).isoformat()}"


def _around(days: list[int], more: int) -> list[int]:
    """The given days and those up to ``more`` days before or after one of them."""
    return sorted({day + i for day in days for i in range(-more, more + 1) if _FIRST_DAY <= day + i <= _LAST_DAY})


def _days(dates: DataFrame) -> list[int]:
    """The distinct dates of a column as days; there are never more than the log covers."""
    return sorted(r[0] for r in dates.select(F.unix_date("date")).distinct().collect())


def _on(days: list[int]) -> Column:
    """Whether a row's date is one of ``days``; of a stored table only these partitions are read."""
    return F.unix_date("date").isin(days)


class DailyStore:
    """The tables below ``root``; ``tables`` names those that are kept current.

    Only the clean events that these are computed from are stored; without tables, all are.
    """

    def __init__(self, spark: SparkSession, root: str, tables: tuple[str, ...] = DAILY_TABLES):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), tables
        self.types = tuple(t for t in KNOWN_EVENT_TYPES if not tables or t in {SOURCES[table] for table in tables})
        self.version = TableVersion(spark, root)
        self._scratch = f"{self.root}/staging/{uuid.uuid4().hex}"

    def read(self, table: str) -> DataFrame:
        """A stored table with the columns that its query returns."""
        rows = self.version.read(table, SCHEMAS[table])
        return rows.drop("date") if table in (CLEAN_EVENTS, REGISTRATION_DATA) else rows

    def _stored(self, table: str) -> DataFrame:
        return self.version.read(table, SCHEMAS[table])

    def _clean(self, event_type: str) -> DataFrame:
        return self._stored(CLEAN_EVENTS).filter(F.col("event_type") == event_type)

    def events_between(self, event_type: str, since: int, until: int) -> DataFrame:
        """Stored clean events of one type from ``since`` to before ``until``; only their dates are read."""
        ts, day = F.col("event_timestamp"), F.unix_date("date")
        near = self._clean(event_type).filter(day.between(since // SECONDS_PER_DAY, until // SECONDS_PER_DAY))
        return near.filter((ts >= since) & (ts < until)).select(*CLEAN_EVENT_COLUMNS)

    def _staged(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, f"{self._scratch}/{uuid.uuid4().hex}")

    # ------------------------------------------------------------ whole log

    def load(self, events: DataFrame, zones: DataFrame | None = None) -> DataFrame:
        """Replace all tables by those of a whole event log; (table_name, row_count) of each."""
        version = self.version
        valid = valid_events(events.filter(F.col("event_type").isin(*self.types)))
        version.write(CLEAN_EVENTS, _dated(deduplicate_in_ranges(valid)), ("event_type", "date"), gather=False)
        clean = self._stored(CLEAN_EVENTS)
        build = {
            REGISTRATION_DATA: lambda: _registrations(clean, zones),
            SESSION_DATA: lambda: daily_sessions(session_bounds(clean_pings(clean))),
            MATCH_RESULTS: lambda: match_results(clean_match_events(clean)),
            MATCH_DATA: lambda: daily_matches(match_player_rows(match_results(clean_match_events(clean)))),
            GAME_ACTIVITY: lambda: game_activity(self._stored(SESSION_DATA)),
        }
        for table in self.tables:
            version.write(table, build[table](), ("date",))
        version.commit()
        return self.spark.createDataFrame([(t, self._stored(t).count()) for t in self.tables], "table_name string, row_count bigint")

    # ------------------------------------------------------------ more events

    def merge(self, events: DataFrame, zones: DataFrame | None = None) -> DataFrame:
        """Merge raw events into all tables; what changed in each, counted by key (``CHANGES_SCHEMA``)."""
        if not self.version.folders:
            loaded = self.load(events, zones).collect()
            return self.spark.createDataFrame([(r.table_name, r.row_count, 0, 0, 0, r.row_count) for r in loaded], CHANGES_SCHEMA)
        before = {table: self._stored(table).count() for table in self.tables}
        changed = self._changed_events(events)
        effect = {}
        if not changed.isEmpty():
            self._write_clean_events(changed)
            of_type = lambda kind: changed.filter(F.col("event_type") == kind)
            if SESSION_DATA in self.tables:
                effect |= self._merge_sessions(of_type(SESSION_PING))
            if {MATCH_DATA, MATCH_RESULTS} & {*self.tables}:
                effect |= self._merge_matches(of_type(MATCH))
            if REGISTRATION_DATA in self.tables:
                effect[REGISTRATION_DATA] = self._merge_registrations(of_type(REGISTRATION), zones)
            self.version.commit()
        remove_own_folder(self.spark, self._scratch)
        rows = []
        for table in self.tables:
            inserted, updated, deleted = (effect.get(table, {}).get(k, 0) for k in ("inserted", "updated", "deleted"))
            rows.append((table, inserted, updated, deleted, before[table] - updated - deleted, before[table] + inserted - deleted))
        return self.spark.createDataFrame(rows, CHANGES_SCHEMA)

    def _changed_events(self, events: DataFrame) -> DataFrame:
        """Clean events that are new or replace a stored one: event_type, event_id, old and new row."""
        delivered = valid_events(events.filter(F.col("event_type").isin(*self.types)))
        dates = delivered.groupBy(utc_date(F.col("event_timestamp"))).agg(F.min("event_id").alias("low"), F.max("event_id").alias("high"))
        near = reduce(Column.__or__, [F.col("event_id").between(r.low, r.high) for r in dates.collect()], F.lit(False))
        known = self._stored(CLEAN_EVENTS).filter(near).select(*CLEAN_EVENT_COLUMNS)
        # One shuffle brings all copies of an event together; of each side the smallest row counts, as in deduplicate.
        rows = known.withColumn("_known", F.lit(True)).unionByName(delivered.withColumn("_known", F.lit(False)))
        sides = [F.min(F.when(F.col("_known") == side, F.struct(*_ROW))).alias(name) for name, side in (("old", True), ("new", False))]
        met = rows.groupBy(*_EVENT_KEY).agg(*sides).filter("new is not null")
        changed = met.select(*_EVENT_KEY, F.least("old", "new").alias("new"), "old")
        return self._staged(changed.filter(~F.col("old").eqNullSafe(F.col("new"))))

    def _write_clean_events(self, changed: DataFrame) -> None:
        replaced = changed.filter("old is not null").select("event_type", F.unix_date(utc_date(F.col("old.event_timestamp"))).alias("day")).distinct().collect()
        anew = {f"event_type={r.event_type}/{_partition(r.day)}" for r in replaced}
        anew |= {partition for partition, writes in self.version.writes(CLEAN_EVENTS).items() if writes >= MAX_WRITES}
        partition = F.concat(F.lit("event_type="), "event_type", F.lit("/date="), F.col("date").cast("string"))
        kept = self._stored(CLEAN_EVENTS).filter(partition.isin([*anew])).join(changed.select(*_EVENT_KEY), _EVENT_KEY, "left_anti")
        new = _dated(changed.select(*_EVENT_KEY, "new.*"))
        self.version.write(CLEAN_EVENTS, kept.unionByName(new), ("event_type", "date"), anew)

    def _replace(self, table: str, fresh: DataFrame, scope: DataFrame, days: list[int] | None = None) -> dict[str, int]:
        """Replace the rows that share the columns of ``scope`` by ``fresh``, on ``days`` or on all.

        Only dates with a difference are written. Returns how many keys were inserted, updated and deleted.
        """
        key, on = KEYS[table], scope.columns
        fresh = self._staged(fresh.select(*SCHEMAS[table].fieldNames()))
        stored = self._stored(table)
        near = stored if days is None else stored.filter(_on(days))
        values = [c for c in SCHEMAS[table].fieldNames() if c not in (*key, "date")]
        rows = lambda df, side: df.select(*key, F.struct(*values).alias(side), F.col("date").alias(f"{side}_date"))
        both = rows(near.join(scope, on, "left_semi"), "old").join(rows(fresh, "new"), key, "full_outer")
        kind = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(~F.col("old").eqNullSafe(F.col("new")), "updated")
        differs = kind.isNotNull() | (F.col("old_date") != F.col("new_date"))
        differences = self._staged(both.filter(differs).select(kind.alias("kind"), "old_date", "new_date"))
        touched = _days(differences.select(F.explode(F.array("old_date", "new_date")).alias("date")).filter("date is not null"))
        if touched:
            kept = stored.filter(_on(touched)).join(scope, on, "left_anti")
            self.version.write(table, kept.unionByName(fresh.filter(_on(touched))), ("date",), {*map(_partition, touched)})
        return {r.kind: r["count"] for r in differences.filter("kind is not null").groupBy("kind").count().collect()}

    def _merge_sessions(self, pings: DataFrame) -> dict[str, dict[str, int]]:
        """Cut the pings near the changed ones into sessions again, for the players concerned.

        A changed ping concerns its player's day and those beside it, and the day on which a session that
        reaches these began. Players with a session that runs on beyond the pings read are looked at
        again, with more days. Many players are picked from the sessions, not from the pings: a join of
        pings by player would bring all those of a busy player into one task.
        """
        sides = pings.select(F.explode(F.array("old", "new")).alias("row")).filter("row is not null")
        touched = self._staged(_dated(sides.select("row.user_id", "row.event_timestamp")).select("user_id", "date").distinct())
        changed = _days(touched)
        if not changed:
            return {}
        concerned, more, found, left = _around(changed, 1), 2, [], touched.select("user_id").distinct()
        player_days = touched.select("user_id", F.explode(F.array(*(F.date_add("date", i) for i in (-1, 0, 1)))).alias("date"))
        first_day, last_day = F.unix_date("date"), F.unix_date(utc_date(F.col("session_end")))
        following = F.unix_date(utc_date(F.least(F.col("session_end") + SESSION_GAP_SECONDS, F.lit(MAX_EPOCH_SECONDS))))
        reaches = F.exists(F.lit(concerned), lambda day: day.between(first_day, last_day))
        while players := left.count():
            near = _around(changed, more)
            whole = F.greatest(first_day - 1, F.lit(_FIRST_DAY)).isin(near) & following.isin(near)
            read = self._clean(SESSION_PING).filter(_on(near))
            if players <= FEW_PLAYERS:
                bounds = session_bounds(clean_pings(read.join(F.broadcast(left), "user_id", "left_semi")))
            else:
                bounds = session_bounds(clean_pings(read)).join(left, "user_id", "left_semi")
            bounds = self._staged(bounds)
            left = self._staged(bounds.filter(reaches & ~whole).select("user_id").distinct())
            bounds = bounds.join(left, "user_id", "left_anti")
            player_days = player_days.union(bounds.filter(reaches).select("user_id", "date"))
            found.append(daily_sessions(bounds))
            more *= 2
        player_days = self._staged(player_days.distinct())
        concerned = _days(player_days)
        fresh = reduce(DataFrame.union, found).join(player_days, ["user_id", "date"], "left_semi")
        effect = {SESSION_DATA: self._replace(SESSION_DATA, fresh, player_days, concerned)}
        if GAME_ACTIVITY in self.tables:
            activity = game_activity(self._stored(SESSION_DATA).filter(_on(concerned)))
            effect[GAME_ACTIVITY] = self._replace(GAME_ACTIVITY, activity, player_days.select("date").distinct(), concerned)
        return effect

    def _results_of(self, matches: DataFrame) -> DataFrame:
        return match_results(clean_match_events(self._clean(MATCH).join(matches, "match_id", "left_semi")))

    def _merge_matches(self, events: DataFrame) -> dict[str, dict[str, int]]:
        """Pair the changed matches again, then add up the days of the players whose results changed."""
        effect = {}
        sides = events.select(F.explode(F.array("old", "new")).alias("row")).filter("row is not null")
        matches = self._staged(sides.select("row.match_id").distinct())
        if MATCH_RESULTS in self.tables:
            effect[MATCH_RESULTS] = self._replace(MATCH_RESULTS, self._results_of(matches), matches)
        if MATCH_DATA in self.tables:
            # A result belongs to the players and the date of the event that ends it.
            ending = _dated(sides.select("row.*")).select("match_id", "date", "home_user", "away_user")
            ending = ending.unionByName(self._clean(MATCH).join(matches, "match_id", "left_semi").select("match_id", "date", "home_user", "away_user"))
            player_days = self._staged(ending.select("date", F.explode(F.array("home_user", "away_user")).alias("user_id")).distinct())
            days = _days(player_days)
            theirs = self._clean(MATCH).filter(_on(days)).select("match_id", "date", F.explode(F.array("home_user", "away_user")).alias("user_id"))
            theirs = theirs.join(player_days, ["date", "user_id"], "left_semi").select("match_id").distinct()
            rows = match_player_rows(self._results_of(theirs)).join(player_days, ["date", "user_id"], "left_semi")
            effect[MATCH_DATA] = self._replace(MATCH_DATA, daily_matches(rows), player_days, days)
        return effect

    def _merge_registrations(self, events: DataFrame, zones: DataFrame) -> dict[str, int]:
        sides = events.select(F.explode(F.array("old", "new")).alias("row")).filter("row is not null")
        users = self._staged(sides.select("row.user_id").distinct())
        return self._replace(REGISTRATION_DATA, _registrations(self._clean(REGISTRATION).join(users, "user_id", "left_semi"), zones), users)
