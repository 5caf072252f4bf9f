"""Merging events into the stored tables equals computing them anew, whatever order, stop or repeat."""

from __future__ import annotations

import json

import pytest

from touchline.operators.cleaning import clean_events
from touchline.operators.matches import clean_match_events, match_data, match_results
from touchline.operators.registrations import registration_data
from touchline.operators.sessions import session_data
from touchline.plans import daily_store
from touchline.plans.daily_store import (
    CLEAN_EVENTS,
    DAILY_TABLES,
    GAME_ACTIVITY,
    MATCH_DATA,
    MATCH_RESULTS,
    REGISTRATION_DATA,
    SESSION_DATA,
    DailyStore,
    game_activity,
)
from touchline.schemas import EVENT_LINE_SCHEMA
from touchline.sources.jsonl import envelope_events, parse_event_lines
from touchline.sources.versions import TableVersion

from tests.events import at, events_df, ping, pings_every_minute, three_players, zones_df

ALL_TABLES = (*DAILY_TABLES, MATCH_RESULTS, GAME_ACTIVITY)


def _line(event_id, event_type, ts, data):
    return json.dumps({"event_id": event_id, "event_type": event_type, "event_timestamp": ts, "event_data": data})


# A made-up delivery: a re-sent event, late pings joining two sessions, a new user, an earlier
# registration of a known user, a match started here and finished here, an earlier copy of a
# known ping moved to another user, and junk.
DELIVERY = [
    _line(100, "session_ping", at(2, 0), {"user_id": "kenji", "type": ""}),
    *[_line(600 + i, "session_ping", at(7, 21 + i), {"user_id": "lucia"}) for i in range(19)],
    _line(700, "registration", at(14, 30), {"user_id": "new-user", "country": "IT", "device_os": "iOS"}),
    _line(701, "registration", at(-30, 0), {"user_id": "nora", "country": "JP", "device_os": "Web"}),
    _line(800, "match", at(40, 0), {"match_id": "late", "home_user_id": "kenji", "away_user_id": "lucia"}),
    _line(801, "match", at(40, 5), {"match_id": "late", "home_user_id": "kenji", "away_user_id": "lucia",
                                     "home_goals_scored": 0, "away_goals_scored": 2}),
    _line(301, "session_ping", at(12, 59), {"user_id": "new-user"}),
    "<html>oops</html>",
]


def _delivered(spark):
    lines = spark.createDataFrame([("d.jsonl", i + 1, text) for i, text in enumerate(DELIVERY)], EVENT_LINE_SCHEMA)
    return envelope_events(parse_event_lines(lines))


def _expected(events, zones) -> dict:
    clean = clean_events(events)
    return {
        CLEAN_EVENTS: clean,
        REGISTRATION_DATA: registration_data(clean, zones),
        SESSION_DATA: session_data(clean),
        MATCH_DATA: match_data(clean),
        MATCH_RESULTS: match_results(clean_match_events(clean)),
        GAME_ACTIVITY: game_activity(session_data(clean)),
    }


def _rows(df) -> list:
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def _assert_tables(store: DailyStore, events, zones, tables=(CLEAN_EVENTS, *ALL_TABLES)) -> None:
    expected = _expected(events, zones)
    for table in tables:
        assert _rows(store.read(table)) == _rows(expected[table]), table


def test_a_merge_equals_computing_anew_and_counts_its_effect(spark, scratch):
    log, zones, new = events_df(spark, three_players()), zones_df(spark), _delivered(spark)
    store = DailyStore(spark, scratch, ALL_TABLES)
    assert {tuple(r) for r in store.load(log, zones).collect()} == {
        (REGISTRATION_DATA, 3), (SESSION_DATA, 3), (MATCH_DATA, 3), (MATCH_RESULTS, 2), (GAME_ACTIVITY, 1)
    }
    effect = {r.table_name: tuple(r)[1:] for r in store.merge(new, zones).collect()}
    # Registered: new-user is new, nora moves. Played: new-user is new; lucia's sessions join; nora loses a ping, which splits one.
    assert effect[REGISTRATION_DATA] == (1, 1, 0, 2, 4)
    assert effect[SESSION_DATA] == (1, 2, 0, 1, 4)
    # The late match is on the next day, for both players.
    assert effect[MATCH_DATA] == (2, 0, 0, 3, 5)
    _assert_tables(DailyStore(spark, scratch, ALL_TABLES), log.unionByName(new), zones)

    version = store.version.number
    again = DailyStore(spark, scratch, ALL_TABLES).merge(new, zones).collect()
    assert all(r.inserted == r.updated == r.deleted == 0 and r.unchanged == r.row_count for r in again)
    assert TableVersion(spark, scratch).number == version


def test_rows_that_no_longer_arise_are_deleted(spark, scratch):
    zones = zones_df(spark)
    # An earlier copy of each event gives it to another player or match.
    log = events_df(spark, [*pings_every_minute(1, at(3, 0), at(3, 0), "a"), *three_players()])
    earlier = events_df(spark, pings_every_minute(1, at(2, 0), at(2, 0), "b"))
    store = DailyStore(spark, scratch)
    store.load(log, zones)
    effect = {r.table_name: r for r in store.merge(earlier, zones).collect()}
    assert (effect[SESSION_DATA].inserted, effect[SESSION_DATA].deleted, effect[SESSION_DATA].row_count) == (1, 1, 4)
    _assert_tables(store, log.unionByName(earlier), zones, (CLEAN_EVENTS, *DAILY_TABLES))


@pytest.mark.parametrize("part", [0.01, 0.5, 0.99])
def test_sessions_over_several_midnights(spark, scratch, part):
    """A ping that joins two long sessions moves playing time to the day on which the first one began."""
    zones = zones_df(spark)
    long = pings_every_minute(10_000, at(20, 0), at(24 * 8, 0), "a")
    missing = long.pop(int(len(long) * part))
    other = pings_every_minute(50_000, at(24 * 4, 0), at(24 * 4, 5), "b")
    store = DailyStore(spark, scratch, (SESSION_DATA,))
    store.load(events_df(spark, [*long, *other]))
    cut = lambda: sum(r.session_count for r in store.read(SESSION_DATA).filter("user_id = 'a'").collect())
    assert cut() == 2
    store.merge(events_df(spark, [missing]))
    _assert_tables(store, events_df(spark, [*long, *other, missing]), zones, (CLEAN_EVENTS, SESSION_DATA))
    assert cut() == 1


def test_many_small_merges_in_any_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(daily_store, "MAX_WRITES", 2)
    events, zones = events_df(spark, three_players()), zones_df(spark)
    store = DailyStore(spark, scratch)
    for part in range(4):
        store.merge(events.filter(f"event_id % 4 = {part}"), zones)
    assert max(store.version.writes(CLEAN_EVENTS).values()) <= 2
    _assert_tables(store, events, zones, (CLEAN_EVENTS, *DAILY_TABLES))


@pytest.mark.parametrize("finished_writes", [0, 1, 3, 4])
def test_a_stopped_merge_leaves_the_tables_whole(spark, scratch, monkeypatch, finished_writes):
    log, zones, new = events_df(spark, three_players()), zones_df(spark), _delivered(spark)
    DailyStore(spark, scratch).load(log, zones)
    writes, write = [], TableVersion.write

    def stopping(self, table, rows, partition_by, replaced=None):
        writes.append(table)
        if len(writes) > finished_writes:
            # Some of the rows are written when the job stops.
            write(self, table, rows.limit(1), partition_by, replaced)
            raise InterruptedError
        write(self, table, rows, partition_by, replaced)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(TableVersion, "write", stopping)
        if finished_writes == 4:
            patched.setattr(TableVersion, "commit", lambda self: (_ for _ in ()).throw(InterruptedError))
        DailyStore(spark, scratch).merge(new, zones)
    _assert_tables(DailyStore(spark, scratch), log, zones, (CLEAN_EVENTS, *DAILY_TABLES))
    DailyStore(spark, scratch).merge(new, zones)
    _assert_tables(DailyStore(spark, scratch), log.unionByName(new), zones, (CLEAN_EVENTS, *DAILY_TABLES))


def test_a_small_merge_writes_only_its_own_dates(spark, scratch):
    days = [e for day in range(6) for e in pings_every_minute(1000 * day, at(24 * day + 5, 0), at(24 * day + 5, 9), "a")]
    store = DailyStore(spark, scratch, (SESSION_DATA,))
    store.load(events_df(spark, days))
    before = {*store.version.folders[SESSION_DATA]}
    store.merge(events_df(spark, pings_every_minute(9000, at(24 * 3 + 8, 0), at(24 * 3 + 8, 1), "a")))
    changed = {folder.split("/")[1] for folder in before ^ {*store.version.folders[SESSION_DATA]}}
    assert changed == {"date=2024-10-19"}


def test_the_first_merge_meets_no_stored_events(spark, scratch, monkeypatch):
    log, zones = events_df(spark, three_players()), zones_df(spark)
    monkeypatch.setattr(DailyStore, "_changed_events", None)
    effect = DailyStore(spark, scratch, ALL_TABLES).merge(log, zones).collect()
    assert all(r.inserted == r.row_count > 0 and r.updated == r.deleted == r.unchanged == 0 for r in effect)
    _assert_tables(DailyStore(spark, scratch, ALL_TABLES), log, zones)


def test_pings_of_many_players_are_not_joined_by_player(spark, scratch, monkeypatch):
    log, zones, plans = events_df(spark, three_players()), zones_df(spark), []
    cut = daily_store.session_bounds

    def noted(pings):
        plans.append(pings._jdf.queryExecution().optimizedPlan().toString())
        return cut(pings)

    store = DailyStore(spark, scratch)
    store.load(log, zones)
    monkeypatch.setattr(daily_store, "FEW_PLAYERS", 0)
    monkeypatch.setattr(daily_store, "session_bounds", noted)
    store.merge(_delivered(spark), zones)
    assert plans and not any("Join" in plan for plan in plans)
    _assert_tables(store, log.unionByName(_delivered(spark)), zones, (CLEAN_EVENTS, *DAILY_TABLES))


def test_a_store_keeps_only_the_events_of_its_tables(spark, scratch):
    log, zones = events_df(spark, three_players()), zones_df(spark)
    for table, kind in ((REGISTRATION_DATA, "registration"), (SESSION_DATA, "session_ping"), (MATCH_DATA, "match")):
        store = DailyStore(spark, f"{scratch}/{table}", (table,))
        store.load(log, zones)
        store.merge(_delivered(spark), zones)
        assert {r.event_type for r in store.read(CLEAN_EVENTS).collect()} == {kind}
        _assert_tables(store, log.unionByName(_delivered(spark)), zones, (table,))


def test_delivered_events_meet_stored_ones_in_one_shuffle(spark, scratch, monkeypatch):
    store, plans = DailyStore(spark, scratch), []
    store.load(events_df(spark, three_players()), zones_df(spark))
    monkeypatch.setattr(store, "_staged", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or rows)
    store._changed_events(_delivered(spark))
    assert [plan.count("Exchange ") for plan in plans] == [1]


def test_loaded_events_are_shuffled_once(spark, scratch, monkeypatch):
    store, plans = DailyStore(spark, scratch), {}
    write = store.version.write

    def noted(table, rows, partition_by, **how):
        before = rows if how.get("gather") is False else rows.hint("rebalance", *partition_by)
        plans[table] = before._jdf.queryExecution().executedPlan().toString()
        write(table, rows, partition_by, **how)

    monkeypatch.setattr(store.version, "write", noted)
    store.load(events_df(spark, three_players()), zones_df(spark))
    assert "rangepartitioning(event_id" in plans[CLEAN_EVENTS] and "REBALANCE" not in plans[CLEAN_EVENTS]


def test_load_keeps_one_copy_of_rare_and_frequent_ids(spark, scratch):
    """Made-up pings: one id has half of all rows, others come twice with different times."""
    rows = [ping(1, at(9, 0) + i % 7, "a") for i in range(400)]
    rows += [ping(10 + i % 200, at(10, 0) + i, f"p{i % 3}") for i in range(400)]
    store = DailyStore(spark, scratch, (SESSION_DATA,))
    store.load(events_df(spark, rows).repartition(4))
    assert store.read(CLEAN_EVENTS).count() == 201
    _assert_tables(store, events_df(spark, rows), zones_df(spark), (CLEAN_EVENTS,))
    store.load(events_df(spark, []))
    assert store.read(CLEAN_EVENTS).count() == 0
