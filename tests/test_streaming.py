"""Streaming jobs end with the batch results, across batches, shuffled order and a restart."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq

from touchline.operators.cleaning import clean_events
from touchline.operators.matches import clean_match_events, match_data, match_results
from touchline.operators.reports import DailyTables, game_stats_daily
from touchline.operators.sessions import session_data
from touchline.plans.daily_store import GAME_ACTIVITY, MATCH_DATA, MATCH_RESULTS, SESSION_DATA, DailyStore
from touchline.sources.tables import TableStore, read_game_events
from touchline.streaming import jobs

from tests.events import events_df, three_players


def _split_log(data_dir: str, target: str, parts: int, seed: int) -> list[str]:
    """Write the log's rows, shuffled, as ``parts`` Parquet files; returns their paths."""
    table = pq.read_table(f"{data_dir}/game_events.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    paths = []
    for k in range(parts):
        chunk = table.take(order[k::parts])
        path = os.path.join(target, f"part-{k:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_streams_resume_after_a_restart(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    staging = os.path.join(scratch, "staging")
    source = os.path.join(scratch, "source")
    os.makedirs(staging)
    os.makedirs(source)
    files = _split_log(data_dir, staging, 4, seed=3)
    store = TableStore(os.path.join(scratch, "store"))

    def run(starter):
        starter(spark, source, store, available_now=True, max_files_per_trigger=1).awaitTermination()

    starters = (jobs.start_session_data, jobs.start_match_results, jobs.start_game_activity, jobs.start_event_dedup)
    for path in files[:2]:
        os.rename(path, os.path.join(source, os.path.basename(path)))
    for starter in starters:
        run(starter)
    for path in files[2:]:
        os.rename(path, os.path.join(source, os.path.basename(path)))
    for starter in starters:
        run(starter)

    clean = clean_events(read_game_events(spark, data_dir))
    current = lambda table: sorted(jobs.read_current(spark, store, table).collect())
    assert current(SESSION_DATA) == sorted(session_data(clean).collect())
    assert current(MATCH_RESULTS) == sorted(match_results(clean_match_events(clean)).collect())
    assert sorted(jobs.read_dedup_output(spark, store).select("event_type", "event_id").collect()) == sorted(
        clean.select("event_type", "event_id").collect()
    )
    daily = game_stats_daily_activity(spark, clean)
    assert current(GAME_ACTIVITY) == sorted(daily)


def game_stats_daily_activity(spark, clean):
    no_matches = spark.createDataFrame(
        [], "user_id string, date date, total_duration long, total_points_home long, total_points_away long"
    )
    tables = DailyTables(None, session_data(clean), no_matches)
    rows = game_stats_daily(tables).select("date", "active_users", "number_of_sessions").collect()
    return [r for r in rows if r.active_users > 0]


def test_replayed_batches_count_nothing_twice(spark, scratch):
    events = events_df(spark, three_players())
    first, second = events.randomSplit([0.5, 0.5], seed=11)
    tables = DailyStore(spark, scratch, (SESSION_DATA, MATCH_DATA))
    for batch in (first, second, second, first):
        tables.merge(batch)
    clean = clean_events(events)
    assert sorted(tables.read(SESSION_DATA).collect()) == sorted(session_data(clean).collect())
    assert sorted(tables.read(MATCH_DATA).collect()) == sorted(match_data(clean).collect())
