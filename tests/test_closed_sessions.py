"""Sessions are announced once, when they are over, however the log is cut into batches."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from touchline.operators.cleaning import clean_events, validate_session_pings
from touchline.operators.sessions import clean_pings, session_bounds
from touchline.sources.tables import TableStore, read_game_events
from touchline.streaming import jobs
from touchline.streaming.closed_sessions import LATENESS, ClosedSessions

from tests.events import at, events_df, ping


def _found(sessions):
    return sorted((r.user_id, r.session_start, r.session_end) for r in sessions.read().collect())


def test_a_session_waits_for_late_pings(spark, scratch):
    first = [ping(1, at(8, 0), "a"), ping(2, at(8, 1), "a"), ping(3, at(8, 0), "b"), ping(4, at(8, 3), "a")]
    # A missing ping joins both sessions of a; the newest one leaves b's session one second too young.
    second = [ping(5, at(8, 2), "a"), ping(6, at(8, 1) + LATENESS, "c")]
    third = [ping(7, at(8, 1, 1) + LATENESS, "c"), ping(3, at(8, 0) + LATENESS, "b")]
    last = [ping(8, at(9, 0) + LATENESS, "c"), ping(1, at(9, 0) + LATENESS, "a")]
    expected = [[], [], [("b", at(8, 0), at(8, 0))], [("a", at(8, 0), at(8, 3)), ("b", at(8, 0), at(8, 0))]]
    for rows, found in zip((first, second, third, last), expected):
        for _ in range(2):  # a batch that is given again changes nothing
            ClosedSessions(spark, scratch).take(events_df(spark, rows))
            assert _found(ClosedSessions(spark, scratch)) == found


def test_stream_resumes_after_a_restart(spark, data_root, scratch):
    log = read_game_events(spark, f"{data_root}/sf0.001")
    newest = validate_session_pings(log).agg(F.max("event_timestamp")).first()[0]
    bounds = session_bounds(clean_pings(clean_events(log))).filter(F.col("session_end") < newest - LATENESS - 60)
    # Rows up to three days out of order, in four files that land one after the other.
    delay = random.Random(5)
    rows = sorted(log.collect(), key=lambda r: (r.event_timestamp or 0) + delay.randrange(3 * 86400))
    source, store = os.path.join(scratch, "source"), TableStore(os.path.join(scratch, "store"))
    size = -(-len(rows) // 4)
    counts = []
    for i in range(0, len(rows), size):
        events_df(spark, rows[i : i + size]).coalesce(1).write.mode("append").parquet(source)
        jobs.start_closed_sessions(spark, source, store, max_files_per_trigger=1).awaitTermination()
        counts.append(jobs.read_closed_sessions(spark, store).count())
    assert 0 < counts[1] < counts[3]
    assert sorted(jobs.read_closed_sessions(spark, store).collect()) == sorted(bounds.drop("session_id").collect())
