"""JSON export round trip, approximate distinct counts, and marker-delimited sessions."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from touchline.operators.cleaning import clean_events
from touchline.operators.sessions import marker_sessions
from touchline.plans import queries
from touchline.schemas import USER_REPORT_COLUMNS

from tests.events import events_df, ping


def test_json_export_round_trips_the_user_report(spark, data_root):
    path = f"{data_root}/sf0.001"
    exported = {r.user_id: json.loads(r.json) for r in queries.report_json_export(spark, path).collect()}
    report = {r.user_id: r.asDict() for r in queries.user_stats(spark, path).collect()}
    assert exported.keys() == report.keys()
    for user, row in report.items():
        assert set(exported[user]) == set(USER_REPORT_COLUMNS)
        assert exported[user] == row


def test_approximate_distinct_users_stay_within_five_percent(spark, data_root):
    path = f"{data_root}/sf0.01"
    exact = {r.date: r.distinct_active_users for r in queries.distinct_active_users(spark, path).collect()}
    approx = {r.date: r.approx_distinct_users for r in queries.approx_distinct_active_users(spark, path).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def brute_force_marker_sessions(pings):
    out, sid, prev_marker = [], 0, None
    for ts, event_id, marker in sorted(pings):
        if sid == 0 or marker == "session_start" or prev_marker == "session_end":
            sid += 1
            out.append([ts, ts, 0, False])
        out[-1][1] = ts
        out[-1][2] += 1
        out[-1][3] = marker == "session_end"
        prev_marker = marker
    return [tuple(s) for s in out]


def test_marker_sessions_follow_the_markers_across_days(spark):
    base = 1728432000
    markers = ["session_start", "", "", "session_end", "", "session_start", None, "session_end", "session_start", ""]
    times = [base - 200, base - 140, base - 80, base - 20, base + 30, base + 90, base + 150, base + 210, base + 86400, base + 86460]
    rows = [ping(i, t, "u", m) for i, (t, m) in enumerate(zip(times, markers))]
    got = marker_sessions(
        clean_events(events_df(spark, rows)).filter(F.col("event_type") == "session_ping").select(
            "user_id", "event_id", "event_timestamp", "marker"
        )
    ).orderBy("session_id").collect()
    want = brute_force_marker_sessions([(t, i, m) for i, (t, m) in enumerate(zip(times, markers))])
    assert [(r.session_start, r.session_end, r.pings, r.closed) for r in got] == want
    assert [r.session_id for r in got] == list(range(1, len(want) + 1))
