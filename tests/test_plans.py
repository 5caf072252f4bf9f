"""Physical plan checks: broadcasts, no Python evaluation, pushed filters, bounded shuffles."""

from __future__ import annotations

import contextlib
import io

from touchline.plans import queries
from touchline.plans.inputs import GameData


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_country_lookup_is_broadcast(spark, data_root):
    plan = _plan(queries.join_timezones(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_no_python_evaluation_in_any_batch_query(spark, data_root):
    path = f"{data_root}/sf0.001"
    for name in ("clean_events", "session_bounds", "sessionize", "match_results", "user_stats", "game_stats_daily",
                 "user_stat_requests", "event_log_jsonl_ingest", "duplicate_event_report"):
        plan = _plan(getattr(queries, name)(spark, path))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_type_filter_reaches_the_scan(spark, data_root):
    plan = _plan(queries.validate_matches(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,match)" in plan


def test_sessions_never_shuffle_pings_by_user_alone(spark, data_root):
    plan = _plan(queries.session_bounds(spark, f"{data_root}/sf0.001"))
    # Ping rows move on (user, bucket); only one row per fragment moves on user alone.
    assert "hashpartitioning(user_id#" in plan
    lines = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert any("_b" in line for line in lines)


def test_dedup_combines_copies_before_the_shuffle(spark, data_root):
    plan = _plan(queries.clean_events(spark, f"{data_root}/sf0.001"))
    assert "partial_min" in plan


def test_reports_shuffle_the_clean_log_once_and_write_only_what_they_read(spark, data_root):
    data = GameData(spark, f"{data_root}/sf0.001")
    assert _plan(data.clean).count("Exchange ") == 1
    # What was written is read as it lies there: one shuffle by user, none to write it.
    assert "Exchange" not in _plan(data.tables.clean)
    queries.reports.game_stats(data.tables)
    assert "match_data" in vars(data.tables) and "registration_data" not in vars(data.tables)


def test_sessions_carry_no_columns_of_other_events(spark, data_root):
    for name in ("session_bounds", "sessionize", "ping_gaps", "session_length_distribution"):
        assert "country" not in _plan(getattr(queries, name)(spark, f"{data_root}/sf0.001")), name


def test_pings_are_not_sorted_before_their_first_shuffle(spark, data_root):
    for name in ("session_bounds", "session_length_distribution", "sessionize", "ping_gaps"):
        plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
        before = [part.split("Exchange ")[-1] for part in plan.split("FileScan")[:-1]]
        assert before and not any("Sort" in part or "Aggregate" in part for part in before), name


def test_reports_on_sessions_alone_clean_no_other_events(spark, data_root, monkeypatch):
    monkeypatch.delattr(GameData, "clean")
    for name in ("client_error_report", "peak_concurrent_players", "session_length_quantiles"):
        assert getattr(queries, name)(spark, f"{data_root}/sf0.001").count(), name
