"""Property tests: sessions and match pairing against brute-force Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.operators.cleaning import clean_events
from touchline.operators.matches import clean_match_events, match_results
from touchline.operators.sessions import clean_pings, session_bounds, sessionize

from tests.events import events_df, match, ping

BASE = 1728432000


def brute_force_sessions(pings):
    """(user, session_id) -> (start, end) from (event_id, ts, user) triples, by a plain loop."""
    by_user = defaultdict(list)
    for event_id, ts, user in pings:
        by_user[user].append((ts, event_id))
    out = {}
    for user, items in by_user.items():
        items.sort()
        sid, prev = 0, None
        for ts, _ in items:
            if prev is None or ts - prev > 60:
                sid += 1
                out[(user, sid)] = [ts, ts]
            out[(user, sid)][1] = ts
            prev = ts
    return {k: tuple(v) for k, v in out.items()}


ping_lists = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(min_value=0, max_value=4000)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ping_lists, st.sampled_from([60, 61, 300, 3600]), st.randoms())
def test_sessions_match_brute_force(spark, items, bucket, rnd):
    pings = [(i, BASE + t, user) for i, (user, t) in enumerate(items)]
    shuffled = pings[:]
    rnd.shuffle(shuffled)
    rows = [ping(i, ts, user) for i, ts, user in shuffled]
    rows += [ping(i, ts, user) for i, ts, user in shuffled[: len(shuffled) // 3]]  # exact repeats
    clean = clean_pings(clean_events(events_df(spark, rows).repartition(3)))
    want = brute_force_sessions(pings)
    got = {(r.user_id, r.session_id): (r.session_start, r.session_end) for r in session_bounds(clean, bucket_seconds=bucket).collect()}
    assert got == want
    per_ping = sessionize(clean, bucket_seconds=bucket).collect()
    ts_of = {r.event_id: r.event_timestamp for r in per_ping}
    for r in per_ping:
        start, end = want[(r.user_id, r.session_id)]
        assert start <= ts_of[r.event_id] <= end


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["m1", "m2", "m3"]),
            st.integers(min_value=0, max_value=2000),
            st.one_of(st.none(), st.tuples(st.integers(0, 12), st.integers(0, 12))),
        ),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([60, 600]),
)
def test_match_pairing_matches_brute_force(spark, items, bucket):
    rows, by_match = [], defaultdict(list)
    for i, (mid, t, goals) in enumerate(items):
        h, a = (None, None) if goals is None else (str(goals[0]), str(goals[1]))
        rows.append(match(i, BASE + t, mid, "h", "a", h, a))
        by_match[mid].append((BASE + t, 0 if goals is None else 1, i, goals))
    want = {}
    for events in by_match.values():
        events.sort()
        for prev, cur in zip(events, events[1:]):
            goals = cur[3]
            result = "x" if goals is None or goals[0] == goals[1] else ("1" if goals[0] > goals[1] else "2")
            want[cur[2]] = (cur[0] - prev[0], result)
    got = {
        r.end_event_id: (r.duration, r.result)
        for r in match_results(clean_match_events(clean_events(events_df(spark, rows))), bucket_seconds=bucket).collect()
    }
    assert got == want


def test_every_result_awards_two_or_three_points(spark):
    rnd = random.Random(7)
    rows = []
    for m in range(30):
        rows.append(match(2 * m, BASE + m * 100, f"m{m}", "h", "a"))
        rows.append(match(2 * m + 1, BASE + m * 100 + 50, f"m{m}", "h", "a", str(rnd.randint(0, 5)), str(rnd.randint(0, 5))))
    results = match_results(clean_match_events(clean_events(events_df(spark, rows)))).collect()
    assert len(results) == 30
    assert all(r.home_points + r.away_points in (2, 3) for r in results)
