"""Churn estimates look at nothing later than their day, and length quantiles keep their error bound."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from touchline.operators.churn import churn_prediction
from touchline.operators.engagement import session_length_quantiles, session_length_summaries

DAY = dt.date(2024, 10, 31)
SCHEMA = "user_id string, date date, session_count long, time_spent_in_game long"


def _players(after: int) -> list[tuple]:
    """Made-up players, each with a pace; some quit on a random day. ``after`` seeds what follows ``DAY``."""
    rows = []
    for i in range(700):
        early, late = random.Random(i), random.Random(i * 1000 + after)
        pace, last = early.uniform(0.05, 0.9), early.choice([99, 99, early.randrange(50)])
        for n in range(45):
            day = dt.date(2024, 9, 25) + dt.timedelta(n)
            draw = early if day <= DAY else late
            if n <= last and draw.random() < pace:
                rows.append((f"p{i}", day, draw.randint(1, 4), draw.randint(0, 5000)))
    return rows


def test_churn_estimates_are_good_and_blind_to_the_future(spark):
    first, second = (churn_prediction(spark.createDataFrame(_players(after), SCHEMA), DAY).collect() for after in (1, 2))
    estimates = {r.user_id: r.churn_probability for r in first}
    assert {r.user_id: r.churn_probability for r in second} == estimates
    assert {r.user_id: r.churned for r in second} != {r.user_id: r.churned for r in first}
    active = {u for u, day, *_ in _players(1) if DAY - dt.timedelta(13) <= day <= DAY}
    back = {u for u, day, *_ in _players(1) if DAY < day <= DAY + dt.timedelta(7)}
    assert {r.user_id: r.churned for r in first} == {u: u not in back for u in active}
    gone, stayed = (np.array([r.churn_probability for r in first if r.churned == c]) for c in (True, False))
    assert (gone[:, None] > stayed).mean() + (gone[:, None] == stayed).mean() / 2 > 0.75
    assert abs(np.mean([*estimates.values()]) - len(gone) / len(first)) < 0.1


def test_churn_without_earlier_weeks(spark):
    rows = churn_prediction(spark.createDataFrame([("a", DAY, 1, 0), ("b", DAY + dt.timedelta(1), 1, 0)], SCHEMA), DAY).collect()
    assert [tuple(r) for r in rows] == [("a", 0.5, True)]


def test_length_quantiles_stay_within_half_a_point_of_rank(spark):
    rng = np.random.default_rng(5)
    days = [DAY + dt.timedelta(int(d)) for d in rng.choice([0, 1, 2, 5, 6, 30, 31], 60_000, p=[0.3, 0.3, 0.1, 0.1, 0.1, 0.099, 0.001])]
    lengths = np.where(rng.random(60_000) < 0.2, 0, rng.exponential(900, 60_000)).astype(int).tolist()
    sessions = spark.createDataFrame([*zip(days, lengths)], "date date, session_duration long")
    rows = session_length_quantiles(session_length_summaries(sessions)).collect()
    assert {(r.date, r.days) for r in rows} == {(d, n) for d in set(days) for n in (1, 7, 28)}
    for r in rows:
        own = np.array([n for d, n in zip(days, lengths) if r.date - dt.timedelta(r.days) < d <= r.date])
        assert r.sessions == len(own) and own.min() <= r.p50 <= r.p90 <= r.p99 <= own.max()
        for rank, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (own < value).mean() <= rank + 0.005 and (own <= value).mean() >= rank - 0.005
