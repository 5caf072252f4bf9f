"""Match result and points: 3 for a win, 1 for a draw, 0 for a loss."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_WIN = "1"
AWAY_WIN = "2"
DRAW = "x"


def match_result(home_goals: Column, away_goals: Column) -> Column:
    """'1' for a home win, '2' for an away win, 'x' otherwise (NULL goals included)."""
    return (
        F.when(home_goals > away_goals, F.lit(HOME_WIN))
        .when(home_goals < away_goals, F.lit(AWAY_WIN))
        .otherwise(F.lit(DRAW))
    )


def home_points(result: Column) -> Column:
    return F.when(result == HOME_WIN, 3).when(result == DRAW, 1).otherwise(0)


def away_points(result: Column) -> Column:
    return F.when(result == AWAY_WIN, 3).when(result == DRAW, 1).otherwise(0)
