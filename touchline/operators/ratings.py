"""Player ratings that weigh each result by the strength of the opponent.

The ratings solve one equation per player: rating x (matches + 2) = 1 + (wins - losses) / 2 + the sum of
the opponents' ratings, each once per match. The system is symmetric and its diagonal exceeds the other
entries of a row by 2, so it has one solution, and no rating is further from it than half of the largest
remainder of any equation. Conjugate gradients approach it; each step is one join of the pairs of opponents
with the players, written to the shared folder, and the steps end when that bound is small enough.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.scoring import AWAY_WIN, HOME_WIN
from touchline.sources.sinks import materialize

#: Largest error of a rating, as a part of the smallest rating.
PRECISION = 1e-5
#: Steps after which rounding, not distance, keeps the error up.
MOST_STEPS = 500


def opponent_pairs(results: DataFrame) -> DataFrame:
    """Per player and opponent: matches, wins and losses; matches against oneself don't count."""
    side = lambda own, other, win, loss: F.struct(
        F.col(own).alias("user_id"), F.col(other).alias("opponent"),
        (F.col("result") == win).cast("long").alias("wins"), (F.col("result") == loss).cast("long").alias("losses"),
    )
    both = F.array(side("home_user", "away_user", HOME_WIN, AWAY_WIN), side("away_user", "home_user", AWAY_WIN, HOME_WIN))
    rows = results.filter("home_user != away_user").select(F.inline(both))
    return rows.groupBy("user_id", "opponent").agg(F.count(F.lit(1)).alias("matches"), F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))


def player_ratings(results: DataFrame, work_dir: str, precision: float = PRECISION) -> DataFrame:
    """user_id, matches, wins, losses and rating of everyone who played against another player.

    ``results`` has home_user, away_user and result, one row per match. ``work_dir`` is a shared folder.
    """
    stored = lambda df, name: materialize(df, f"{work_dir}/{name}-{uuid.uuid4().hex}")
    pairs = stored(opponent_pairs(results), "pairs")
    players = pairs.groupBy("user_id").agg(*(F.sum(c).alias(c) for c in ("matches", "wins", "losses")))

    def with_image(state: DataFrame) -> DataFrame:
        """Add ``image``, what the system makes of ``direction``."""
        state = stored(state, "directions")
        opponents = state.select(F.col("user_id").alias("opponent"), F.col("direction").alias("theirs"))
        sums = pairs.join(opponents, "opponent").groupBy("user_id").agg(F.sum(F.col("matches") * F.col("theirs")).alias("theirs"))
        image = (F.col("matches") + 2) * F.col("direction") - F.col("theirs")
        return stored(state.join(sums, "user_id").withColumn("image", image).drop("theirs"), "ratings")

    # If all ratings were 0.5, half of wins - losses would remain of each equation.
    remainder = (F.col("wins") - F.col("losses")) / 2
    weight = F.col("matches") + 2
    state = players.withColumn("rating", F.lit(0.5)).withColumn("remainder", remainder).withColumn("direction", remainder / weight)
    for _ in range(MOST_STEPS):
        state = with_image(state)
        total = lambda a, b: F.sum(F.col(a) * F.col(b) / weight)
        error, least, left, mixed, images, along = state.agg(
            F.max(F.abs("remainder")) / 2, F.min(F.abs("rating")), total("remainder", "remainder"), total("remainder", "image"),
            total("image", "image"), F.sum(F.col("direction") * F.col("image")),
        ).first()
        if not left or not along or error <= precision * least:
            break
        step = left / along
        turn = max(0.0, left - 2 * step * mixed + step * step * images) / left
        state = state.withColumn("rating", F.col("rating") + step * F.col("direction")).withColumn("remainder", F.col("remainder") - step * F.col("image"))
        state = state.withColumn("direction", F.col("remainder") / weight + turn * F.col("direction")).drop("image")
    return state.select("user_id", "matches", "wins", "losses", "rating")
