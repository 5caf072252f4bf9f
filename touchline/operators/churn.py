"""Which active players will stay away for a week, learned from weeks whose outcome is known.

On any day, a player's recent activity gives a few facts, and a week later it is known whether the player
came back. A logistic regression learns from such pairs of earlier days; the facts of the day itself then
give the estimates. Nothing later than that day is read for them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Players count as active if they played within so many days.
ACTIVE_DAYS = 14
#: Days without a session after which a player counts as gone.
AWAY_DAYS = 7
#: Earlier days to learn from, a week apart, the last one a week ago.
LESSONS = 2
FACTS = ("days_away", "days_known", "recent_days", "active_days", "sessions", "seconds")


def player_facts(session_data: DataFrame, day: dt.date) -> DataFrame:
    """What is known on ``day`` about the players active by then, and ``churned``, what became of them."""
    date, today = F.col("date"), F.lit(day.isoformat()).cast("date")
    until = date <= today
    recent = lambda days, value: F.when(until & (date > F.date_sub(today, days)), value)
    log_sum = lambda value: F.log1p(F.coalesce(F.sum(recent(ACTIVE_DAYS, F.col(value))), F.lit(0)).cast("double"))
    returned = F.count(F.when((date > today) & (date <= F.date_add(today, AWAY_DAYS)), 1)) > 0
    facts = session_data.groupBy("user_id").agg(
        F.datediff(today, F.max(F.when(until, date))).cast("double").alias("days_away"),
        F.log1p(F.datediff(today, F.min(F.when(until, date))).cast("double")).alias("days_known"),
        F.count(recent(AWAY_DAYS, 1)).cast("double").alias("recent_days"),
        F.count(recent(ACTIVE_DAYS, 1)).cast("double").alias("active_days"),
        log_sum("session_count").alias("sessions"),
        log_sum("time_spent_in_game").alias("seconds"),
        (~returned).alias("churned"),
    )
    return facts.filter(F.col("days_away") < ACTIVE_DAYS)


def churn_prediction(session_data: DataFrame, day: dt.date) -> DataFrame:
    """user_id, churn_probability and churned for everyone who played in the two weeks up to ``day``.

    ``session_data`` should be a written table, as it is read several times. Where the earlier weeks hold
    no players, or only such as all stayed or all left, everyone gets their smoothed share.
    """
    known = session_data.filter(F.col("date") <= F.lit(day.isoformat()).cast("date"))
    lessons = reduce(DataFrame.union, [player_facts(known, day - dt.timedelta(AWAY_DAYS * i)) for i in range(1, LESSONS + 1)])
    assembler = VectorAssembler(inputCols=[*FACTS], outputCol="facts")
    lessons = assembler.transform(lessons.withColumn("label", F.col("churned").cast("double"))).select("facts", "label")
    players, gone = lessons.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    today = assembler.transform(player_facts(session_data, day))
    probability: Column = F.lit((gone + 1) / (players + 2))
    if 0 < gone < players:
        today = LogisticRegression(featuresCol="facts", regParam=0.001).fit(lessons).transform(today)
        probability = vector_to_array("probability")[1]
    # Sums of doubles differ in their last digits from run to run.
    return today.select("user_id", F.round(probability, 6).alias("churn_probability"), "churned")
