"""Play sessions announced once, when no event to come can change them.

Events arrive out of order, but a ping is never more than ``LATENESS`` seconds older than the newest
one before it. Pings older than that are therefore settled. Every micro-batch takes three steps:

1. Its pings are merged into the stored ones, by date, so that each event id counts once, however far
   apart its copies arrive.
2. The pings that have become settled since the last batch are cut into runs, and these continue the
   sessions that were still open. No ping is cut twice, and at most one session a player stays open.
3. Sessions that end more than the session gap before the settled time are over and are added to the
   result; the rest stays open.

Steps 2 and 3 become visible with one commit. A batch that is given again after a stop finds its pings
stored and its time settled, and announces nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.cleaning import route_by_event_type, valid_events
from touchline.operators.sessions import clean_pings, session_bounds, stitched
from touchline.plans.daily_store import DailyStore
from touchline.schemas import MIN_EPOCH_SECONDS, SESSION_GAP_SECONDS, SESSION_PING
from touchline.sources.sinks import materialize, remove_own_folder
from touchline.sources.versions import TableVersion

#: Seconds that a ping may be older than the newest ping before it.
LATENESS = 7 * 86400

_CLOSED, _OPEN, _SETTLED = "closed", "open", "settled"
_COLUMNS = {"user_id": T.StringType(), "session_start": T.LongType(), "session_end": T.LongType(), "session_duration": T.LongType(), "date": T.DateType()}
SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in _COLUMNS.items()])
_SETTLED_SCHEMA = T.StructType([T.StructField("until", T.LongType())])


class ClosedSessions:
    """The sessions below ``root`` that are over, and what is needed to find the next ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.pings = DailyStore(spark, f"{root}/pings", ())
        self.version = TableVersion(spark, f"{root}/sessions")

    def read(self) -> DataFrame:
        """user_id, session_start, session_end, session_duration and date of every session that is over."""
        return self.version.read(_CLOSED, SCHEMA)

    def take(self, events: DataFrame) -> None:
        """Take in raw events and add the sessions that they show to be over."""
        events = route_by_event_type(events, SESSION_PING)
        newest = valid_events(events).agg(F.max("event_timestamp")).first()[0]
        if newest is None:
            return
        self.pings.merge(events)
        before = self.version.read(_SETTLED, _SETTLED_SCHEMA).first()
        since = before.until if before else MIN_EPOCH_SECONDS
        until = newest - LATENESS
        if until <= since:
            return
        settled = session_bounds(clean_pings(self.pings.events_between(SESSION_PING, since, until)))
        runs = settled.select(*SCHEMA.fieldNames()).unionByName(self.version.read(_OPEN, SCHEMA))
        runs = runs.select("user_id", F.col("session_start").alias("_start"), F.col("session_end").alias("_end"))
        scratch = f"{self.version.root}/staging/{uuid.uuid4().hex}"
        sessions = materialize(stitched(runs), scratch)
        over = F.col("session_end") < until - SESSION_GAP_SECONDS
        version = self.version
        version.write(_CLOSED, sessions.filter(over).select(*SCHEMA.fieldNames()), ("date",), set())
        version.write(_OPEN, sessions.filter(~over).select(*SCHEMA.fieldNames()), ())
        version.write(_SETTLED, self.spark.createDataFrame([(until,)], _SETTLED_SCHEMA), ())
        version.commit()
        remove_own_folder(self.spark, scratch)
