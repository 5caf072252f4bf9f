"""Data-quality reports over the raw event log: outcomes per type and duplicate patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.cleaning import with_rejection_reason
from touchline.schemas import KNOWN_EVENT_TYPES

CLEAN = "clean"
DUPLICATE = "duplicate"


def event_quality_summary(events: DataFrame) -> DataFrame:
    """Rows per (event_type, outcome): the rejection reason, 'duplicate' or 'clean'.

    Counts add up to the rows of the log. Valid rows are counted per (type, id) key in one
    combinable aggregate; the survivor of each key is 'clean', the other copies 'duplicate'.
    """
    rows = with_rejection_reason(events)
    rejected = (
        rows.filter(F.col("reason").isNotNull())
        .groupBy("event_type", F.col("reason").alias("outcome"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    per_key = (
        rows.filter(F.col("reason").isNull())
        .groupBy("event_type", "event_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_type = per_key.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("_clean"), F.sum(F.col("n") - 1).cast("long").alias("_duplicate")
    )
    kept = per_type.select(
        "event_type",
        F.inline(
            F.array(
                F.struct(F.lit(CLEAN).alias("outcome"), F.col("_clean").alias("events")),
                F.struct(F.lit(DUPLICATE).alias("outcome"), F.col("_duplicate").alias("events")),
            )
        ),
    )
    return rejected.unionByName(kept).filter(F.col("events") > 0)


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Per known type: valid rows, distinct ids, exact repeats, conflicting ids, shared ids.

    Whole rows are compared with the payload as a sorted list of (key, value) entries, which
    Spark can group on, unlike a map. Every step is a combinable aggregate or a window over the
    (at most three) types that share one id.
    """
    valid = with_rejection_reason(events, keep=("event_data",)).filter(F.col("reason").isNull())
    entries = F.array_sort(F.map_entries(F.col("_raw_event_data")))
    whole_rows = valid.groupBy("event_type", "event_id", "event_timestamp", entries.alias("_entries")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_id = whole_rows.groupBy("event_type", "event_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    types_of_id = F.count(F.lit(1)).over(Window.partitionBy("event_id"))
    per_id = per_id.withColumn("_shared", types_of_id > 1)
    report = per_id.groupBy("event_type").agg(
        F.sum("_rows").cast("long").alias("valid_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        (F.sum("_rows") - F.sum("_versions")).cast("long").alias("exact_repeats"),
        F.count(F.when(F.col("_versions") >= 2, 1)).alias("conflicting_ids"),
        F.count(F.when(F.col("_shared"), 1)).alias("shared_ids"),
    )
    types = events.sparkSession.createDataFrame([(t,) for t in KNOWN_EVENT_TYPES], "event_type string")
    zero = F.lit(0).cast("long")
    return types.join(report, "event_type", "left").select(
        "event_type",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ("valid_rows", "distinct_ids", "exact_repeats", "conflicting_ids", "shared_ids")
        ],
    )
