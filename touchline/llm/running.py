"""Running sums over ordered groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.staging import staged


def with_running_sums(rows: DataFrame, group: list[str], order: list[str], value: Column | int) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the earlier rows of a group, and ``total``, the group's.

    ``rows`` should be a written table, as sorting reads it twice; ``group`` columns hold no nulls. Rows
    are dealt out by ranges of (group, order), so a large group lies in many tasks. Sums run within
    each range; one row per group and range carries them on to the next range. With the value 1 the
    result is each row's place in its group, from 0, and the group's size.
    """
    value = F.lit(value) if isinstance(value, int) else value
    keys = [*group, "range"]
    ranges = rows.withColumn("value", value.cast("long")).repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id())
    ranges = staged(ranges, "ranges")
    sums = ranges.groupBy(*keys).agg(F.sum("value").alias("in_range"))
    along = Window.partitionBy(*group).orderBy("range")
    sums = sums.select(
        *keys,
        F.coalesce(F.sum("in_range").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.sum("in_range").over(Window.partitionBy(*group)).alias("total"),
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn("within", F.coalesce(F.sum("value").over(within), F.lit(0))).join(sums, keys)
    return summed.withColumn("before", F.col("earlier") + F.col("within")).drop("value", "range", "within", "earlier")
