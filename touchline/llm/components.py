"""Connected components of a graph given as pairs, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.staging import join_measured, staged


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its least neighbour.

    The least neighbours are written first: a join on their own grouping would send all links of a
    node that half of the graph knows to one task.
    """
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = staged(both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")), "least-neighbours")
    linked = join_measured(both, least, ["u"], "inner", F.lit(24))
    if larger:
        out = linked.filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.filter(F.col("a") > F.col("b"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected to, for all nodes in ``pairs``.

    ``pairs`` has the columns a and b, comparable and not null. Each round links neighbours to
    the least node that either knows; the number of rounds grows with the logarithm of the longest
    path. Every round is written to the shared folder, and no node's neighbours are gathered.
    """
    edges = staged(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "edges")
    state = None
    while True:
        edges = staged(_stars(_stars(edges, larger=True), larger=False).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now
