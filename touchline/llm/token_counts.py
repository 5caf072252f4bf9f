"""Exact histogram of encoded document lengths, and what it tells for every context limit."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.encoding import encoder
from touchline.llm.staging import staged
from touchline.llm.words import small_batches

BAND = 1024


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of documents of each encoded length: ``length`` and ``documents``.

    Null and empty texts have the length 0. Every row counts, repeated ones too. Tasks add their
    documents up first, so the shuffle carries one row per task and length.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in small_batches(batches):
            _, bounds = encoder(vocabulary).encode(batch.column("text"))
            lengths, n = np.unique(np.diff(bounds), return_counts=True)
            seen.update(dict(zip(lengths.tolist(), n.tolist())))
        if seen:
            yield pa.record_batch([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], names=["length", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "length long, n long")
    return counted.groupBy("length").agg(F.sum("n").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length, taken as a context limit, means for the corpus.

    Per ``length``: ``documents`` of it, documents and tokens up to it, documents over it, the
    tokens that are left if longer documents are truncated to it, the tokens that this cuts off,
    and ``quantile``, the share of documents not over it. Sums run within bands of lengths and
    over the bands' totals, so that no task needs the whole histogram. It is written first, since
    both read it and the documents should be encoded once.
    """
    histogram = staged(histogram, "length-histogram")
    banded = histogram.withColumn("tokens", F.col("length") * F.col("documents")).withColumn("band", F.floor(F.col("length") / BAND))
    totals = banded.groupBy("band").agg(F.sum("documents").alias("band_documents"), F.sum("tokens").alias("band_tokens"))
    earlier = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    totals = totals.select(
        "band",
        F.coalesce(F.sum("band_documents").over(earlier), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("band_tokens").over(earlier), F.lit(0)).alias("tokens_before"),
        F.sum("band_documents").over(every).alias("all_documents"),
        F.sum("band_tokens").over(every).alias("all_tokens"),
    )
    within = Window.partitionBy("band").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    summed = (
        banded.withColumn("documents_within", F.sum("documents").over(within))
        .withColumn("tokens_within", F.sum("tokens").over(within))
        .join(totals, "band")
        .withColumn("documents_up_to", F.col("documents_before") + F.col("documents_within"))
        .withColumn("tokens_up_to", F.col("tokens_before") + F.col("tokens_within"))
        .withColumn("documents_over", F.col("all_documents") - F.col("documents_up_to"))
        .withColumn("tokens_truncated_to", F.col("tokens_up_to") + F.col("documents_over") * F.col("length"))
    )
    return summed.select(
        "length",
        "documents",
        "documents_up_to",
        "tokens_up_to",
        "documents_over",
        "tokens_truncated_to",
        (F.col("all_tokens") - F.col("tokens_truncated_to")).alias("tokens_cut_off"),
        (F.col("documents_up_to") / F.col("all_documents")).alias("quantile"),
    )
