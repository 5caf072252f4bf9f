"""Keys for documents, and places in them whose content occurs more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keyed(docs: DataFrame) -> DataFrame:
    """Rows with equal doc_id and text are alike in every respect and share a key."""
    return docs.withColumn("id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))).withColumn("digest", F.xxhash64("text"))


def repeated(found: DataFrame) -> DataFrame:
    """Places whose hash another place has too; one sort, however often a hash occurs.

    Optional columns lighten common hashes: ``known`` marks places that are known to repeat, and of
    those with one hash all but one may carry a ``spread`` other than 0, which sends them to other
    tasks.
    """
    marked = "known" in found.columns
    by_hash = Window.partitionBy("hash", *["spread"] * marked).orderBy("id")
    several = (F.col("known") if marked else F.lit(False)) | F.lag("id").over(by_hash).isNotNull() | F.lead("id").over(by_hash).isNotNull()
    return found.withColumn("several", several).filter("several")
