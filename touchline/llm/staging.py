"""Input tables, and intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import shared_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staging_path(spark: SparkSession, name: str) -> str:
    """A new folder name in the shared folder."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the written copy.

    This cuts the lineage: what follows reads files that all executors see, so a lost executor
    costs no recomputation and no value changes between two readers.
    """
    spark = df.sparkSession
    path = staging_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bytes that the smaller side of a join may take in every executor.
BROADCAST_BYTES = 32 << 20


def join_measured(rows: DataFrame, lookup: DataFrame, on: list[str], how: str, row_bytes: Column) -> DataFrame:
    """Join many ``rows`` with a staged ``lookup``, whose size is measured as the sum of ``row_bytes``.

    Up to ``BROADCAST_BYTES`` the lookup goes to every executor, so the rows stay where they are;
    beyond that both sides are shuffled by the key, and adaptive execution splits common keys. The
    result is the same.
    """
    size = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    return rows.join(F.broadcast(lookup) if size <= BROADCAST_BYTES else lookup.hint("merge"), on, how)
