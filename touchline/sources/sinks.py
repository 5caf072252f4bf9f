"""Writers for stored tables: Parquet folders, JDBC tables and JSON Lines exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path`` with ``df``.

    Overwrite goes through Spark's commit protocol: files appear only when the job commits, so a
    rerun after a failure leaves the same table. Daily tables are partitioned by ``date``, which
    lets readers of one day prune every other folder. The ``rebalance`` hint lets adaptive
    execution gather each partition value's rows into few tasks -- a few files per date instead
    of one per task and date -- while still splitting a partition value that is very large.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written copy.

    Cuts the lineage: later steps read the written files, so they neither recompute ``df`` nor
    read a table they are about to replace, and a lost executor costs no recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate results that the caller made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema (partition columns typed by the schema)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int | None = None,
    batch_size: int = 10000,
) -> None:
    """Replace the rows of an existing relational table, keeping its definition.

    Uses overwrite with ``truncate=true``: the table is emptied, not dropped and recreated, so
    declared column types, primary key and indexes stay. Each partition writes over its own
    connection; ``num_partitions`` bounds the number of concurrent connections.
    """
    options = dict(properties)
    options["truncate"] = "true"
    options["batchsize"] = str(batch_size)
    if num_partitions is not None:
        options["numPartitions"] = str(num_partitions)
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=options)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url=url, table=table, properties=properties)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, NULL fields written as null rather than dropped."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
