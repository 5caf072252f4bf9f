"""Stored tables that change as a whole: written files never change, a list says which of them count.

Every write goes to a folder of its own. A new version of all tables is the list of the folders that
belong to them; it counts from the moment its own write is committed. Until then, and after a stop at
any point, readers see the version before, whole. One job may write to a store at a time.

Layout below the root::

    data/<table>/write=<id>/<column>=<value>/...   files, one folder for each partition
    versions/<number>/                             (table, folder) of every live partition

Files of earlier versions stay, so that running readers are not disturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class TableVersion:
    """The tables of a store as of its last commit, and what is written to them until the next."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        committed = [int(path.split("/")[-2]) for path in self._existing("versions/*/_SUCCESS")]
        self.number = max(committed, default=0)
        self.folders: dict[str, list[str]] = {}
        if committed:
            for row in spark.read.schema("table string, folder string").parquet(self._version_path()).collect():
                self.folders.setdefault(row.table, []).append(row.folder)

    def _version_path(self) -> str:
        return f"{self.root}/versions/{self.number:09d}"

    def _existing(self, pattern: str) -> list[str]:
        """Paths below the root that match a pattern."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return [status.getPath().toString() for status in found or []]

    def writes(self, table: str) -> dict[str, int]:
        """Number of writes that each partition of a table consists of, by ``column=value/...``."""
        counts: dict[str, int] = {}
        for folder in self.folders.get(table, []):
            partition = folder.split("/", 1)[1]
            counts[partition] = counts.get(partition, 0) + 1
        return counts

    def read(self, table: str, schema: StructType) -> DataFrame:
        """A table with its declared columns, what was written since the last commit included."""
        folders = self.folders.get(table)
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/data/{table}"
        return self.spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{f}" for f in folders)).select(*schema.fieldNames())

    def write(self, table: str, rows: DataFrame, partition_by: tuple[str, ...], replaced: set[str] | None = None, gather: bool = True) -> None:
        """Add ``rows`` to a table; what the partitions in ``replaced`` held before no longer counts.

        Partitions are named ``column=value/...``; without ``replaced`` the rows are the whole new table.
        The ``rebalance`` hint gathers the rows of a partition into few files and splits large ones;
        without ``gather``, rows that already lie together are written as they are.
        """
        name = f"write={uuid.uuid4().hex}"
        rows = rows.hint("rebalance", *partition_by) if gather else rows
        rows.write.partitionBy(*partition_by).parquet(f"{self.root}/data/{table}/{name}")
        added = [name + path.rsplit(name, 1)[1] for path in self._existing(f"data/{table}/{name}" + "/*=*" * len(partition_by))]
        kept = [f for f in self.folders.get(table, []) if replaced is not None and f.split("/", 1)[1] not in replaced]
        self.folders[table] = kept + added

    def commit(self) -> None:
        """Make everything written so far the version that readers see."""
        rows = [(table, folder) for table, folders in self.folders.items() for folder in folders]
        self.number += 1
        # Only a version that was stopped halfway can lie there, which never counted.
        listed = self.spark.createDataFrame(rows, "table string, folder string").coalesce(1)
        listed.write.mode("overwrite").parquet(self._version_path())
