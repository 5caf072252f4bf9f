"""Export of the user report as JSON objects, one per user, with NULL fields written as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import USER_REPORT_COLUMNS
from touchline.sources.sinks import write_json_lines


def write_user_report_json(report: DataFrame, path: str) -> None:
    """Write each report row as one JSON object holding exactly the report fields."""
    write_json_lines(report.select(*USER_REPORT_COLUMNS), path)


def read_user_report_json(spark: SparkSession, path: str) -> DataFrame:
    """The exported objects as (user_id, json) text rows."""
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", "$.user_id").alias("user_id"), F.col("value").alias("json"))
