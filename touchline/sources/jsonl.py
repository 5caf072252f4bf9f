"""JSON Lines deliveries of the event log.

Every line is parsed once into a VARIANT with ``try_parse_json``; the envelope fields are then
taken with exact JSON-type checks, so the fixed schema is applied without inference:

* ``event_id`` and ``event_timestamp`` take a JSON integer that fits 64 bits (a quoted number,
  a fraction or a larger integer gives NULL);
* ``event_type`` takes a JSON string;
* ``event_data`` takes a JSON object as a string map (strings as they are, numbers as they are
  written in the line, JSON null as NULL); anything else gives NULL.

Lines that are neither blank nor a JSON object (truncated objects, HTML error pages, bare
values) never fail the job: they go to a quarantine with their file, line number and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def _kind(value: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def _classified(lines: DataFrame) -> DataFrame:
    """Add the trimmed text and, where it is one JSON object and nothing more, its value.

    The parser ignores what follows a value. The text is therefore parsed as the first element of
    an array whose second is the text's own hash: it stands there only if the text is one value.
    """
    text = F.col("_text")
    seal = F.xxhash64(text)
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    whole = F.try_variant_get("_array", "$[1]", "bigint") == seal
    return (
        lines.withColumn("_text", _trimmed(F.col("line")))
        .withColumn("_array", F.when(text.startswith("{"), sealed))
        .withColumn("_json", F.when(whole, F.try_variant_get("_array", "$[0]", "variant")))
    )


#: Numbers that parsing and printing would change: fractions, exponents, a negative zero, very long ones.
_UNSTABLE_NUMBER = r":\s*(?:-0|-?[0-9]+[.eE]|-?[0-9]{19})"
#: What lies between two numbers that are values of a key (whole strings are skipped), and the number.
_NEXT_NUMBER = r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?[0-9]))*+:\s*+)(-?[0-9][0-9.eE+-]*+)'


def _payload(value: Column, text: Column) -> Column:
    """The payload as a string map; numbers that a parser would change are put in quotes before."""
    quoted = F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
    as_written = F.from_json(quoted, "event_data map<string,string>")["event_data"]
    return F.when(text.rlike(_UNSTABLE_NUMBER), as_written).otherwise(F.try_variant_get(value, "$.event_data", "map<string,string>"))


def not_blank(lines: DataFrame) -> DataFrame:
    """The lines that hold more than white space."""
    return lines.filter(F.coalesce(F.col("line").rlike(r"\S"), F.lit(True)))


EVENT = "event"
QUARANTINE = "quarantine"
BLANK = "blank"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind ('event', 'quarantine' or 'blank') and the envelope fields.

    One JSON parse per line serves both outputs: the envelope rows of 'event' lines and the
    verbatim text of 'quarantine' lines. Fields are NULL for lines that are not objects.
    """
    v = F.col("_json")
    kind = F.when(F.col("_text") == "", BLANK).when(v.isNull(), QUARANTINE).otherwise(EVENT)
    return _classified(lines).select(
        "source_file",
        "line_no",
        "line",
        kind.alias("kind"),
        F.when(
            _kind(v, "$.event_id").isin(*_INTEGER_KINDS),
            F.try_variant_get(v, "$.event_id", "bigint"),
        ).alias("event_id"),
        F.when(
            _kind(v, "$.event_type") == "STRING",
            F.try_variant_get(v, "$.event_type", "string"),
        ).alias("event_type"),
        F.when(
            _kind(v, "$.event_timestamp").isin(*_INTEGER_KINDS),
            F.try_variant_get(v, "$.event_timestamp", "bigint"),
        ).alias("event_timestamp"),
        F.when(
            _kind(v, "$.event_data").startswith("OBJECT"),
            _payload(v, F.col("_text")),
        ).alias("event_data"),
    )


def events_of(classified: DataFrame) -> DataFrame:
    """Envelope rows of the 'event' lines of a classified delivery."""
    return classified.filter(F.col("kind") == EVENT).select(
        "source_file", "line_no", "event_id", "event_type", "event_timestamp", "event_data"
    )


def quarantine_of(classified: DataFrame) -> DataFrame:
    """The 'quarantine' lines of a classified delivery, verbatim."""
    return classified.filter(F.col("kind") == QUARANTINE).select("source_file", "line_no", "line")


def land_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse a delivery once into a table at ``path``, split into events and quarantined lines.

    Returns the landed table, of which ``events_of`` and ``quarantine_of`` read their own part.
    Only quarantined lines keep their text. Bad lines never fail the job.
    """
    landed = classify_lines(not_blank(lines)).withColumn("line", F.when(F.col("kind") == QUARANTINE, F.col("line")))
    landed.write.partitionBy("kind").parquet(path)
    return lines.sparkSession.read.schema(landed.schema).parquet(path)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Envelope rows of the lines that are JSON objects; blank and bad lines give nothing.

    Input columns: source_file, line_no, line. Output: source_file, line_no, event_id,
    event_type, event_timestamp, event_data. Repeated lines are all kept.
    """
    return events_of(classify_lines(lines))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor a JSON object, unchanged: source_file, line_no, line."""
    return quarantine_of(classify_lines(lines))


def envelope_events(parsed: DataFrame) -> DataFrame:
    """Drop the line coordinates, giving rows shaped like the stored event log."""
    return parsed.select("event_id", "event_type", "event_timestamp", "event_data")


def read_jsonl_events(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON Lines files as (source_file, line_no, line) rows and parse them.

    ``line_no`` is NULL: a distributed text scan does not know the line numbers of a file.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
    return parse_event_lines(lines)
