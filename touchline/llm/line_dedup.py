"""Removal of repeated runs of lines.

A rolling hash over two lines stands for each pair of neighbours, wherever it stands and whatever
surrounds it. Any run of two and more lines consists of such pairs, so none is too short to be seen.
Blank lines are no lines of their own: neighbours may have some between them, which belong to the pair.
Pairs are matched by hash over the whole corpus; matches are confirmed on their bytes, and the lines
of all but the first one are removed. All joins shuffle both sides, whatever their size, so that disk and
memory grow in proportion to the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.places import keyed
from touchline.llm.staging import staged

_DOCUMENT = ("id", "digest")


def _lines() -> Column:
    return F.split("text", "\n", -1)


def _matched(hashed: DataFrame) -> DataFrame:
    """The pairs whose hash another pair has too.

    Tasks count their hashes before the shuffle, so a pair that is everywhere sends one row per task.
    """
    hashed = staged(hashed, "pair-hashes")
    several = staged(hashed.groupBy("hash").count().filter("count > 1").select("hash"), "repeated-hashes")
    return hashed.join(several.hint("merge"), "hash")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Documents with only the first of all equal runs of two and more lines that are not blank.

    Returns the columns of ``docs``, with the text left over, and n_lines and n_removed_lines. A line
    goes if it and a neighbour stand together at an earlier place too, by doc_id, then line; blank lines
    between them go too. A line's first place is thus never removed, and single lines stay, such as a
    heading between blank lines. A null text stays null; rows that
    repeat doc_id and text count as one document and get the same result. An empty table gives no rows.
    """
    names = docs.columns
    docs = keyed(docs.select(F.struct(*(c for c in names if c != "text")).alias("row"), "doc_id", "text"))
    line = lambda text, i: F.struct(i.alias("place"), F.when(text.rlike(r"\S"), F.xxhash64(text)).alias("hash"))
    lines = docs.select(*_DOCUMENT, F.filter(F.transform(_lines(), line), lambda x: x["hash"].isNotNull()).alias("lines")).filter(F.size("lines") > 1)
    pair = lambda a, b: F.struct(a["place"].alias("place"), b["place"].alias("end"), F.xxhash64(a["hash"], b["hash"]).alias("hash"))
    pairs = F.zip_with(F.slice("lines", 1, F.size("lines") - 1), F.slice("lines", 2, F.size("lines") - 1), pair)
    matched = _matched(lines.select(*_DOCUMENT, F.inline(pairs))).groupBy(*_DOCUMENT).agg(F.collect_set(F.struct("place", "end")).alias("pairs"))

    candidates = docs.select(*_DOCUMENT, "text").join(matched.hint("merge"), [*_DOCUMENT]).select(*_DOCUMENT, "pairs", _lines().alias("lines"))
    content = lambda p: F.array_join(F.slice("lines", p["place"] + 1, p["end"] - p["place"] + 1), "\n")
    texts = candidates.select(*_DOCUMENT, F.inline(F.transform("pairs", lambda p: F.struct(p["place"].alias("place"), p["end"].alias("end"), content(p).alias("content")))))
    texts = staged(texts, "repeated-pairs")
    first = staged(texts.groupBy("content").agg(F.min(F.struct(*_DOCUMENT, "place", "end")).alias("first")), "first-pairs")
    later = texts.join(first.hint("merge"), "content").filter(F.struct(*_DOCUMENT, "place", "end") != F.col("first"))
    # Where one line is repeated, the second pair begins with the end of the first one, which stays.
    shared = F.struct(*_DOCUMENT, "place") == F.struct("first.id", "first.digest", "first.end")
    gone = F.sequence(F.col("place") + F.when(shared, 1).otherwise(0), F.col("end"))
    later = later.select(*_DOCUMENT, F.explode(gone).alias("place")).groupBy(*_DOCUMENT).agg(F.collect_set("place").alias("removed"))

    answered = docs.join(later.hint("merge"), [*_DOCUMENT], "left").withColumn("lines", _lines())
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    columns = [F.when(F.col("removed").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else F.col("row")[c].alias(c) for c in names]
    removed = F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed"))
    return answered.select(*columns, F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), removed.alias("n_removed_lines"))
