"""Benchmark passages in training text, found with a positional inverted index.

The index holds the places of word pairs that the benchmark contains; single words serve benchmark
texts of one word. A phrase is looked up through its rarest pair: every place of that pair
proposes a start, and the places of the other pairs, less their offsets in the phrase, must agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.places import keyed
from touchline.llm.staging import staged

#: What stands between words; all letters, digits and characters beyond ASCII are parts of words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
#: Index terms that may be sent to every executor, at 8 bytes each.
BROADCAST_TERMS = 1_000_000
_DOCUMENT = ("id", "digest")


def words(text: str) -> Column:
    """Words of a text column, as written."""
    return F.coalesce(F.array_remove(F.split(text, GAP), ""), F.array().cast("array<string>"))


def folded(word: Column) -> Column:
    """A word with the ASCII letters in lower case and all others unchanged."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, upper, lower))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """The runs of ``width`` words of every item, or all words of a shorter one, with their terms.

    Columns: item_id, window (a hash of its words), length, and terms, each an offset and a key.
    """
    items = benchmark.select("item_id", F.transform(words("text"), folded).alias("words")).filter(F.size("words") > 0)
    first = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - width + 1))
    runs = items.select("item_id", F.explode(F.transform(first, lambda i: F.slice("words", i, width))).alias("run"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.size("run") - 2),
        lambda i: F.struct(i.alias("offset"), F.xxhash64(F.get("run", i), F.get("run", i + 1)).alias("key")),
    )
    single = F.array(F.struct(F.lit(0).alias("offset"), F.xxhash64(F.get("run", F.lit(0))).alias("key")))
    terms = F.when(F.size("run") > 1, pairs).otherwise(single)
    return runs.select("item_id", F.xxhash64("run").alias("window"), F.size("run").alias("length"), terms.alias("terms"))


def positional_index(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Places (key, id, digest, place) of all terms of the windows in the documents."""
    terms = staged(windows.select(F.explode("terms.key").alias("key"), (F.col("length") == 1).alias("single")).distinct(), "terms")
    kinds = {row.single: row.n for row in terms.groupBy("single").agg(F.count("*").alias("n")).collect()}
    places = docs.select(*_DOCUMENT, words("text").alias("words")).select(*_DOCUMENT, "words", F.posexplode("words").alias("place", "word"))
    found = None
    for single, n in kinds.items():
        key = F.xxhash64(folded(F.col("word"))) if single else F.xxhash64(folded(F.col("word")), folded(F.get("words", F.col("place") + 1)))
        wanted = terms.filter(F.col("single") == single).select("key")
        wanted = F.broadcast(wanted) if n <= BROADCAST_TERMS else wanted
        own = places.select(key.alias("key"), *_DOCUMENT, "place").join(wanted, "key")
        found = own if found is None else found.union(own)
    if found is None:
        found = docs.select(F.lit(0).cast("long").alias("key"), *_DOCUMENT, F.lit(0).alias("place")).filter("false")
    return staged(found, "positional-index")


def phrase_matches(index: DataFrame, windows: DataFrame, slack: int = 0) -> DataFrame:
    """Where each window occurs: id, digest, window, start and length.

    All terms of the window must be present, each at its offset from the start give or take
    ``slack`` words: 0 finds the exact phrase, more finds its words in proximity.
    """
    distinct = windows.select("window", "length", "terms").dropDuplicates(["window"])
    terms = distinct.select("window", "length", F.size("terms").alias("needed"), F.inline("terms"))
    frequency = index.groupBy("key").agg(F.count("*").alias("n"))
    counted = terms.join(frequency, "key", "left")
    rarest = counted.groupBy("window", "length", "needed").agg(
        F.min(F.coalesce("n", F.lit(0))).alias("n"), F.min_by(F.struct("key", "offset"), F.struct("n", "offset")).alias("rarest")
    )
    rarest = staged(rarest.filter("n > 0").select("window", "length", "needed", "rarest.key", "rarest.offset"), "rarest-terms")
    starts = index.join(rarest, "key").select(*_DOCUMENT, "window", "length", "needed", (F.col("place") - F.col("offset")).alias("start"))
    expected = starts.filter("start >= 0").distinct().join(terms.select("window", "key", "offset"), "window")
    here = expected.join(index, ["key", *_DOCUMENT]).filter(F.abs(F.col("place") - F.col("start") - F.col("offset")) <= slack)
    met = here.groupBy(*_DOCUMENT, "window", "length", "needed", "start").agg(F.countDistinct("offset").alias("met"))
    return met.filter("met = needed").drop("met", "needed")


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Every document with the benchmark items that it quotes, and the words that these cover.

    Adds n_words, n_hit (words inside any occurrence of a window of ``width`` words), items (ids as
    sorted strings) and spans (merged, from 0, end exclusive) to the columns of ``docs``. A null or
    empty text has no words. Items without words are found nowhere; an item without an id covers
    words but is not listed. Repeated rows get the same answer each.
    """
    names = docs.columns
    docs = keyed(docs)
    windows = staged(benchmark_windows(benchmark, width), "benchmark-windows")
    matches = staged(phrase_matches(positional_index(docs, windows), windows), "phrase-matches")

    in_order = Window.partitionBy(*_DOCUMENT).orderBy("start", "stop")
    spans = matches.select(*_DOCUMENT, "start", (F.col("start") + F.col("length")).alias("stop")).distinct()
    reached = F.coalesce(F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    spans = spans.withColumn("fresh", (F.col("start") > reached).cast("int")).withColumn("span", F.sum("fresh").over(in_order))
    spans = spans.groupBy(*_DOCUMENT, "span").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    spans = spans.groupBy(*_DOCUMENT).agg(F.sum(F.col("stop") - F.col("start")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    quoted = matches.join(windows.select("window", F.col("item_id").cast("string").alias("item")).distinct(), "window")
    quoted = quoted.groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_set("item")).alias("items"))
    hits = staged(spans.join(quoted, [*_DOCUMENT]), "contaminated-documents")
    clean = {"n_hit": F.lit(0), "items": F.array().cast("array<string>"), "spans": F.array()}
    answered = docs.withColumn("n_words", F.size(words("text")).cast("long")).join(hits, [*_DOCUMENT], "left")
    return answered.select(*names, "n_words", *(F.coalesce(c, other.cast(hits.schema[c].dataType)).alias(c) for c, other in clean.items()))


def contamination_digest(found: DataFrame) -> DataFrame:
    """``contamination`` in brief: counts, and a hash of the item ids in place of the lists."""
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
