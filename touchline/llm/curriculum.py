"""Mixing sources to target weights along a curriculum that changes during training.

Each source has a weight at the start of training and one at its end, linear in between. The
integral of this schedule, scaled to the words that the source shall give, is its demand up to any
moment. A source's documents form a shuffled stream, repeated where the target asks for more than it
has; the word at which a document starts is looked up in the inverted demand, which gives the moment
of training at which the document is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.running import with_running_sums
from touchline.llm.staging import staged

#: Weights of a source when training starts and ends, dealt to the sources in turn. Their means are 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: How often the mix may take a document.
REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sources: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Deal ``share`` of all words out by ``weight``; no source is asked for over ``repeats`` times its size.

    ``sources`` is a written table with source_size and weight. What a capped source leaves is dealt
    to the others by weight until none is above its cap. Each step reads two sums, so the number of
    sources is not bounded.
    """
    cap = F.col("source_size") * float(repeats)
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) > cap
        full = F.when(above, cap)
        n, fixed, free = sources.agg(F.count(full), F.coalesce(F.sum(full), F.lit(0.0)), F.sum(F.when(~above, F.col("weight")))).first()
        if n == capped or not free:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if free else cap)
        level, capped = (wanted - fixed) / free, n


def due(share: Column, start: Column, end: Column) -> Column:
    """When a source has given ``share`` of its target, as a part of the training from 0 to 1."""
    reached = F.sqrt(start * start + (end * end - start * start) * share)
    # A source that starts with no weight at all gives its first word at once.
    return F.coalesce(F.try_divide(share * (start + end), start + reached), F.lit(0.0))


def curriculum(docs: DataFrame, schedules=SCHEDULES, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """What the mix takes of each document and when, sorted by the first time.

    Returns doc_id, text_hash, source, size (words of the text), source_size and target (words of the
    source: present and asked for), ``taken`` (words taken, repeats counted) and ``positions``, the moments
    from 0 to 1 at which the document is due. Sources take the ``schedules`` in turn, ordered by code
    point, null last as a source of its own. The document in which a source reaches its target is taken
    in part, so each source gives its target to the word. Null and empty texts have no words and no
    positions. Repeated rows are taken one by one. The shuffle depends on the rows alone, so a rerun
    gives the same mix.
    """
    rows = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.col("source").cast("string").alias("source"),
        # What sorts the null source after all others.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(">")).alias("stream"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("shuffled"),
    )
    rows = staged(rows, "document-sizes")
    sources = staged(rows.groupBy("stream").agg(F.sum("size").alias("source_size")).withColumn("all", F.lit(0)), "source-sizes")
    turn = F.col("before") % len(schedules)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (turn + 1).cast("int"))
    sources = with_running_sums(sources, ["all"], ["stream"], 1).select(
        "stream", "source_size", pick([a for a, _ in schedules]).alias("start"), pick([b for _, b in schedules]).alias("end")
    )
    sources = staged(sources.withColumn("weight", (F.col("start") + F.col("end")) / 2), "source-weights")

    placed = with_running_sums(rows, ["stream"], ["shuffled", "doc_id"], F.col("size")).drop("total")
    placed = placed.join(capped_targets(sources, share, repeats), "stream")
    first = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda again: F.col("before") + again * F.col("source_size"))
    budget = F.round("target").cast("long")
    starts = F.filter(first, lambda word: (word < budget) & (F.col("size") > 0))
    taken = F.aggregate(starts, F.lit(0).cast("long"), lambda total, word: total + F.least(F.col("size"), budget - word))
    positions = F.transform(starts, lambda word: due(word / budget, F.col("start"), F.col("end")))
    mixed = placed.select("doc_id", "text_hash", "source", "size", "source_size", "target", taken.alias("taken"), positions.alias("positions"))
    mixed = staged(mixed.withColumn("position", F.get("positions", F.lit(0))), "mixed-documents")
    by_position = F.col("position").asc_nulls_last()
    return mixed.repartitionByRange(by_position, "doc_id").sortWithinPartitions(by_position, "doc_id").drop("position")


def in_training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of ``curriculum`` with their texts, once for each position and sorted by it.

    Returns position, doc_id and text. Repeated rows appear as often as the mix takes each of them.
    """
    places = mixed.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), "text_hash", F.explode("positions").alias("position"))
    texts = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("text_hash"))
    joined = places.join(texts.dropDuplicates(["id", "text_hash"]), ["id", "text_hash"]).select("position", "doc_id", "text")
    return joined.repartitionByRange("position").sortWithinPartitions("position")
