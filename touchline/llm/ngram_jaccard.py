"""Exact Jaccard join of documents on word n-grams, with grouped prefixes.

Two sets can only reach the threshold if their prefixes meet: the first shingles of each in one
common order that puts rare shingles first. Documents with the same set are one member; members
with the same size and prefix are one group, and the index holds groups. Within the groups that
share a prefix shingle, the one in which that shingle comes first is the centre: copies of a text
differ from it by shingles of their own, which are rare and push the shared ones back. All others
are verified against the centre first. Groups that are then still apart are compared where they can
reach the threshold: ahead of a common shingle each has some that the other lacks, which a bit for each
of them shows. Copies that differ too much are thus not compared, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.staging import staged
from touchline.llm.words import mixed, small_batches, window_hashes, words_of

#: Counters of the frequency sketch. Its size is fixed; a shingle stands out from the others in
#: its counter as long as it is more frequent than the spread of the counters.
COUNTERS = 1 << 20
#: Size of the filter that keeps most documents without candidate pairs from being hashed again.
FILTER_BITS = 1 << 23
#: Columns of 64 bits that mark the shared prefix shingles ahead of each one.
MARKS = ("marks_0", "marks_1", "marks_2", "marks_3")
_PLACED = ("group", "size", "place", "earlier", *MARKS)
_SHORT = np.uint64(0xA0761D6478BD642F)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The set of hashed word n-grams of each text, in ascending order.

    A text with fewer words has its whole word sequence as its one shingle; one without words has
    an empty set. ASCII letters count as lower case.
    """
    words = words_of(texts, fold_case=True)
    hashes = window_hashes(words.hashes, width)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(hashes[a : b - width + 1])
        elif b > a:
            yield mixed(window_hashes(words.hashes[a:b], b - a) + np.full(1, b - a, dtype=np.uint64) * _SHORT)
        else:
            yield np.zeros(0, dtype=np.uint64)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How often the shingles of each counter occur in the corpus; an array of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in small_batches(batches):
            total += np.bincount(_counter(window_hashes(words_of(batch.column("text"), True).hashes, width)), minlength=COUNTERS)
        blocks = total.reshape(256, -1)
        yield pa.record_batch([pa.array(range(256), pa.int32()), pa.array([b.astype("<u4").tobytes() for b in blocks], pa.binary())], names=["block", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // 256, dtype=np.float64)
        for counts in rows.column("counts").to_pylist():
            total += np.frombuffer(counts, dtype="<u4")
        return pa.table({"block": rows.column("block")[:1], "counts": pa.array([total.astype("<f4").tobytes()], pa.binary())})

    counted = docs.select("text").mapInArrow(count, "block int, counts binary")
    rows = counted.groupBy("block").applyInArrow(add, "block int, counts binary").collect()
    total = np.zeros((256, COUNTERS // 256), dtype=np.float32)
    for row in rows:
        total[row.block] = np.frombuffer(row.counts, dtype="<f4")
    return total.reshape(-1)


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A bit for each hashed id, in an array of fixed size: rows without theirs can be skipped."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, dtype=bool)
        for batch in batches:
            bits[_bit(batch.column(0))] = True
        yield pa.record_batch([pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["bits"])

    def merged(rows: pa.Table) -> pa.Table:
        total = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for bits in rows.column("bits"):
            total |= np.frombuffer(bits.as_buffer(), dtype=np.uint8)
        return pa.table({"bits": pa.array([total.tobytes()], pa.binary())})

    marked = ids.mapInArrow(mark, "bits binary").groupBy().applyInArrow(merged, "bits binary").first()
    return np.unpackbits(np.frombuffer(marked.bits, dtype=np.uint8)).astype(bool) if marked else np.zeros(FILTER_BITS, dtype=bool)


def _bit(ids: pa.Array) -> np.ndarray:
    values = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return (mixed(values) % np.uint64(FILTER_BITS)).astype(np.int64)


def _members(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document its set's size and hash, its prefix, and a hash of size and prefix."""
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, width))
    schema = "doc_id long, size long, content binary, prefix array<long>"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = frequencies.value
        for batch in small_batches(batches):
            sizes, contents, prefixes = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                n = len(shingles)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                rare_first = np.lexsort((shingles, order[_counter(shingles)]))[:keep]
                sums = [int(mixed(shingles + np.uint64(k)).sum(dtype=np.uint64)) for k in (1, 2)]
                sizes.append(n)
                contents.append(b"".join(s.to_bytes(8, "little") for s in sums))
                prefixes.append(shingles[rare_first].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(prefixes)))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), prefix],
                names=["doc_id", "size", "content", "prefix"],
            )

    return docs.mapInArrow(describe, schema)


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of doc_ids whose whole sets reach the threshold."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(np.frombuffer(wanted.value, dtype=np.uint8)).astype(bool)
        wished = (batch.filter(pa.array(marked[_bit(batch.column("doc_id"))])) for batch in batches)
        for batch in small_batches(wished):
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, other))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(_id_filter(ids)).tobytes())
    found = docs.filter("doc_id is not null").mapInArrow(sets, "doc_id long, shingles binary")
    known = staged(found, "shingle-sets")
    # Pairs and sets both grow with the corpus, so neither is broadcast.
    one = known.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")).hint("merge")
    other = known.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")).hint("merge")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(linked, "a long, b long").distinct()


def _can_reach(percent: int) -> Column:
    """Whether two groups with a common prefix shingle have room for enough common shingles.

    From that shingle on they share at most what the one with fewer has left.
    """
    size, other, at, there = (F.col(c) for c in ("size", "other_size", "place", "other_place"))
    most = _shared_before() + F.least(size - at, other - there)
    return (100 * F.least(size, other) >= percent * F.greatest(size, other)) & ((100 + percent) * most >= percent * (size + other))


def _shared_before() -> Column:
    """The most shingles that two groups share ahead of one.

    Only ``earlier`` ones count, which any other group has too. Each of their marks that the
    other group lacks stands for at least one that it does not have.
    """
    lacking = lambda one, other: sum(F.bit_count(F.col(one + m).bitwiseAND(F.bitwise_not(F.col(other + m)))) for m in MARKS)
    return F.least(F.col("earlier") - lacking("", "other_"), F.col("other_earlier") - lacking("other_", ""))


def jaccard_components(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least ``percent``.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for every
    row, repeated ones too. Documents without words are linked with nothing. A row without doc_id
    links nothing and has a null component_id. An empty table gives no rows; further columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    members = staged(_members(docs, width, percent), "members")
    named = members.filter("doc_id is not null and size > 0")
    # One document stands for all with the same set; the rest are linked to it without a search.
    same = named.groupBy("size", "content").agg(F.min_by(F.struct("doc_id", "prefix"), "doc_id").alias("first"))
    same = same.select("size", "content", F.col("first.doc_id").alias("member"), F.col("first.prefix").alias("prefix"))
    same = staged(same.withColumn("prefix_hash", F.xxhash64("prefix")), "distinct-sets")

    groups = same.groupBy("size", "prefix_hash").agg(F.min_by(F.struct("member", "prefix"), "member").alias("first"))
    groups = groups.select("size", "prefix_hash", F.col("first.member").alias("group"), F.col("first.prefix").alias("prefix"))
    grouped = staged(same.drop("prefix", "content").join(groups.drop("prefix"), ["size", "prefix_hash"]).select("member", "group"), "groups")

    postings = groups.select("group", "size", F.posexplode("prefix").alias("place", "shingle"))
    by_place = Window.partitionBy("shingle").orderBy("place", "group")
    in_several = F.lag("group").over(by_place).isNotNull() | F.lead("group").over(by_place).isNotNull()
    shared = postings.withColumn("several", in_several).filter("several").drop("several")
    in_order = Window.partitionBy("group").orderBy("place")
    shared = shared.withColumn("earlier", F.row_number().over(in_order) - 1)
    bit = F.pmod("shingle", F.lit(64 * len(MARKS))).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
    ahead = in_order.rowsBetween(Window.unboundedPreceding, -1)
    marks = {name: F.coalesce(F.bit_or(F.when(F.floor(bit / 64) == i, mark)).over(ahead), F.lit(0)) for i, name in enumerate(MARKS)}
    shared = shared.withColumns(marks)
    shared = staged(shared.withColumn("centre", F.first(F.struct(*_PLACED)).over(by_place)), "shared-shingles")

    to_centre = shared.filter(F.col("centre.group") != F.col("group")).select("*", *(F.col(f"centre.{c}").alias(f"other_{c}") for c in _PLACED[1:]))
    to_centre = to_centre.filter(_can_reach(percent)).select(F.col("group").alias("a"), F.col("centre.group").alias("b"))
    within = grouped.filter("member != group").select(F.col("member").alias("a"), F.col("group").alias("b"))
    tried = to_centre.union(within).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    tried = staged(tried.distinct(), "centre-pairs")
    links = staged(_verified(tried, docs, width, percent), "centre-links")
    parts = staged(connected_components(links), "centre-components")

    rest = _apart(shared, grouped, parts, percent).join(tried, ["a", "b"], "left_anti")
    more = staged(_verified(staged(rest, "remaining-pairs"), docs, width, percent), "remaining-links")
    if not more.isEmpty():
        parts = connected_components(more.union(parts.select("node", "component")))
    linked = same.select("size", "content", "member").join(parts.withColumnRenamed("node", "member"), "member", "left")
    linked = linked.select("size", "content", F.coalesce("component", "member").alias("component"))
    return members.join(linked, ["size", "content"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def _apart(shared: DataFrame, grouped: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of members in groups that share a prefix shingle but not yet a component.

    Groups are first split by component. Only those apart from their shingle's centre are matched
    with the others of that shingle: two that are with the centre are together already. Members of
    one group are matched likewise, with the group's first member as the centre.
    """
    part = F.coalesce("component", "member").alias("part")
    placed = staged(grouped.join(parts.withColumnRenamed("node", "member"), "member", "left").select("member", "group", part), "placed-members")
    split = placed.select("group", "part").distinct()
    main = placed.filter("member = group").select("group", F.col("part").alias("main"))
    rows = shared.withColumn("centre", F.col("centre.group")).join(split, "group").join(main.withColumnRenamed("group", "centre"), "centre")
    rows = staged(rows, "split-groups")
    others = rows.select("shingle", *(F.col(c).alias(f"other_{c}") for c in (*_PLACED, "part")))
    apart = rows.filter("part != main").join(others, "shingle").filter("group != other_group and part != other_part").filter(_can_reach(percent))
    across = apart.select("group", "part", "other_group", "other_part").distinct()
    inside = split.join(main, "group").filter("part != main").drop("main").join(split.withColumnRenamed("part", "other_part"), "group")
    inside = inside.filter("part != other_part").select("group", "part", F.col("group").alias("other_group"), "other_part")
    other = placed.select(F.col("member").alias("b"), F.col("group").alias("other_group"), F.col("part").alias("other_part"))
    expanded = across.union(inside).join(placed.withColumnRenamed("member", "a"), ["group", "part"]).join(other, ["other_group", "other_part"])
    return expanded.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
