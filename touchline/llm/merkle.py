"""Merkle manifest of a dataset: one hash that proves every row, and a proof for each.

All levels of a tree are built alike. The first node of each run computes the indices of its siblings,
finds them with an equijoin of the level with itself, and emits the parent. Trees of single sources are
the leaves of one more tree, so no source's size matters to any task. A proof needs the digests of the
runs on the way to the root; they are handed down from the root run by run, not node by node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.running import with_running_sums
from touchline.llm.staging import staged

ARITY = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: One in so many documents is checked with a changed text.
TAMPER_EVERY = 5


def _hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _digits(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_hash(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return _hash(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def families(nodes: DataFrame, arity: int = ARITY) -> DataFrame:
    """The runs of a level, each with ``family``, the digests of its nodes in order.

    ``nodes`` has tree, place (from 0), size (of the tree's level) and digest. Returns tree, run (from
    0), size and family.
    """
    sibling = F.col("place").bitwiseXOR(F.col("shift")) if arity == 2 else F.col("place") + F.col("shift")
    asked = nodes.filter(F.col("place") % arity == 0).select("tree", "place", "size", F.explode(F.sequence(F.lit(0), F.lit(arity - 1))).alias("shift"))
    asked = asked.withColumn("sibling", sibling).filter("sibling < size").drop("shift")
    found = asked.join(nodes.select("tree", F.col("place").alias("sibling"), "digest"), ["tree", "sibling"])
    run = F.sort_array(F.collect_list(F.struct("sibling", "digest")))
    found = found.groupBy("tree", "place", "size").agg(run["digest"].alias("family"))
    return found.select("tree", (F.col("place") / arity).cast("long").alias("run"), "size", "family")


def _levels(leaves: DataFrame, arity: int) -> list[tuple[DataFrame, DataFrame | None]]:
    """Every level's nodes, from the leaves up, with the runs of those that are not their tree's root."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    while largest > 1:
        runs = staged(families(nodes.filter("size > 1"), arity), "families")
        levels.append((nodes, runs))
        parent = F.unhex(_hash(F.array_join(F.transform("family", _digits), "")))
        nodes = runs.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / arity).alias("size"), parent.alias("digest"))
        largest = -(-largest // arity)
    return [*levels, (nodes, None)]


def _roots(levels: list[tuple[DataFrame, DataFrame | None]]) -> DataFrame:
    """The one node that each tree ends in: tree and digest."""
    return reduce(DataFrame.union, [nodes.filter("size = 1").select("tree", "digest") for nodes, _ in levels])


def _downwards(levels: list[tuple[DataFrame, DataFrame | None]], tops: DataFrame, arity: int) -> DataFrame:
    """Hand the columns of ``tops`` (tree, path and more) down to the runs of leaves.

    ``path`` gains the levels in between. A tree of one leaf has the run 0 and no ``family``.
    """
    below = None
    for nodes, runs in reversed(levels):
        here = nodes.filter("size = 1").select("tree", F.lit(0).cast("long").alias("run"), F.lit(None).cast("array<binary>").alias("family")).join(tops, "tree")
        if runs is not None:
            members = below.select("*", F.posexplode_outer("family").alias("slot", "digest")).withColumn("path", path_from("slot"))
            members = members.withColumn("run", F.col("run") * arity + F.coalesce("slot", F.lit(0))).drop("slot", "digest", "family")
            here = here.unionByName(runs.drop("size").join(members, ["tree", "run"]))
        below = here
    return below


def path_from(slot: str) -> Column:
    """The path of the node at ``slot`` of a run: the run's ``family``, if there is one, then its ``path``."""
    own = F.array(F.struct(F.col(slot).cast("int").alias("slot"), "family"))
    return F.when(F.col("family").isNull(), F.col("path")).otherwise(F.concat(own, "path"))


def with_proofs(leaves: DataFrame, arity: int = ARITY) -> DataFrame:
    """Hash the ordered leaves of several trees to one root; what the proofs of each run of leaves share.

    ``leaves`` is a written table with tree (text that orders the trees, not null), place, size and
    digest. Returns tree, run, family, path, subroot and root. ``path_from`` a leaf's slot lists the
    levels up to the root, each the node's slot and its run's digests.
    """
    levels = _levels(leaves, arity)
    subroots = staged(_roots(levels), "subroots")
    joined = with_running_sums(subroots.select(F.col("tree").alias("part"), "digest", F.lit("").alias("tree")), ["tree"], ["part"], 1)
    joined = staged(joined.withColumnsRenamed({"before": "place", "total": "size"}), "subroot-places")
    upper = _levels(joined, arity)
    no_path = F.array().cast("array<struct<slot:int,family:array<binary>>>")
    runs = _downwards(upper, _roots(upper).select("tree", F.col("digest").alias("root"), no_path.alias("path")), arity)
    members = joined.select("tree", "part", F.col("digest").alias("subroot"), (F.col("place") / arity).cast("long").alias("run"), (F.col("place") % arity).alias("slot"))
    tops = members.join(runs, ["tree", "run"]).select(F.col("part").alias("tree"), "subroot", "root", path_from("slot").alias("path"))
    return _downwards(levels, staged(tops, "subroot-proofs"), arity)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash leads to, with the digests of ``path`` beside it."""

    def up(own: Column, level: Column) -> Column:
        run = F.transform(level["family"], lambda digest, i: F.when(i == level["slot"], own).otherwise(_digits(digest)))
        return _hash(F.array_join(run, ""))

    return F.aggregate(path, leaf, up)


def siblings(path: Column) -> Column:
    """All digests that a proof consists of, as one text: level by level, left to right."""
    others = lambda level: F.filter(level["family"], lambda digest, i: i != level["slot"])
    return F.array_join(F.transform(path, lambda level: F.array_join(F.transform(others(level), _digits), "")), "")


def document_manifest(docs: DataFrame, arity: int = ARITY, tamper_every: int = TAMPER_EVERY) -> DataFrame:
    """Leaf, source root, dataset root and proof of every document, and a trial of the proofs.

    A leaf hashes doc_id, source, lang, n_chars and text; any of them may be null. The documents of a
    source (null is a source too) lie in the order of doc_id, nulls first, then of their hashes, so
    repeated rows keep leaves of their own. Documents whose crc32 of doc_id is divisible by
    ``tamper_every`` are tried with A-Z of their text in lower case: ``verified`` says whether the
    hash tried leads to the root, which it does only if nothing changed. An empty table has no rows.
    """
    ascii_lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % tamper_every == 0, row_hash([*map(F.col, FIELDS[:-1]), ascii_lower]))
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")).alias("tree"),
        "doc_id",
        F.unhex(row_hash([*map(F.col, FIELDS)])).alias("digest"),
        F.unhex(changed).alias("tried"),
    )
    leaves = with_running_sums(staged(leaves, "leaves"), ["tree"], ["doc_id", "digest"], 1)
    leaves = staged(leaves.withColumnsRenamed({"before": "place", "total": "size"}), "leaf-places")
    placed = leaves.drop("size").withColumn("run", (F.col("place") / arity).cast("long")).withColumn("slot", F.col("place") % arity)
    answered = placed.join(with_proofs(leaves, arity), ["tree", "run"]).withColumn("path", path_from("slot"))
    root = folded(_digits(F.coalesce("tried", "digest")), F.col("path"))
    return answered.select(
        "doc_id",
        _digits(F.col("digest")).alias("leaf"),
        _digits(F.col("subroot")).alias("subroot"),
        _digits(F.col("root")).alias("root"),
        _hash(siblings(F.col("path"))).alias("proof_sha256"),
        root.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
