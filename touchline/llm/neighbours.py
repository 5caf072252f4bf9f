"""Approximate nearest neighbours by cross-polytope hashing with exact reranking.

A table turns a unit vector with three rounds of random signs and a fast Hadamard transform; its
bucket is the signed axis next to it. Buckets hold the base vectors, each query looks into those of
its nearest axes, and what it finds there is scored exactly. A query that finds too few vectors for
a full answer there is scored against all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.staging import staged

TABLES = 12
PROBES = 8
NEIGHBOURS = 20
#: Base vectors that are scored at a time; larger buckets are dealt out over several blocks.
BLOCK_ROWS = 4096


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation of each row, padded to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.Generator(np.random.PCG64(table)).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        out *= flips
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each row, the signed axes that are nearest after the table's rotation, best first."""
    turned = rotated(vectors, table)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _bucketed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """One row for each vector, table and probe, with the bucket."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                matrix = _matrix(part.column("vector"))
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                for table in range(tables):
                    axes = nearest_axes(matrix, table, probes)
                    rows = part.take(pa.array(np.repeat(np.arange(len(axes)), axes.shape[1])))
                    bucket = pa.array(axes.reshape(-1) + table * 2 * (1 << max(1, (matrix.shape[1] - 1).bit_length())), pa.int64())
                    yield pa.record_batch([bucket, *rows.columns], names=["bucket", *rows.schema.names])

    return vectors.mapInArrow(look_up, "bucket long, vec_id long, dimensions int, vector array<double>")


def _best(query: np.ndarray, found: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Indices of the best ``most`` rows of each query: higher score, then smaller vec_id."""
    order = np.lexsort((found, -score, query))
    first = np.flatnonzero(np.append(True, np.diff(query[order]) != 0))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < most]


def _scored(most: int):
    def score(queries: pa.Table, base: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and base.num_rows:
            ids = base.column("vec_id").to_numpy()
            matrix = _matrix(base.column("vector").combine_chunks())
            for start in range(0, queries.num_rows, 256):
                part = queries.slice(start, 256)
                asked = part.column("vec_id").to_numpy()
                scores = np.einsum("ik,jk->ij", _matrix(part.column("vector").combine_chunks()), matrix)
                scores[asked[:, None] == ids[None, :]] = -np.inf
                # Ties at the cut stay in, so that the smaller vec_id can win.
                cut = np.partition(scores, -min(most, len(ids)), axis=1)[:, -min(most, len(ids))]
                row, column = np.nonzero((scores >= cut[:, None]) & np.isfinite(scores))
                keep = _best(asked[row], ids[column], scores[row, column], most)
                out.append((asked[row][keep], ids[column][keep], scores[row, column][keep]))
        merged = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), merged)))

    return score


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` rows of each query with their rank from 1."""
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def _scored_with_all(queries: DataFrame, n_queries: int, base: DataFrame, n_base: int, most: int) -> DataFrame:
    """Score each query with every base vector; both sides are dealt out, so that no group grows with the input."""
    parts, blocks = (max(1, -(-n // BLOCK_ROWS)) for n in (n_queries, n_base))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = queries.withColumn("part", own(parts)).withColumn("block", every(blocks))
    base = base.withColumn("block", own(blocks)).withColumn("part", every(parts))
    key = ("dimensions", "part", "block")
    return queries.groupBy(*key).cogroup(base.groupBy(*key)).applyInArrow(_scored(most), "query_id long, vec_id long, score double")


def nearest_neighbours(
    embeddings: DataFrame, every: int = 20, most: int = NEIGHBOURS, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``most`` others with the largest inner product.

    Returns query_id, rank from 1, vec_id and score, in double precision on the vectors as given;
    ties go to the smaller vec_id. Vectors that are null, zero, or hold a null or non-finite
    component take no part, nor do rows without an id; vectors meet only those of their own number
    of dimensions. Of repeated rows one counts. Copies of one vector are represented in the index
    by as many of the smallest ids as an answer can hold, so a crowd of copies costs one entry.
    An answer has fewer than ``most`` rows only if there are no more vectors to compare with.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    vectors = embeddings.filter("vec_id is not null and embedding is not null").filter(usable)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.size("embedding").alias("dimensions"), vector.alias("vector")).distinct()
    vectors = staged(vectors, "vectors")
    of_copies = Window.partitionBy("vector").orderBy("vec_id")
    base = vectors.withColumn("copy", F.row_number().over(of_copies)).filter(F.col("copy") <= most + 1).drop("copy")
    base = staged(base, "base-vectors")
    n_base = base.count()
    blocks = F.greatest(F.lit(1), F.ceil(F.lit(n_base / BLOCK_ROWS / 16))).cast("int")
    indexed = _bucketed(base, tables, 1).withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
    queries = vectors.filter(F.col("vec_id") % every == 0)
    probing = _bucketed(queries, tables, probes).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    key = ("dimensions", "bucket", "block")
    found = probing.groupBy(*key).cogroup(indexed.groupBy(*key)).applyInArrow(_scored(most), "query_id long, vec_id long, score double")
    ranked = staged(_ranked(found, most), "neighbours")

    full = ranked.filter(F.col("rank") == most).select("query_id")
    short = staged(queries.join(full, F.col("vec_id") == F.col("query_id"), "left_anti"), "short-queries")
    n_short = short.count()
    if not n_short:
        return ranked
    return ranked.join(full, "query_id", "left_semi").union(_ranked(_scored_with_all(short, n_short, base, n_base, most), most))
