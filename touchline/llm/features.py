"""Numbers that describe the writing of whole texts, and bounded samples of them for training."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from touchline.llm.words import small_batches, text_bytes, words_of


def writing_features(texts: pa.Array) -> np.ndarray:
    """Per text: the share of each ASCII character, and how its words repeat and are built."""
    data, offsets = text_bytes(texts)
    rows, sizes = len(texts), np.diff(offsets)
    row = np.repeat(np.arange(rows), sizes)
    shares = np.bincount(row * 128 + np.minimum(data, 127), minlength=rows * 128).reshape(rows, 128) / np.maximum(sizes, 1)[:, None]

    words = words_of(texts)
    n = np.diff(words.bounds)
    own = np.repeat(np.arange(rows), n)
    order = np.lexsort((words.hashes, own))
    new = np.append(True, (np.diff(words.hashes[order].view(np.int64)) != 0) | (np.diff(own[order]) != 0))[: len(order)]
    distinct = np.bincount(own[order][new], minlength=rows)
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (own[1:] == own[:-1])) if len(own) else own
    letters = np.isin(data, np.frombuffer(b"%&$*#!|@^~=+<>{}[]\\_", dtype=np.uint8))
    marked = letters[np.maximum(words.ends - 1, 0)] if len(own) else np.zeros(0, bool)
    upper = ((data[words.starts] >= 65) & (data[words.starts] <= 90)) if len(own) else marked
    per_word = [np.bincount(own[again], minlength=rows), np.bincount(own, marked, rows), np.bincount(own, upper, rows), distinct]
    per_word = np.stack(per_word, axis=1) / np.maximum(n, 1)[:, None]
    length = np.stack([np.log1p(n) / 10, np.log1p(sizes / np.maximum(n, 1)) / 3, n == 0], axis=1)
    return np.concatenate([np.sqrt(shares), per_word, np.sqrt(per_word), length], axis=1)


def sampled(docs: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows with the smallest hashes of doc_id, or all if there are fewer."""
    n = docs.count()
    if n <= most:
        return docs
    # A second hash divides each millionth further, so that a small share of a large table is not rounded to nothing.
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) * (1 << 40) + F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("finer")), 24)
    return docs.filter(place < (1_000_000 << 40) * most // n)


def gathered(docs: DataFrame, columns: list[str], features: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The features and the other ``columns`` of a bounded sample, as two matrices."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [row.astype("<f4").tobytes() for row in features(batch.column("text"))]
            yield pa.record_batch([pa.array(found, pa.binary()), *(batch.column(c).cast(pa.float64()) for c in columns)], names=["features", *columns])

    schema = ", ".join(["features binary", *(f"{c} double" for c in columns)])
    rows = docs.select(F.col("text").cast("string"), *(F.col(c).cast("double").alias(c) for c in columns)).mapInArrow(describe, schema).collect()
    return np.array([np.frombuffer(r[0], dtype="<f4") for r in rows], dtype=np.float64), np.array([r[1:] for r in rows], dtype=np.float64)


def with_scores(docs: DataFrame, score: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """Add ``score``, the function's value for each whole text, to all columns of ``docs``."""
    names = [c for c in docs.columns if c != "score"]
    docs = docs.select(*names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.record_batch([*batch.columns, pa.array(score(batch.column("text")), pa.float64())], names=[*names, "score"])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
