"""Ranked lexical search: the documents that match each question best, exactly.

Documents become sparse vectors over the terms of the questions, weighted by rarity, frequency and
length. Each task keeps its documents in ball trees, block by block, and carries the best answers from
one block to the next; what the tasks found is then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.ball_tree import BallTree, Best, Vectors
from touchline.llm.running import with_running_sums
from touchline.llm.staging import staged
from touchline.llm.words import PUNCTUATION, small_batches, words_of

ANSWERS = 50
#: Documents in one ball tree.
BLOCK_ROWS = 4096
#: Terms of the questions that are answered in one pass over the vectors, by 8 bytes each.
PASS_TERMS = 1 << 16
#: Tasks whose answers are ranked together before all are.
RANKED_TASKS = 256
_NO_ID = np.iinfo(np.int64).max


def _question_terms(questions: DataFrame) -> DataFrame:
    """Each distinct question with the sorted hashes of its terms."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = words_of(batch.column("text"), fold_case=True, gaps=PUNCTUATION)
            terms = [np.unique(words.hashes[a:b].view(np.int64)) for a, b in zip(words.bounds, words.bounds[1:])]
            yield pa.record_batch([batch.column("item_id"), batch.column("text"), pa.array(terms, pa.list_(pa.int64()))], names=["item_id", "text", "terms"])

    distinct = questions.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    return distinct.mapInArrow(split, "item_id long, text string, terms array<long>").filter("size(terms) > 0").withColumn("all", F.lit(0))


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: doc_id, n (its terms with repeats), terms (indices in the sorted ``vocabulary``) and counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = words_of(batch.column("text"), fold_case=True, gaps=PUNCTUATION)
            n = np.diff(words.bounds)
            hashes = words.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            places, counts = np.unique((np.repeat(np.arange(len(n)), n) * len(vocabulary) + at)[known], return_counts=True)
            bounds = pa.array(np.searchsorted(places, np.arange(len(n) + 1) * len(vocabulary)), pa.int32())
            terms = pa.ListArray.from_arrays(bounds, pa.array(places % len(vocabulary), pa.int32()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), terms, pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))], names=["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _impacts(batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int) -> Vectors:
    """What each term adds to a document's score, for the documents in which any adds something."""
    ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
    lengths = batch.column("terms").value_lengths().to_numpy()
    terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
    norm = 50 + 50 * batch.column("n").to_numpy() * documents // total
    values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(norm, lengths)))
    row = np.repeat(np.arange(len(ids)), lengths)[values > 0]
    used, first = np.unique(row, return_index=True)
    return Vectors(ids[used], np.append(first, len(row)), terms[values > 0], values[values > 0])


def _blocks(parts: Iterator[Vectors]) -> Iterator[Vectors]:
    """Join small batches to blocks of about ``BLOCK_ROWS`` rows."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part.ids)
        if rows >= BLOCK_ROWS:
            yield _joined(held)
            held, rows = [], 0
    if rows:
        yield _joined(held)


def _joined(parts: list[Vectors]) -> Vectors:
    lengths = np.concatenate([np.diff(p.starts) for p in parts])
    return Vectors(np.concatenate([p.ids for p in parts]), np.append(0, np.cumsum(lengths)), np.concatenate([p.terms for p in parts]), np.concatenate([p.values for p in parts]))


def _answers(vectors: DataFrame, questions: list[np.ndarray], weights: np.ndarray, documents: int, total: int, most: int) -> DataFrame:
    """The best documents of every task for each question: question, doc_id, score, task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in questions]
        mask = np.zeros(len(weights), np.int64)
        for block in _blocks(_impacts(b, weights, documents, total) for b in batches if b.num_rows):
            tree = BallTree(block, len(weights))
            for question, own in zip(questions, best):
                mask[question] = 1
                tree.search(question, mask, own)
                mask[question] = 0
        for i, own in enumerate(best):
            if len(own.ids):
                ids = pa.array(own.ids, pa.int64(), mask=own.ids == _NO_ID)
                yield pa.record_batch([pa.array(np.full(len(ids), i), pa.int32()), ids, pa.array(own.scores, pa.int64())], names=["question", "doc_id", "score"])

    return vectors.mapInArrow(search, "question int, doc_id long, score long").withColumn("tasks", F.floor(F.spark_partition_id() / RANKED_TASKS))


def ranked_documents(docs: DataFrame, questions: DataFrame, most: int = ANSWERS) -> DataFrame:
    """The ``most`` documents with the highest score above 0 for each question: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A term adds
    its weight, which falls with the number of documents that hold it, times a share that rises with
    its count in the document and falls with the document's length; all of it in whole numbers. Equal
    scores are ranked by doc_id, nulls last. Null texts have no terms: such documents are not found and
    such questions not answered. Repeated documents are all ranked. Questions with the same item_id and
    text count once; with different texts each has a ranking of its own. Terms are told apart by hashes
    of 64 bits.
    """
    spark = docs.sparkSession
    asked = staged(_question_terms(questions), "question-terms")
    asked = with_running_sums(asked, ["all"], ["item_id", "text"], F.size("terms"))
    asked = staged(asked.select("item_id", "terms", F.floor(F.col("before") / PASS_TERMS).alias("turn")), "question-passes")
    found = []
    for (turn,) in sorted(asked.select("turn").distinct().collect()):
        # At most PASS_TERMS terms and those of one more question.
        own = asked.filter(F.col("turn") == turn).select("item_id", "terms").collect()
        vocabulary = np.unique(np.concatenate([np.array(q.terms, np.int64) for q in own]))
        vectors = staged(term_vectors(docs, vocabulary), "term-vectors")
        documents, total = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
        if not total:
            break
        weights = np.zeros(len(vocabulary), np.int64)
        for term, holders in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
        answers = _answers(vectors, [np.searchsorted(vocabulary, np.array(q.terms, np.int64)) for q in own], weights, documents, total, most)
        for group in (["question", "tasks"], ["question"]):
            order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            answers = answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
        names = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(own)], "question int, item_id long")
        found.append(answers.join(F.broadcast(names), "question").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
