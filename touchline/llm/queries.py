"""The operators of this package applied to the tables of a data folder, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.curriculum import curriculum
from touchline.llm.decontamination import contamination, contamination_digest
from touchline.llm.encoding import vocabulary_path
from touchline.llm.line_dedup import without_repeated_chunks
from touchline.llm.merkle import document_manifest
from touchline.llm.neighbours import nearest_neighbours
from touchline.llm.ngram_jaccard import jaccard_components
from touchline.llm.packing import packed_sequences
from touchline.llm.quality import quality_scores
from touchline.llm.ranked_search import ranked_documents
from touchline.llm.sharding import reshard_documents
from touchline.llm.staging import read_table, staging_path
from touchline.llm.substring_dedup import kept_digest, without_repeats
from touchline.llm.token_counts import context_limits, length_histogram
from touchline.llm.toxicity import toxicity_scores


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded lengths of all documents, each with the totals it gives as a context limit."""
    return context_limits(length_histogram(read_table(spark, data_dir, "documents"), vocabulary_path()))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into as few sequences of 1024 tokens as possible."""
    return packed_sequences(read_table(spark, data_dir, "documents"), vocabulary_path())


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates: documents linked by a similarity of 0.85 on sets of four words."""
    return jaccard_components(read_table(spark, data_dir, "documents"), width=4, percent=85)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 35 and more words that occur elsewhere too."""
    return kept_digest(without_repeats(read_table(spark, data_dir, "documents")))


def minimum_cost_resharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents moved to 16 shards of equal bytes, with the fewest bytes moved; their places there."""
    return reshard_documents(read_table(spark, data_dir, "documents"), staging_path(spark, "document-shards"))


def cross_polytope_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that quote ten consecutive words of a benchmark item, and how much they quote."""
    return contamination_digest(contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier document or place has already."""
    return without_repeated_chunks(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of all documents, learned from those that are labelled good."""
    scored = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of all documents, learned from labelled ones."""
    scored = toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def ranked_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by the words that they share."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hash for all documents, and the proof of each, tried on some with a changed text."""
    return document_manifest(read_table(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a training mix of one and a half times the corpus takes of each document, and when."""
    return curriculum(read_table(spark, data_dir, "documents"))
