"""Corpus pipeline: from raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame. All but the last
return the columns of ``documents``; each stage's result is written and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import contamination
from touchline.llm.encoding import vocabulary_path
from touchline.llm.line_dedup import without_repeated_chunks
from touchline.llm.ngram_jaccard import jaccard_components
from touchline.llm.packing import packed_sequences
from touchline.llm.quality import quality_scores
from touchline.llm.staging import read_table, staged


def apart(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in one, ``others``, where no operator's names meet them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def together(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The given columns from rows of ``apart``, save those that ``changed`` states."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), **changed}
    return rows.select(*((own[c] if c in own else F.col("others")[c]).alias(c) for c in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality_scores(apart(docs), read_table(spark, data_dir, "labels"))
    return together(scored.filter("predicted = 1"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of equal runs of lines; a document that loses all its text goes."""
    cut = without_repeated_chunks(apart(docs)).filter("n_removed_lines = 0 or trim(text) != ''")
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))
    return together(cut, docs.columns, n_chars=n_chars)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Groups are linked by a similarity of 0.8 on sets of five words. Documents without doc_id stay;
    of several rows with one doc_id and text, one stays.
    """
    groups = jaccard_components(docs, width=5, percent=80)
    later = groups.filter("component_id != doc_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti")
    return kept.filter("doc_id is null").union(kept.filter("doc_id is not null").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that quote ten consecutive words of a benchmark item."""
    found = contamination(apart(docs), read_table(spark, data_dir, "benchmark"))
    return together(found.filter("n_hit = 0"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 1024 tokens."""
    return packed_sequences(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
