"""Every stage of the corpus pipeline on a small made-up corpus: what goes, what stays, and all columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# Names that operators use for columns of their own.
EXTRA = ("id", "digest", "n_hit", "items", "removed", "score", "predicted", "n_lines", "others", "hash")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    item = text(30)
    texts = [text(80) for _ in range(60)]
    texts += [texts[0] + " more", f"{text(20)} {item} {text(20)}", *(f"{text(30)}\nshared one\nshared two\n{text(30)}" for _ in range(2)), None, ""]
    # Rejected by the quality classifier: junk, of which some is labelled.
    junk = [" ".join(["$$$ ### !!!"] * rng.randint(10, 40)) for _ in range(40)]
    rows = [(i, t, "en", "web", len(t or ""), *(f"{c}{i}" for c in EXTRA)) for i, t in enumerate(texts + junk)]
    path = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i < len(texts)), 0) for i in range(len(rows)) if i < 50 or i >= len(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("stage, gone", [(1, {63: "cut"}), (2, {60}), (3, {61})], ids=["lines", "near duplicates", "benchmark"])
def test_stage_keeps_columns_and_clean_documents(spark, folder, stage, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 64")
    before = {r.doc_id: r for r in docs.collect()}
    after = {r.doc_id: r for r in corpus_pipeline.STAGES[stage][1](spark, docs, folder).collect()}
    if isinstance(gone, dict):
        # Of the two documents that share two lines, the later one loses them.
        assert "shared" not in after[63].text and after[63].n_chars == len(after[63].text)
        assert after[63].id == "id63" and set(after) == set(before)
    else:
        assert set(before) - set(after) == gone
    assert all(after[i] == before[i] for i in after if i not in gone)


def test_quality_stage_rejects_junk(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.STAGES[0][1](spark, docs, folder).collect()}
    assert sum(i >= 66 for i in kept) <= 2 and sum(i < 60 for i in kept) >= 57
    assert all(r.score == f"score{i}" and r.predicted == f"predicted{i}" for i, r in kept.items())


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert not ids & {60, 61} and len(ids & {*range(60)}) >= 57
