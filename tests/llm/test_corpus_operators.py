"""Corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm.decontamination import contamination, contamination_digest, benchmark_windows, phrase_matches, positional_index
from touchline.llm.encoding import vocabulary_path
from touchline.llm.features import sampled
from touchline.llm.line_dedup import without_repeated_chunks
from touchline.llm.neighbours import nearest_neighbours
from touchline.llm.ngram_jaccard import jaccard_components
from touchline.llm.packing import packed_sequences, packing_plan
from touchline.llm.places import keyed
from touchline.llm.quality import quality_scores
from touchline.llm.sharding import cheapest_transfers, document_shards, reshard_documents
from touchline.llm.substring_dedup import WIDTH, kept_digest, without_repeats
from touchline.llm.token_counts import context_limits, length_histogram
from touchline.llm.toxicity import toxicity_scores

# ``score`` and ``id`` clash with names that operators use themselves.
SCHEMA = "doc_id long, text string, score string, id int"


def _texts() -> list[str | None]:
    """Invented word sequences: random ones, near and exact copies, shared passages, runs, odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = text(120), text(60)
    near = []
    for _ in range(12):
        words = base.split()
        words[rng.randrange(len(words))] = "zz" + str(rng.randrange(99))
        near.append("\t".join(words))
    long = text(4000)
    return [base, *near, base.upper(), None, "", " \n", "one", "one", "One", "two words", *(text(30) + "\n" + passage + " " + text(20) for _ in range(5)),
            "again " * 90, "again and " * 50, text(500), long, long[: len(long) // 2], "a\x1cb　c <x>"]


def _docs(spark, texts=None):
    texts = _texts() if texts is None else texts
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def test_jaccard_components_match_brute_force(spark):
    texts = _texts()
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(len(words) - 3)} if len(words) > 3 else {tuple(words)} - {()})
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(_docs(spark)).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert len(set(component)) < len(texts) - 10


def test_crowds_of_near_copies_match_brute_force(spark):
    # Made-up crowds: copies of two related texts, each with some words of its own, so that many pairs just miss the threshold.
    rng = random.Random(8)
    vocabulary = [f"v{i}" for i in range(80)]
    base = rng.choices(vocabulary, k=150)
    other = [*base[:100], *rng.choices(vocabulary, k=50)]
    texts = []
    for i in range(160):
        words = list(other if i % 2 else base)
        for at in rng.sample(range(len(words)), rng.randint(1, 5)):
            words[at] = rng.choice((f"own{i}", rng.choice(vocabulary)))
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in (t.split() for t in texts)]
    component = list(range(len(texts)))
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 85 * len(a | b)]
    for _ in texts:
        for i, j in linked:
            component[i] = component[j] = min(component[i], component[j])
    found = {r.doc_id: r.component_id for r in jaccard_components(_docs(spark, texts)).collect()}
    assert found == dict(enumerate(component))
    assert 2 < len(set(component)) < 120


def test_repeated_windows_match_brute_force(spark):
    texts = _texts()
    words = [(t or "").encode().split() for t in texts]
    seen: dict[tuple, int] = {}
    for w in words:
        for i in range(len(w) - WIDTH + 1):
            seen[tuple(w[i : i + WIDTH])] = seen.get(tuple(w[i : i + WIDTH]), 0) + 1
    expected = {}
    for n, w in enumerate(words):
        gone = {j for i in range(len(w) - WIDTH + 1) if seen[tuple(w[i : i + WIDTH])] > 1 for j in range(i, i + WIDTH)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        expected[n] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in kept_digest(without_repeats(_docs(spark))).collect()}
    assert found == expected
    assert expected[0][1] > 0 and any(n for _, n, _ in expected.values())


def test_contamination_finds_whole_and_short_items(spark):
    long = " ".join(f"w{i}" for i in range(15))
    items = spark.createDataFrame([(1, long), (2, "Solo!"), (3, None), (10, "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12"), (4, "É x")], "item_id long, text string")
    docs = _docs(spark, [f"a {long.upper()}; b", "w0 w1 w2 w3 w4 w5 w6 w7 w8", "SOLO solo.", None, "é x", "É-X", "w5 " * 20])
    rows = {r.doc_id: r for r in contamination_digest(contamination(docs, items)).collect()}
    sha = lambda *ids: hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert [(rows[i].n_words, rows[i].n_hit, rows[i].n_items) for i in range(7)] == [(17, 15, 2), (9, 0, 0), (2, 2, 1), (0, 0, 0), (2, 0, 0), (2, 2, 1), (20, 0, 0)]
    assert rows[0].items_sha256 == sha("1", "10") and rows[3].items_sha256 == sha()
    assert contamination(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_proximity_tolerates_inserted_words(spark):
    docs = keyed(_docs(spark, ["p q r s extra t u v w", "p q r s t u v w"]))
    windows = benchmark_windows(spark.createDataFrame([(1, "p q r"), (2, "s x t")], "item_id long, text string").limit(1))
    index = positional_index(docs, windows)
    assert phrase_matches(index, windows).count() == 2
    assert phrase_matches(index, windows, slack=1).count() >= 2


def test_line_chunks_leave_the_first_copy(spark):
    block = "\n".join(f"shared line {i}" for i in range(40))
    docs = _docs(spark, [block, "own line\n" + block + "\nlast line", None, "", "single", "single"])
    rows = {r.doc_id: r for r in without_repeated_chunks(docs).collect()}
    assert rows[0].text == block and rows[0].n_removed_lines == 0
    assert rows[1].n_removed_lines > 20 and rows[1].text.startswith("own line") and rows[1].text.endswith("last line")
    assert [rows[i].text for i in (2, 3, 4, 5)] == [None, "", "single", "single"]


def test_short_runs_of_lines_leave_different_texts(spark):
    own = lambda i, k: "\n".join(f"own {i} {k} {j}" for j in range(3))
    runs = {n: "\n".join(f"shared {n} {j}" for j in range(n)) for n in range(2, 9)}
    texts = [f"{own(i, 0)}\n{run}\n{own(i, 1)}" for i, run in enumerate([*runs.values()] * 3)]
    texts += ["same\nsame\nsame\nsame", "shared 2 0\nown line\nshared 2 1"]
    rows = {r.doc_id: r for r in without_repeated_chunks(_docs(spark, texts)).collect()}
    for i, n in enumerate([*runs] * 3):
        assert (rows[i].text, rows[i].n_removed_lines) == ((texts[i], 0) if i < len(runs) else (f"{own(i, 0)}\n{own(i, 1)}", n))
    assert [rows[i].text for i in (21, 22)] == ["same\nsame", texts[22]]


def test_headings_between_blank_lines_stay(spark):
    texts = [f"own text {i}\n\nReferences\n \nother text {i}\n\nshared a\n\nshared b\n\nend {i}" for i in range(3)]
    docs = spark.createDataFrame([(i, t, "r", "l") for i, t in enumerate(texts)], "doc_id long, text string, removed string, lines string")
    rows = {r.doc_id: r for r in without_repeated_chunks(docs).collect()}
    assert rows[0].text == texts[0] and all(r.removed == "r" and r.lines == "l" for r in rows.values())
    assert [rows[i].text for i in (1, 2)] == [f"own text {i}\n\nReferences\n \nother text {i}\n\n\nend {i}" for i in (1, 2)]


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(9)
    texts = ["\n".join(rng.choices(["a", "b", "c", "", " ", "d d", "é"], k=rng.randint(0, 9))) for _ in range(60)]
    seen: dict[str, tuple] = {}
    expected = []
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        full = [n for n, line in enumerate(lines) if line.strip()]
        for a, b in zip(full, full[1:]):
            first = seen.setdefault("\n".join(lines[a : b + 1]), (i, a, b))
            if first != (i, a, b):
                gone |= {*range(a + (first[0] == i and first[2] == a), b + 1)}
        expected.append("\n".join(line for n, line in enumerate(lines) if n not in gone))
    assert {r.doc_id: r.text for r in without_repeated_chunks(_docs(spark, texts)).collect()} == dict(enumerate(expected))


def test_packed_sequences_hold_all_tokens(spark):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    rows = packed_sequences(_docs(spark), vocabulary_path(), 64).collect()
    for i, text in enumerate(_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 64 for r in own[1:])
    used: dict[int, list] = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in used.values():
        ends = [0, *np.cumsum([length for _, length in sorted(spans)])]
        assert [offset for offset, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 64


def test_packing_plan_uses_exact_complements():
    plan = packing_plan({700: 5, 324: 3, 200: 2, 124: 2, 1024: 1}, 1024)
    assert sum(times for _, times in plan) == 6
    assert packing_plan({}, 1024) == []


def test_histogram_answers_every_limit(spark):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in _texts()]
    for r in context_limits(length_histogram(_docs(spark), vocabulary_path())).collect():
        assert r.documents == lengths.count(r.length)
        assert r.tokens_truncated_to == sum(min(n, r.length) for n in lengths)
        assert r.documents_over == sum(n > r.length for n in lengths)


def test_resharding_is_even_and_gapless(spark):
    assert sum(sent for i, j, sent in cheapest_transfers([10, 2, 0], [4, 4, 4]) if i != j) == 6
    rows = document_shards(_docs(spark, [f"text {i} " * (i % 7) for i in range(400)]), 3, 4).collect()
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(4)}
    sizes = [sum(r.size for r in own) for own in by_shard.values()]
    assert max(sizes) - min(sizes) < 4 * 70 and len(rows) == 400
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())


def test_rewritten_shards_hold_every_document_once(spark, scratch):
    # Made up: rows without id or text, one id for several texts, and whole rows that repeat.
    rows = [(i, f"text {i} " * (i % 7), "a") for i in range(200)] + [(None, "lost", "b"), (None, "lost", "b"), (None, None, "b"), (7, "other", "c"), (8, None, "c")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = reshard_documents(docs, f"{scratch}/shards", 3, 4).collect()
    written = spark.read.parquet(f"{scratch}/shards").collect()
    assert Counter((r.doc_id, r.text, r.source) for r in written) == Counter(rows)
    size = lambda text: len((text or "").encode()) + 1
    assert Counter((r.doc_id, size(r.text), r.shard, r.slot) for r in written) == Counter((r.doc_id, r.size, r.shard, r.slot) for r in places)


def test_neighbours_reach_nine_in_ten(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.9, 1.1, (600, 1))
    vectors[400:500] = vectors[400]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_neighbours(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 600, 20):
        scores = np.array([float(np.dot(vectors[q], v)) for v in vectors])
        best = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:20]
        hits += len(set(best) & {v for v, _ in found[q]})
        assert [s for _, s in found[q]] == sorted((s for _, s in found[q]), reverse=True)
    assert hits >= 0.9 * 20 * 30 and set(found) == set(range(0, 600, 20))


def test_neighbours_fill_every_answer(spark):
    rng = np.random.default_rng(4)
    few = rng.normal(size=(15, 64))
    # A crowd around one direction, and vectors that look away from it.
    crowd = np.concatenate([np.eye(32)[0] + rng.normal(size=(300, 32)) / 100, rng.normal(size=(40, 32)) - 3 * np.eye(32)[0]])
    for vectors in (few, crowd):
        found: dict[int, list] = {}
        table = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
        for r in nearest_neighbours(table, every=5).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
        assert set(found) == set(range(0, len(vectors), 5))
        assert all([rank for rank, _ in rows] == [*range(1, min(20, len(vectors) - 1) + 1)] for rows in found.values())
        if vectors is few:
            assert all([v for _, v in found[q]] == [int(i) for i in np.argsort(-(few @ few[q])) if i != q] for q in found)


def test_small_share_of_many_documents_is_sampled(spark):
    assert 5 <= sampled(spark.range(30_000_000).withColumnRenamed("id", "doc_id"), 20).count() <= 40


@pytest.mark.parametrize("scores, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_classifiers_on_held_out_labels(spark, data_root, scores, label):
    # About an eighth of the texts labelled toxic hold no insult that could be learned.
    least = {"toxic": 0.8, "quality": 0.9}[label]
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    scored = scores(read("documents"), read("labels")).join(read("labels"), "doc_id").filter("held_out").select("predicted", label).collect()
    for value in (0, 1):
        own = [r.predicted == value for r in scored if r[label] == value]
        assert sum(own) >= least * len(own)


@pytest.mark.parametrize("scores, schema", [(toxicity_scores, "doc_id long, toxic int"), (quality_scores, "doc_id long, quality int")])
def test_classifiers_without_labels(spark, scores, schema):
    rows = scores(_docs(spark), spark.createDataFrame([], schema)).collect()
    assert len(rows) == len(_texts()) and all(0 <= r.score <= 1 for r in rows)


def test_empty_tables_give_empty_results(spark):
    none = _docs(spark, ["x"]).limit(0)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for result in (jaccard_components(none), without_repeats(none), contamination(none, items), without_repeated_chunks(none),
                   packed_sequences(none, vocabulary_path()), context_limits(length_histogram(none, vocabulary_path())),
                   document_shards(none), nearest_neighbours(vectors)):
        assert result.count() == 0
