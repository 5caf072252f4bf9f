"""Ranked search, the Merkle manifest and source mixing against plain Python on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from touchline.llm import ball_tree, ranked_search
from touchline.llm.curriculum import curriculum, in_training_order
from touchline.llm.merkle import document_manifest
from touchline.llm.ranked_search import ranked_documents
from touchline.llm.running import with_running_sums
from touchline.llm.staging import staged

# ``place``, ``size``, ``value`` and ``tree`` clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, place string, size string, value int, tree int"


def _fold(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def _rows() -> list[tuple]:
    """Invented documents: a hot source, near and exact copies, nulls in every column, a repeated row."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeÉß1", k=rng.randint(1, 4))) for _ in range(120)]
    rows = []
    for i in range(330):
        text = " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 30, 200])))
        source = "hot" if i % 3 else rng.choice(["a", "b", "é", "z", "", None])
        rows.append((i, text.capitalize() if i % 2 else text, source, "en", len(text)))
    copy = rows[4][1]
    rows += [(1000 + i, copy, "hot", None, None) for i in range(120)]
    rows += [(2000, None, "hot", "de", 0), (2001, "", "lone", "de", 0), (2002, " \t\n", None, None, None), (None, "a b", "a", "en", 3), (None, None, None, None, None)]
    rows += [rows[0], (3000, "word-word; WORD " * 3000, "long", "en", 1)]
    return [(*row, "x", "x", 1, 1) for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


def test_running_sums_over_ranges(spark):
    rng = random.Random(1)
    values = [(rng.choice("aab"), i, rng.randint(0, 9)) for i in range(500)]
    rows = staged(spark.createDataFrame(values, "g string, i long, v long").repartition(7), "values")
    found = {r.i: (r.before, r.total) for r in with_running_sums(rows, ["g"], ["i"], rows.v).collect()}
    for g, i, _ in values:
        own = [(j, v) for h, j, v in values if h == g]
        assert found[i] == (sum(v for j, v in own if j < i), sum(v for _, v in own))


def _best_by_brute_force(texts, question: str, most: int) -> list[tuple]:
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _fold(text or ""))
    counts = [(i, Counter(split(text))) for i, text in texts]
    documents, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    scores = []
    for i, c in counts:
        norm = 50 + 50 * sum(c.values()) * documents // total
        score = sum(
            math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
            for t in {*split(question)} & {*c}
        )
        scores += [(-score, i is None, i or 0)] * (score > 0)
    return [(rank, None if null else i, -score) for rank, (score, null, i) in enumerate(sorted(scores)[:most], 1)]


@pytest.mark.parametrize("terms_in_a_pass", [ranked_search.PASS_TERMS, 8])
def test_ranked_search_matches_brute_force(spark, docs, monkeypatch, terms_in_a_pass):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", terms_in_a_pass)
    texts = [(r[0], r[1]) for r in _rows()]
    asked = {1: texts[4][1], 2: texts[7][1] + " unknown", 3: "WORD", 4: None, 5: "?!", 6: "absent", 7: " ".join(t for _, t in texts[:40])}
    questions = spark.createDataFrame([*asked.items(), (3, "WORD")], "item_id long, text string")
    found: dict[int, list] = {}
    for r in ranked_documents(docs, questions, most=20).collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    for item, question in asked.items():
        assert sorted(found.get(item, [])) == _best_by_brute_force(texts, question or "", 20)


def test_ball_tree_leaves_far_balls_closed():
    rng = np.random.default_rng(2)
    # Ten separate groups of near copies, each with terms of its own.
    rows = [np.arange(30) + 40 * (i % 10) for i in range(2000)]
    vectors = ball_tree.Vectors(np.arange(2000), np.arange(0, 60_001, 30), np.concatenate(rows), rng.integers(900, 1000, 60_000))
    tree = ball_tree.BallTree(vectors, 400)
    question = np.arange(80, 110)
    mask = np.isin(np.arange(400), question).astype(np.int64)
    best = ball_tree.Best(5)
    opened = tree.search(question, mask, best)
    scores = vectors.dot(mask)
    want = np.lexsort((vectors.ids, -scores))[:5]
    assert best.ids.tolist() == want.tolist() and best.scores.tolist() == scores[want].tolist()
    assert opened < len(tree.radii) / 3


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def _leaf(row: tuple, text: str | None) -> str:
    i, _, source, lang, n_chars = row[:5]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return _sha("".join(map(field, (i, source, lang, n_chars, text))))


def _tree(hashes: list[str], arity: int) -> tuple[str, list[list]]:
    """The root, and for each leaf its (slot, run) on every level."""
    paths, at = [[] for _ in hashes], [*range(len(hashes))]
    while len(hashes) > 1:
        for i, own in enumerate(at):
            start = own // arity * arity
            paths[i].append((own - start, hashes[start : start + arity]))
            at[i] = own // arity
        hashes = [_sha("".join(hashes[i : i + arity])) for i in range(0, len(hashes), arity)]
    return hashes[0], paths


@pytest.mark.parametrize("arity", [16, 2])
def test_manifest_matches_a_plain_tree(docs, arity):
    rows = _rows()
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[2] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[1]))) for s in sources}
    trees = {s: _tree([_leaf(r, r[1]) for r in own[s]], arity) for s in sources}
    root, upper = _tree([trees[s][0] for s in sources], arity)
    want = []
    for s, above in zip(sources, upper):
        subroot, paths = trees[s]
        for row, path in zip(own[s], paths):
            changed = row[0] is not None and row[1] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            tried = _leaf(row, _fold(row[1]) if changed else row[1])
            for slot, run in path + above:
                tried = _sha("".join([*run[:slot], tried, *run[slot + 1 :]]))
            proof = _sha("".join("".join([*run[:slot], *run[slot + 1 :]]) for slot, run in path + above))
            want.append((row[0], _leaf(row, row[1]), subroot, root, proof, tried, tried == root))
    assert Counter(map(tuple, document_manifest(docs, arity).collect())) == Counter(want)
    assert {False, True} == {w[-1] for w in want}


def test_mix_meets_every_target(docs):
    rows = curriculum(docs).collect()
    assert len(rows) == len(_rows())
    sizes = Counter()
    for row in _rows():
        sizes[row[2]] += len(re.findall(rb"[^\x20\x09-\x0D]+", (row[1] or "").encode()))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, [3, 1, 2] * len(order)))
    # Water filling by bisection: the level at which all shares together are half as much again as the corpus.
    low, high = 0.0, 2.0 * sum(sizes.values())
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(weight[s] * level, 2 * sizes[s]) for s in order) < 1.5 * sum(sizes.values()) else (low, level)
    for s in order:
        own = [r for r in rows if r.source == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert all(math.isclose(r.target, min(weight[s] * level, 2 * sizes[s]), abs_tol=1e-6) for r in own)
        assert sum(r.taken for r in own) == round(own[0].target)
    assert all(0 <= r.taken <= 2 * r.size and len(r.positions) <= 2 and all(0 <= p <= 1 for p in r.positions) for r in rows)
    again = curriculum(docs.repartition(3)).collect()
    assert Counter(map(str, again)) == Counter(map(str, rows))


def test_mix_follows_the_schedule(spark):
    rows = [(i, f"w{i} " * 10, "ab"[i % 2], "x", "x") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position string, id string")
    mixed = curriculum(docs, schedules=((2.0, 0.0), (0.0, 2.0)), share=1.0)
    order = in_training_order(docs, mixed).collect()
    assert [r.position for r in order] == sorted(r.position for r in order) and len(order) == 2000
    assert all(r.text == rows[r.doc_id][1] for r in order)
    # One source fades out while the other fades in: at the start and the end a quarter covers 7/16 of one.
    early = Counter(rows[r.doc_id][2] for r in order if r.position < 0.25)
    late = Counter(rows[r.doc_id][2] for r in order if r.position >= 0.75)
    assert abs(early["a"] - 437.5) < 2 and abs(early["b"] - 62.5) < 2 and abs(late["b"] - 437.5) < 2


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    questions = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_documents(none, questions).count() == ranked_documents(docs, questions.limit(0)).count() == 0
    assert document_manifest(none).count() == curriculum(none).count() == 0
