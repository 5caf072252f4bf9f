"""Toxicity classifier: a support vector machine on a gap-weighted subsequence kernel.

The kernel counts the common subsequences of two words, each worth less the more characters it
spans, so an insult with inserted, repeated or separated letters stays close to the plain one.
Landmarks, words typical of toxic training sentences, span the kernel's feature space (Nyström).
A sentence is described by its words that are nearest to the landmarks. The machine learns from the
sentences of toxic texts that have a landmark and from the worst sentence of each other text, picked
anew as it learns; a document scores as its worst sentence.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.features import sampled, with_scores
from touchline.llm.words import Words, words_of

#: Most labelled documents, toxic and other ones each, that a model is fitted on.
SAMPLE = 2_000
LANDMARKS = 24
ORDER = 3
DECAY = 0.7
#: Similarities below this are taken as none; words that lack a landmark's letters have none.
FLOOR = 0.69
LONGEST = 32
#: Stands before the first letter, so that a word resembles another less from its middle on.
START = bytes([27])

#: Letter (1 to 26) that each byte stands for; digits and signs that are written for letters count.
LETTERS = np.zeros(256, dtype=np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(1, 27)
for sign, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}.items():
    LETTERS[ord(sign)] = ord(letter) - 96


def subsequence_kernel(words: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Weighted common subsequences of ``ORDER`` letters of each row (padded with 0) and ``other``."""
    rows, length = words.shape
    inner = np.ones((rows, length + 1, len(other) + 1))
    equal = (words[:, :, None] == other[None, None, :]) & (words[:, :, None] > 0)
    for _ in range(ORDER - 1):
        following = np.zeros_like(inner)
        run = np.zeros((rows, len(other) + 1))
        for i in range(length):
            run[:] = 0
            for j in range(len(other)):
                run[:, j + 1] = DECAY * run[:, j] + DECAY**2 * equal[:, i, j] * inner[:, i, j]
            following[:, i + 1] = DECAY * following[:, i] + run
        inner = following
    return DECAY**2 * (equal * inner[:, :-1, :-1]).sum(axis=(1, 2))


def _coded(word: str) -> np.ndarray:
    codes = LETTERS[np.frombuffer(word.encode(), dtype=np.uint8)]
    return codes[codes > 0]


def _units(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the words; letters that stand alone in a row are one word."""
    alone = words.ends - words.starts == 1
    first = np.zeros(len(alone), dtype=bool)
    first[words.bounds[:-1][words.bounds[:-1] < len(alone)]] = True
    joined = np.append(False, alone[1:] & alone[:-1])[: len(alone)] & ~first
    start = np.flatnonzero(~joined)
    return words.starts[start], words.ends[np.append(start[1:], len(alone)) - 1] if len(start) else words.ends


def similarities(texts: pa.Array, landmarks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words of the texts resemble landmarks: sentence number, landmark and similarity, and
    for each sentence its text. Long words are compared in overlapping parts, never cut short."""
    words = words_of(texts)
    starts, ends = _units(words)
    offsets = np.append(words.starts, len(words.data))[words.bounds]
    stops = np.isin(words.data, np.frombuffer(b".!?\n", dtype=np.uint8))
    sentence = np.append(0, np.cumsum(stops[:-1]))[starts] if len(starts) else starts
    text = np.searchsorted(offsets[1:], starts, side="right")
    sentence = np.unique(sentence * (len(texts) + 1) + text, return_inverse=True)[1] if len(starts) else starts
    owner = np.zeros(int(sentence.max()) + 1 if len(starts) else 0, dtype=np.int64)
    owner[sentence] = text
    codes = LETTERS[words.data]
    bits = np.where(codes > 0, np.int64(1) << codes.astype(np.int64), 0)
    masks = np.bitwise_or.reduceat(np.append(bits, 0), np.column_stack([starts, ends]).reshape(-1))[::2] if len(starts) else starts
    found = []
    for number, landmark in enumerate(landmarks):
        need = int(np.bitwise_or.reduce(np.int64(1) << landmark[1:].astype(np.int64)))
        near = np.flatnonzero((masks & need) == need)
        parts, of = [], []
        for k in near.tolist():
            letters = codes[starts[k] : ends[k]]
            letters = letters[letters > 0]
            for begin in range(0, max(1, len(letters) - LONGEST // 2), LONGEST // 2):
                parts.append((b"" if begin else START) + letters[begin : begin + LONGEST].tobytes())
                of.append(k)
        if not parts:
            continue
        distinct, back = np.unique(np.array(parts, dtype=object), return_inverse=True)
        value = np.zeros(len(distinct))
        sizes = np.array([len(p) for p in distinct])
        for low, high in ((0, 8), (8, 16), (16, LONGEST + 1)):
            group = np.flatnonzero((sizes > low) & (sizes <= high))
            for some in np.array_split(group, max(1, len(group) // 2048)):
                padded = np.frombuffer(b"".join(distinct[i].ljust(high, b"\0") for i in some), dtype=np.uint8).reshape(-1, high)
                value[some] = subsequence_kernel(padded, landmark)
        value = np.minimum(value / subsequence_kernel(landmark[None, :], landmark)[0], 1.0)[back]
        keep = value >= FLOOR
        found.append((sentence[np.array(of)[keep]], np.full(keep.sum(), number), value[keep]))
    merged = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return np.column_stack(merged[:2]).astype(np.int64), merged[2], owner


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: list[np.ndarray]
    projection: np.ndarray
    weights: np.ndarray
    slope: float

    def sentences(self, texts: pa.Array, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Feature vectors of the sentences that resemble (or have) any landmark, and their texts."""
        pairs, values, owner = similarities(texts, self.landmarks)
        if exact:
            kept = np.isin(pairs[:, 0], pairs[values > 0.999, 0])
            pairs, values = pairs[kept], values[kept]
        rows, back = np.unique(pairs[:, 0], return_inverse=True)
        nearest = np.zeros((len(rows), len(self.landmarks)))
        np.maximum.at(nearest, (back, pairs[:, 1]), values)
        return np.column_stack([nearest @ self.projection, np.ones(len(rows))]), owner[rows]

    def score(self, texts: pa.Array) -> np.ndarray:
        features, owner = self.sentences(texts)
        worst = np.full(len(texts), self.weights[-1])
        np.maximum.at(worst, owner, features @ self.weights)
        return 1 / (1 + np.exp(-np.clip(self.slope * worst, -30, 30)))


def _stems(text: str) -> set[bytes]:
    coded = {_coded(word).tobytes() for word in text.split()}
    return {word[:size] for word in coded for size in range(4, min(len(word), LONGEST // 2) + 1)}


def typical_words(toxic: list[str], other: list[str], most: int = LANDMARKS) -> list[np.ndarray]:
    """The words and word stems that tell toxic texts best from others, by likelihood ratio.

    Texts count less with each word chosen from them, so that copies of one text do not fill the
    list. Of a word and its own beginnings only the most telling one is taken.
    """
    inside, outside = [_stems(text) for text in toxic], Counter(stem for text in other for stem in _stems(text))
    n, m = len(toxic), max(1, len(other))

    def gain(a: float, b: int) -> float:
        both = (a + b) / (n + m)
        return a * np.log(a / n / both) + b * np.log(max(b, 1e-9) / m / both) if a * m > 50 * b * n else 0.0

    total = Counter(stem for text in inside for stem in text)
    likely = sorted(((gain(a, outside[w]), len(w), w) for w, a in total.items() if a > 2), reverse=True)[:4000]
    held = {w: [i for i, text in enumerate(inside) if w in text] for value, _, w in likely if value > 0}
    weight, chosen = np.ones(n), []
    while held and len(chosen) < most:
        value, _, word = max((gain(weight[texts].sum(), outside[w]), len(w), w) for w, texts in held.items())
        if value <= 5 + n / 25:
            break
        chosen.append(word)
        weight[held[word]] *= 0.7
        held = {w: texts for w, texts in held.items() if not (w.startswith(word) or word.startswith(w))}
    return [np.frombuffer(START + w, dtype=np.uint8) for w in chosen]


def fit_toxicity(toxic: list[str], other: list[str]) -> ToxicityModel | None:
    """Train on whole labelled texts; None without toxic texts that have words in common."""
    landmarks = typical_words(toxic, other)
    if not landmarks:
        return None
    size = max(map(len, landmarks))
    padded = np.stack([np.pad(x, (0, size - len(x))) for x in landmarks])
    kernel = np.stack([subsequence_kernel(padded, x) / subsequence_kernel(x[None, :], x)[0] for x in landmarks])
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    projection = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.05))) @ vectors.T
    model = ToxicityModel(landmarks, projection, np.zeros(len(landmarks) + 1), 1.0)
    bad, _ = model.sentences(pa.array(toxic, pa.string()), exact=True)
    features, owner = model.sentences(pa.array(other, pa.string()))
    weights = np.append(projection.sum(axis=0), -0.5)
    for _ in range(8):
        # Every sentence of a toxic text that has a landmark counts, and the worst one of each other.
        good = np.zeros((len(other), len(weights)))
        good[:, -1] = 1
        order = np.argsort(features @ weights, kind="stable")
        good[owner[order]] = features[order]
        for _ in range(300):
            short = np.maximum(0, 1 - bad @ weights)
            over = np.maximum(0, 1 + good @ weights)
            slope = bad.T @ short / len(bad) - (good.T @ over / len(good) if len(good) else 0)
            weights = weights + 0.2 * (slope - 1e-3 * np.append(weights[:-1], 0))
    return ToxicityModel(landmarks, projection, weights, 3.0)


def held_out() -> Column:
    """Rows whose labels no model may see."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add ``held_out``, ``score`` (0 to 1, higher for more toxic) and ``predicted`` to every document.

    At most about ``sample`` documents of each label, held-out ones excepted, are gathered for
    training. Null and empty texts score like texts without insults. Without toxic training texts
    all scores are 0. Repeated rows get equal scores. ``docs`` keeps its other columns.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    marked = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter(~held_out())
    chosen = [sampled(marked.filter(F.col("toxic") == kind), sample) for kind in (0, 1)]
    known = docs.filter("text is not null").select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id").select("toxic", "text").collect()
    texts = [sorted(r.text for r in known if r.toxic == kind) for kind in (1, 0)]
    model = fit_toxicity(*texts) if texts[0] else None
    scored = with_scores(docs, model.score if model else lambda found: np.zeros(len(found)))
    return scored.withColumn("held_out", held_out()).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
