"""Removal of long word sequences that occur more than once, found by recompression.

Words are numbers, and rounds of renaming shorten the text: a short run of one symbol, and a pair
whose left and right symbols fall on the left and right side of the alphabet, become a new symbol.
Names are hashes of what they replace, so they agree over the whole corpus without an exchange.
What a round does to a symbol depends on its neighbours alone. Equal windows of ``WIDTH`` words
therefore have equal symbols inside, away from their ends, and choose the same symbol there, the
least, as their anchor. Only anchors are matched over the corpus; of those that match, each sends the
hashes of the windows around it to be compared. Every join shuffles, so disk grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.places import keyed, repeated
from touchline.llm.staging import staged
from touchline.llm.words import Words, mixed, small_batches, text_bytes, window_hashes, words_of

WIDTH = 35
#: Most words that a symbol may stand for after each round.
ROUNDS = (2, 3)
#: A round can change symbols next to a window's end, through a run or a pair that crosses it.
MARGIN = sum(2 * words - 1 for words in ROUNDS)
#: Places of a window where a symbol may begin that lies between the margins.
CHOICES = WIDTH - 2 * MARGIN - ROUNDS[-1] + 1
CONTEXT = WIDTH - CHOICES + 1

_PAIR = np.uint64(0x8CB92BA72F3D8DD7)
_SIDES = np.array([0xE7037ED1A0B428DB, 0x589965CC75374CC3], dtype=np.uint64)


def symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols that the rounds leave, over all texts."""
    names, starts = words.hashes, np.arange(len(words.hashes), dtype=np.int64)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    for number, most in enumerate(ROUNDS):
        if len(names) < 2:
            break
        lengths = np.diff(np.append(starts, len(words.hashes)))
        own = text[starts]
        first = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (own[1:] != own[:-1])))
        times = np.diff(np.append(first, len(names)))
        joined = (times > 1) & (times * lengths[first] <= most)
        keep = np.ones(len(names), dtype=bool)
        keep[np.repeat(joined, times)] = False
        keep[first[joined]] = True
        names = names.copy()
        names[first[joined]] = mixed(names[first[joined]] * _PAIR + times[joined].astype(np.uint64))
        names, starts = names[keep], starts[keep]

        lengths = np.diff(np.append(starts, len(words.hashes)))
        own = text[starts]
        right = (mixed(names + _SIDES[number]) & np.uint64(1)).astype(bool)
        pair = ~right[:-1] & right[1:] & (own[1:] == own[:-1]) & (lengths[1:] + lengths[:-1] <= most)
        merged = np.where(np.append(pair, False), mixed(names * _PAIR + np.append(names[1:], names[:1])), names)
        keep = np.append(True, ~pair)
        names, starts = merged[keep], starts[keep]
    return names, starts


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The windows of all texts, by their first word, and the first word of each one's anchor."""
    sizes = np.maximum(np.diff(words.bounds) - WIDTH + 1, 0)
    skipped = np.cumsum(np.diff(words.bounds) - sizes) - (np.diff(words.bounds) - sizes)
    windows = np.arange(sizes.sum()) + np.repeat(skipped, sizes)
    if not len(windows):
        return windows, windows
    names, starts = symbols(words)
    order = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    order[starts] = mixed(names)
    choices = np.lib.stride_tricks.sliding_window_view(order[MARGIN:], CHOICES)
    return windows, windows + MARGIN + choices[windows].argmin(axis=1)


_ANCHORS = "hash long, id long, place long, known boolean, spread long"


def _contexts(words: Words, at: np.ndarray) -> np.ndarray:
    """An anchor counts with the words around it that every window choosing it has."""
    return window_hashes(words.hashes, CONTEXT)[at - MARGIN]


def _anchor_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each anchor, with the hash of its context and its place in its text.

    Anchors whose context the batch holds more than once are known to repeat. The first of them still
    meets those of other batches; the rest are spread, so a common passage fills no one task.
    """
    for batch in small_batches(batches):
        words = words_of(batch.column("text"))
        at = np.unique(anchors(words)[1])
        hashes = _contexts(words, at)
        text = np.searchsorted(words.bounds, at, side="right") - 1
        _, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        spread = np.where(first[which] == np.arange(len(hashes)), 0, at + 1)
        columns = [pa.array(hashes.view(np.int64)), batch.column("key").take(pa.array(text)), pa.array(at - words.bounds[text])]
        columns += [pa.array(times[which] > 1), pa.array(spread, pa.int64())]
        yield pa.record_batch(columns, names=["hash", "id", "place", "known", "spread"])


_WINDOWS = "hash long, id long, digest long, place long, known long, windows array<long>"


def _window_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shared anchor, with the hashes of the neighbouring windows that choose it.

    ``place`` is the first word of the first window, ``known`` has a bit for each window that the
    batch holds more than once. Where an earlier row of the batch has all of a row's windows, it meets
    the other batches for both: the later row then lists none and goes to a task by its own place.
    """
    for batch in small_batches(batches):
        words = words_of(batch.column("text"))
        windows, anchor = anchors(words)
        matched = np.zeros(len(words.hashes), dtype=bool)
        listed = batch.column("places")
        at = listed.flatten().to_numpy() + np.repeat(words.bounds[:-1], listed.value_lengths().to_numpy())
        matched[at[at < len(matched)]] = True
        chosen = matched[anchor]
        windows, anchor = windows[chosen], anchor[chosen]
        if not len(windows):
            continue
        hashes = window_hashes(words.hashes, WIDTH)[windows]
        _, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        begins = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        sizes = np.diff(np.append(begins, len(windows)))
        bits = np.int64(1) << (np.arange(len(windows)) - np.repeat(begins, sizes))
        known = np.add.reduceat(np.where(times[which] > 1, bits, 0), begins)
        sent = np.logical_or.reduceat(first[which] == np.arange(len(windows)), begins)

        start, own = windows[begins], anchor[begins]
        text = np.searchsorted(words.bounds, start, side="right") - 1
        row = pa.array(text)
        ids, digests = batch.column("id").take(row), batch.column("digest").take(row)
        alone = mixed(digests.to_numpy().view(np.uint64) + start.astype(np.uint64))
        offsets = np.append(0, np.cumsum(np.where(sent, sizes, 0))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[np.repeat(sent, sizes)].view(np.int64)))
        columns = [pa.array(np.where(sent, _contexts(words, own), alone).view(np.int64)), ids, digests, pa.array(start - words.bounds[text]), pa.array(known), lists]
        yield pa.record_batch(columns, names=["hash", "id", "digest", "place", "known", "windows"])


def _repeated_windows(groups: DataFrame) -> DataFrame:
    """Per text, the groups with repeated windows, as ``place`` and a bit for each such window.

    Equal windows have the same anchor in the same context, so groups are dealt out by that alone and
    their windows are compared where they arrive.
    """
    groups = groups.repartition("hash").select("hash", "id", "digest", "place", "known", F.posexplode_outer("windows").alias("at", "window"))
    same = Window.partitionBy("hash", "window").orderBy("id")
    several = F.lag("id").over(same).isNotNull() | F.lead("id").over(same).isNotNull()
    bit = F.when(several & F.col("window").isNotNull(), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at"))).otherwise(F.lit(0))
    found = groups.withColumn("bit", bit).groupBy("hash", "id", "digest", "place").agg(F.bit_or(F.col("bit").bitwiseOR(F.col("known"))).alias("bits"))
    return found.filter("bits != 0").groupBy("id", "digest").agg(F.collect_list(F.struct("place", "bits")).alias("groups"))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the windows of each text to spans, as alternating first and last-but-one words."""
    for batch in batches:
        spans = []
        for groups in batch.column("groups"):
            place, bits = (groups.values.field(name).to_numpy()[:, None] for name in ("place", "bits"))
            at = np.arange(CHOICES)
            starts = np.unique((place + at)[(bits >> at) & 1 == 1])
            gap = np.flatnonzero(np.diff(starts) > WIDTH)
            spans.append(np.column_stack([starts[np.append(0, gap + 1)], starts[np.append(gap, -1)] + WIDTH]).reshape(-1))
        yield pa.record_batch([batch.column("id"), batch.column("digest"), pa.array(spans, pa.list_(pa.int64()))], names=["id", "digest", "spans"])


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        data, offsets = text_bytes(batch.column("text"))
        totals, removed, kept = [], [], []
        for a, b, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("spans").to_pylist()):
            words = data[a:b].tobytes().split()
            totals.append(len(words))
            for start, end in reversed(list(zip(*[iter(spans or [])] * 2))):
                del words[start:end]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        columns = [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        yield pa.record_batch(columns, names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word that lies in a window of 35 words which also starts anywhere else.

    Returns doc_id, n_words, n_removed and ``kept``, the words left over, joined by one space, for
    every row. Windows are judged on the input: all copies of a repeated passage go. A null text
    has no words, and a text of fewer than 35 loses none. Repeated rows count as repeats of each
    other; a null doc_id stays null. An empty table gives no rows; further columns are ignored.
    """
    docs = keyed(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    # Texts that share a key by chance only have more windows compared.
    by_key = docs.withColumn("key", F.xxhash64("id", "digest"))
    shared = repeated(by_key.select("key", "text").mapInArrow(_anchor_places, _ANCHORS)).groupBy(F.col("id").alias("key")).agg(F.collect_set("place").alias("places"))
    candidates = by_key.select("key", "id", "digest", "text").join(staged(shared, "shared-anchors").hint("merge"), "key")
    windows = _repeated_windows(candidates.mapInArrow(_window_groups, _WINDOWS))
    spans = staged(windows.mapInArrow(_spans, "id long, digest long, spans array<long>"), "repeated-spans")
    result = "doc_id long, n_words long, n_removed long, kept string"
    return docs.join(spans.hint("merge"), ["id", "digest"], "left").mapInArrow(_kept_words, result)


def kept_digest(kept: DataFrame) -> DataFrame:
    """``without_repeats`` with the SHA-256 of the words left over in place of the words."""
    return kept.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")
