"""Best-fit packing of tokenized documents into sequences of a fixed length.

Only the counts of the lengths decide how pieces go together, and there are at most
``sequence_length`` of them whatever the size of the corpus. The plan is made from these counts;
Spark counts the pieces, numbers them within their length, and looks their places up in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.encoding import encoder
from touchline.llm.staging import staged
from touchline.llm.words import small_batches

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"
PLAN_SCHEMA = "length long, first long, last long, first_sequence long, offset long"


def tokenized_pieces(docs: DataFrame, vocabulary: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of at most ``sequence_length``.

    All pieces of a document but its first are full. ``part`` and ``number`` tell pieces of the
    same length apart: the task that made them, and a running number within it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (sequence_length + 1)
        for batch in small_batches(batches):
            ids, bounds = encoder(vocabulary).encode(batch.column("text"))
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], END_OF_DOCUMENT).astype("<u4")
                start, length = 0, (len(own) - 1) % sequence_length + 1
                for piece in range(-(-len(own) // sequence_length)):
                    crc = zlib.crc32(own[start : start + length].tobytes())
                    rows.append((doc_id, piece, start, length, crc, part, seen[length]))
                    seen[length] += 1
                    start, length = start + length, sequence_length
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def _pair(counts: np.ndarray, total: int) -> tuple[int, int] | None:
    """The most plentiful pair of available lengths with the sum ``total``."""
    if total < 2:
        return None
    low = np.arange(1, total // 2 + 1)
    uses = np.minimum(counts[low], counts[total - low])
    if total % 2 == 0:
        uses[-1] = counts[total // 2] // 2
    best = int(uses.argmax())
    return (total - int(low[best]), int(low[best])) if uses[best] else None


def _exact_fill(counts: np.ndarray, gap: int, most: int) -> tuple[int, ...] | None:
    """At most ``most`` (of one, two or three) available lengths that add up to ``gap`` exactly."""
    if counts[gap]:
        return (gap,)
    if most > 1 and (pair := _pair(counts, gap)):
        return pair
    if most < 3:
        return None
    for longest in range(gap - 2, (gap - 1) // 3, -1):
        if counts[longest]:
            counts[longest] -= 1
            pair = _pair(counts, gap - longest)
            counts[longest] += 1
            if pair:
                return (longest, *pair)
    return None


def packing_plan(counts: dict[int, int], sequence_length: int = SEQUENCE_LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, each with the number of sequences that get it.

    A small corpus can need its short pieces for gaps that nothing fills exactly. So plans with at
    most one, two and three fillers for a gap are made, and the one with fewest sequences is taken.
    """
    plans = [_plan(counts, sequence_length, most) for most in (3, 2, 1)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(counts: dict[int, int], sequence_length: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    """From the longest length down, fill gaps exactly by up to ``most`` other lengths, as often as
    these last. Lengths without an exact complement go, again from the longest down, to the
    sequences with the smallest sufficient gap.
    """
    left = np.zeros(sequence_length + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [((sequence_length,), int(left[sequence_length]))] if left[sequence_length] else []
    for length in range(sequence_length - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            fill = _exact_fill(left, sequence_length - length, most)
            left[length] += 1
            if not fill:
                break
            uses = Counter((length, *fill))
            times = min(int(left[k]) // n for k, n in uses.items())
            for k, n in uses.items():
                left[k] -= n * times
            plan.append(((length, *fill), times))
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(sequence_length - 1, 0, -1):
        n = int(left[length])
        while n:
            gap = min((g for g in open_ if g >= length), default=None)
            held, times = open_[gap].pop() if gap else ((), n)
            if gap and not open_[gap]:
                del open_[gap]
            room = gap or sequence_length
            each = min(room // length, n)
            used = min(times, n // each)
            if used < times and gap:
                open_.setdefault(gap, []).append((held, times - used))
            n -= used * each
            rest = room - each * length
            (open_.setdefault(rest, []) if rest else plan).append((held + (length,) * each, used))
    return plan + [entry for entries in open_.values() for entry in entries]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For runs of equally long pieces, numbered from 0: first sequence, and offset in each."""
    used, sequence, rows = Counter(), 0, []
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], used[length] + times - 1, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return rows


def packed_sequences(docs: DataFrame, vocabulary: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``sequence_length`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, one row per piece.
    A null or empty text is a document of its end id alone. Repeated rows are packed once each;
    a null doc_id stays null. An empty table gives no rows; further columns are ignored.
    """
    pieces = staged(tokenized_pieces(docs, vocabulary, sequence_length), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = staged(per_part.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(_places(packing_plan(counts, sequence_length)), PLAN_SCHEMA)
    ranked = pieces.join(per_part.drop("n"), ["length", "part"]).withColumn("rank", F.col("earlier") + F.col("number"))
    # The plan has a bounded number of rows: each combination uses up a length, or fills a gap.
    placed = ranked.join(F.broadcast(places), "length").filter(F.col("rank").between(F.col("first"), F.col("last")))
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
        "offset",
    )
