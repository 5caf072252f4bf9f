"""Words and word-sequence hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13. Hashes are 64-bit
polynomials over random byte values, so one pass of prefix sums hashes every word of a column.
They depend only on the words, never on the batch, the partition or the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_CHUNK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[32, *range(9, 14)]] = True
#: All ASCII characters but letters and digits, for words without punctuation.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def _byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit value for each byte; with ``fold_case`` A-Z share those of a-z."""
    values = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


BYTE_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 2**64))


_POWERS = {base: (_powers(base, _CHUNK + 1), _powers(_inverse(base), _CHUNK + 1)) for base in (_BASE, _STEP)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = _BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span; starts and ends must ascend."""
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        origin = starts[done]
        stop = max(done + 1, int(np.searchsorted(ends, origin + _CHUNK, side="right")))
        length = int(ends[stop - 1] - origin)
        forward, back = _POWERS[base] if length <= _CHUNK else (_powers(base, length + 1), _powers(_inverse(base), length + 1))
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum(values[origin : origin + length] * forward[:length], out=sums[1:])
        first, last = starts[done:stop] - origin, ends[done:stop] - origin
        out[done:stop] = (sums[last] - sums[first]) * back[first]
        done = stop
    return mixed(out)


@dataclass(frozen=True)
class Words:
    """The words of several texts: those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offset of each text in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, fold_case: bool = False, gaps: np.ndarray = SEPARATORS) -> Words:
    """Words of every text, with their byte spans and hashes; ``fold_case`` ignores ASCII case.

    ``gaps`` says for each byte whether it stands between words.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = span_hashes(BYTE_VALUES[fold_case][data], starts, ends)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, by the index of its first word."""
    n = max(0, len(hashes) - width + 1)
    at = np.arange(n, dtype=np.int64)
    return span_hashes(hashes, at, at + width, _STEP)


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
