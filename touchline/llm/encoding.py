"""Token ids of whole Arrow text columns, from a vocabulary file in the ``tokenizers`` format.

Byte-level BPE with the usual split pattern never joins text across white space that follows a
printable character, or across punctuation that follows a letter or digit. Texts are therefore cut
there, each distinct piece is encoded once by the tokenizer, and the ids of a text are those of its
pieces in order.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from touchline.llm.words import BYTE_VALUES, SEPARATORS, span_hashes, text_bytes

MAX_CACHED_PIECES = 2_000_000
SLOTS = 1 << 21
VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
#: ASCII punctuation but for the bar, which stands inside the names of special tokens.
PUNCTUATION = ~ALPHANUMERIC & (np.arange(256) > 32) & (np.arange(256) < 127)
PUNCTUATION[ord("|")] = False


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of pieces: each text's start, white space behind a character that is none, and
    punctuation behind a letter or digit."""
    start = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 3:
        before = np.concatenate([np.zeros(3, dtype=np.uint8), data])
        last, second, third = before[2:-1], before[1:-2], before[:-3]
        ascii_text = (last > 32) & (last < 127)
        # Unicode spaces are C2 85, C2 A0 and some three-byte characters that begin with E1 to E3.
        wide_text = (last > 127) & (second != 0xC2) & ~((third >= 0xE1) & (third <= 0xE3))
        start[:-1] = (SEPARATORS[data] & (ascii_text | wide_text)) | (PUNCTUATION[data] & ALPHANUMERIC[last])
    start[offsets] = True
    start[-1] = False
    return np.flatnonzero(start)


class Encoder:
    """Encodes text columns; remembers the ids of at most ``MAX_CACHED_PIECES`` pieces.

    The memory is a table with one slot per low hash bits; a newer piece takes over its slot.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(SLOTS, dtype=np.uint64)
        self._places = np.full(SLOTS, -1, dtype=np.int32)
        self._ends = np.zeros(1, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.int32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> np.ndarray:
        """Encode new pieces; returns their places in the memory."""
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        places = np.arange(len(keys), dtype=np.int32) + np.int32(len(self._ends) - 1)
        self._ends = np.concatenate([self._ends, np.cumsum([len(ids) for ids in encoded]) + self._ends[-1]])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(encoded), dtype=np.int32)])
        slots = keys & np.uint64(SLOTS - 1)
        self._keys[slots], self._places[slots] = keys, places
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offset of each text's ids in it."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        if len(self._ends) > MAX_CACHED_PIECES:
            self._forget()
        starts = _piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys = span_hashes(BYTE_VALUES[False][data], starts, ends)
        slots = keys & np.uint64(SLOTS - 1)
        place = self._places[slots]
        missing = np.flatnonzero((self._keys[slots] != keys) | (place < 0))
        if len(missing):
            new, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            raw, first = data.tobytes(), missing[first]
            spans = zip(starts[first].tolist(), ends[first].tolist())
            place[missing] = self._learn(new, [raw[a:b].decode("utf-8", "replace") for a, b in spans])[which]
        lengths = self._ends[place + 1] - self._ends[place]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self._ends[place] - bounds[:-1], lengths) + np.arange(bounds[-1])
        return self._ids[source], bounds[np.searchsorted(starts, offsets)]


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder for a vocabulary file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
