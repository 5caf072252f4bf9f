"""Ball tree over sparse vectors of whole numbers, for exact search by largest inner product.

A ball holds the vectors of a subtree: their mean, and the largest distance to it, over all dimensions
and along each one. No vector of the ball can score more than the mean does plus the distance times the
length of the question, nor more than the mean plus the distances along the question's dimensions; the
lower of both bounds counts. They are computed in doubles and raised by more than their rounding
error; scores are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

LEAF_ROWS = 64
#: Relative error allowed for sums of doubles, far above what rounding can cause.
SLACK = 1e-9


@dataclass
class Vectors:
    """Sparse rows: entries ``starts[i]`` to ``starts[i + 1]`` of ``terms`` and ``values`` belong to row i."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        lengths = np.diff(self.starts)[rows]
        starts = np.append(0, np.cumsum(lengths))
        at = np.repeat(self.starts[rows] - starts[:-1], lengths) + np.arange(starts[-1])
        return Vectors(self.ids[rows], starts, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of every row with ``dense``; no row may be empty."""
        return np.add.reduceat(self.values * dense[self.terms], self.starts[:-1])


class BallTree:
    """Balls of the halves, quarters and so on of some vectors with ``width`` dimensions."""

    def __init__(self, vectors: Vectors, width: int):
        self.centres, self.peaks, self.radii, self.leaves, self.children = [], [], [], {}, {}
        self._grow(vectors, np.add.reduceat(vectors.values.astype(float) ** 2, vectors.starts[:-1]), width)
        # One row for each dimension, so that a question reads whole rows.
        self.centres, self.peaks = np.array(self.centres).T.copy(), np.array(self.peaks).T.copy()
        self.radii = np.array(self.radii)

    def _grow(self, own: Vectors, squares: np.ndarray, width: int) -> int:
        node, n = len(self.radii), len(own.ids)
        centre = np.bincount(own.terms, own.values, width) / n
        middle = float(centre @ centre)

        def distances(point: np.ndarray, square: float) -> np.ndarray:
            """Upper bounds of the squared distances to ``point``."""
            return np.maximum(squares + square - 2 * own.dot(point), 0) + SLACK * (squares + square)

        far = distances(centre, middle)
        self.centres.append(centre)
        # The mean and the distance along a dimension together are its highest value.
        self.peaks.append(np.zeros(width, np.int64))
        np.maximum.at(self.peaks[-1], own.terms, own.values)
        self.radii.append(float(np.sqrt(far.max())))
        if n <= LEAF_ROWS:
            self.leaves[node] = own
            return node

        def pole(row: int) -> np.ndarray:
            entries = slice(own.starts[row], own.starts[row + 1])
            return distances(np.bincount(own.terms[entries], own.values[entries], width), squares[row])

        to_first = pole(int(far.argmax()))
        side = to_first - pole(int(to_first.argmax()))
        # The nearer pole decides, but neither part gets fewer than an eighth of the rows.
        cut = min(max(int((side < 0).sum()), n // 8), n - n // 8)
        halves = np.split(np.argsort(side, kind="stable"), [cut])
        self.children[node] = [self._grow(own.take(half), squares[half], width) for half in halves]
        return node

    def search(self, question: np.ndarray, mask: np.ndarray, best: Best) -> int:
        """Add the best rows for the sum of the dimensions in ``question`` to ``best``; the balls opened.

        ``mask`` holds 1 for these dimensions and 0 for all others. Balls are opened best bound first,
        until the next one can't hold anything better than what was found.
        """
        peaks = self.peaks[question]
        round_bounds = self.centres[question].sum(axis=0) + np.sqrt((peaks > 0).sum(axis=0)) * self.radii
        bounds = np.minimum(round_bounds * (1 + SLACK) + 1, peaks.sum(axis=0)).tolist()
        heap, opened = [(-bounds[0], 0)], 0
        while heap:
            bound, node = heappop(heap)
            if -bound < best.least:
                break
            opened += 1
            for child in self.children.get(node, ()):
                heappush(heap, (-bounds[child], child))
            if node in self.leaves:
                leaf = self.leaves[node]
                best.add(leaf.ids, leaf.dot(mask))
        return opened


class Best:
    """The ``most`` highest positive scores so far; equal scores by ascending id."""

    def __init__(self, most: int):
        self.most, self.least = most, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort((ids, -scores))[: self.most]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.most:
            self.least = int(self.scores[-1])
