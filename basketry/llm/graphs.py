"""A two-level search graph over unit vectors, searched in batches."""

from __future__ import annotations

import numpy as np

# Graphs of up to so many vectors have one centre only, so that all are compared.
SMALL = 1024
CENTRES = 4.0
ROUNDS = 2
SCORES = 4_000_000


class Graph:
    """Centres, each linked to the vectors that are closest to it.

    The number of centres grows with the square root of the number of vectors,
    and so does the number of vectors at a centre. The first vectors are the
    first centres, so they should come in random order.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        count = len(vectors)
        self.centres = vectors[:1 if count <= SMALL else int(CENTRES * count ** 0.5)]
        for _ in range(ROUNDS):
            nearest = self._nearest(vectors)
            order = np.argsort(nearest, kind="stable")
            used, first = np.unique(nearest[order], return_index=True)
            sums = np.add.reduceat(vectors[order], first, axis=0)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centres = np.where(length > 1e-6, sums / np.maximum(length, 1e-6), self.centres[used])
        nearest = self._nearest(vectors)
        self.members = np.argsort(nearest, kind="stable")
        self.starts = np.searchsorted(nearest[self.members], np.arange(len(self.centres) + 1))
        self.vectors = vectors[self.members]

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        step = max(1, SCORES // len(self.centres))
        return np.concatenate([(vectors[i:i + step] @ self.centres.T).argmax(1)
                               for i in range(0, len(vectors), step)])

    def gaps(self, queries: np.ndarray) -> np.ndarray:
        """How far every centre's score lies below that of the query's best centre."""
        scores = queries @ self.centres.T
        return scores.max(1, keepdims=True) - scores

    def opened(self, queries: np.ndarray, beam: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (centre, query) with a gap of ``beam`` at most, by centre."""
        step, found = max(1, SCORES // len(self.centres)), []
        for i in range(0, len(queries), step):
            query, centre = np.nonzero(self.gaps(queries[i:i + step]) <= beam)
            found.append((centre, query + i))
        centre, query = map(np.concatenate, zip(*found))
        order = np.argsort(centre, kind="stable")
        return centre[order], query[order]
