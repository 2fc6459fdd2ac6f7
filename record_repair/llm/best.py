"""Bounded heaps of the best rows seen so far, for many lists at once."""

from __future__ import annotations

import numpy as np

#: Rows waiting beside the heaps before they are merged in.
WAITING = 1 << 18


class BoundedHeaps:
    """The ``size`` rows with the highest scores of each of ``lists`` lists; equal scores by smaller id.

    Rows are offered in blocks. One that cannot enter its heap any more is left out
    at once; the others wait and are merged in together, so that memory is bounded by
    the heaps and ``WAITING`` rows, and the work is done by numpy. Scores and ids are
    64-bit integers. Rows that agree in score and id count as often as offered.
    """

    def __init__(self, lists: int, size: int):
        self.size = size
        #: Score and id that a row must beat to enter each heap; open while the heap is not full.
        self.least = np.full(lists, np.iinfo(np.int64).min)
        self.last = np.full(lists, np.iinfo(np.int64).max)
        self.held = [np.empty(0, dtype=np.int64) for _ in range(3)]
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def offer(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows with these ``scores`` and ``ids`` to the lists ``at``."""
        least = self.least[at]
        able = (scores > least) | ((scores == least) & (ids <= self.last[at]))
        if not able.any():
            return
        self.waiting.append((at[able].astype(np.int64), scores[able], ids[able]))
        self.n_waiting += len(self.waiting[-1][0])
        if self.n_waiting >= WAITING:
            self._merge()

    def _merge(self) -> None:
        at, scores, ids = (np.concatenate([h, *w]) for h, w in zip(self.held, zip(*self.waiting)))
        order = np.lexsort((ids, ~scores, at))  # ~x falls as x rises, without overflow
        at, scores, ids = at[order], scores[order], ids[order]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        place = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
        full = place == self.size - 1
        self.least[at[full]], self.last[at[full]] = scores[full], ids[full]
        kept = place < self.size
        self.held = [at[kept], scores[kept], ids[kept]]
        self.waiting, self.n_waiting = [], 0

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, score and id of all rows in the heaps, by list and from the best to the last."""
        if self.waiting:
            self._merge()
        return tuple(self.held)
