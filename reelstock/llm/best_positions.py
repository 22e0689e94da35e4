"""The Best Position Algorithm over one shard's impact-ordered posting lists.

Implements BPA2 from Akbarinia, Pacitti and Valduriez, "Best position algorithms for top-k queries" (VLDB
2007). Each list holds a term's documents in descending order of impact. A document read from one list is
looked up in all others, which gives its score and its position in each. A list's *best position* is the
end of its contiguous prefix of seen positions, and is often well past the last position read directly.
The impacts just after the best positions give an upper bound on the score of any unseen document.
Direct access resumes from there, so no position is read twice.

Each round reads several positions from every list so that its steps can be vectorized.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelstock.llm.arrays import counts_to_offsets, parent_indices

_MAX_STEP = 16
_LOOKUP_BATCH_SIZE = 1 << 20


class Ranking(NamedTuple):
    """The top documents in rank order, their scores, and the number of documents scored by the search."""

    doc_ids: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactLists:
    """Posting lists of document indices by descending impact, each ending in a zero-impact sentinel.

    The input lists must be sorted by document index and are delimited by ``offsets``.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        list_ids = parent_indices(offsets)
        self.doc_ids = doc_ids
        self.sizes = np.diff(offsets)
        self.starts = offsets[:-1] + np.arange(len(self.sizes))
        slots = np.empty(len(docs), np.int64)
        slots[(list_ids * (impacts.max(initial=0) + 1) - impacts).argsort()] = (
            np.arange(len(docs)) + list_ids
        )
        self.docs = np.zeros(len(docs) + len(self.sizes), docs.dtype)
        self.impacts = np.zeros(len(self.docs), np.int64)
        self.docs[slots], self.impacts[slots] = docs, impacts
        self._entries = list_ids * len(doc_ids) + docs
        self._positions = (slots - self.starts[list_ids]).astype(np.int32)

    def positions(self, list_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Look up each document's position in each list (random access), or the sentinel's if absent."""
        keys = list_ids[:, None] * len(self.doc_ids) + docs
        indices = np.minimum(self._entries.searchsorted(keys), len(self._entries) - 1)
        return np.where(
            self._entries[indices] == keys,
            self._positions[indices],
            self.sizes[list_ids, None],
        )

    def top(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> Ranking:
        """Return the top ``k`` documents scoring at least ``min_score``, which must be positive.

        Ties are broken by lowest ID. The search stops only when its upper bound is strictly below the
        k-th score, since an unseen document with an equal score might have a lower ID.
        """
        starts = self.starts[list_ids]
        seen = _SeenPositions(self.sizes[list_ids])
        doc_ids = scores = np.empty(0, np.int64)
        num_scored = 0
        step = 1
        batch_size = max(1, _LOOKUP_BATCH_SIZE // max(1, len(list_ids)))
        while weights @ self.impacts[starts + seen.first_unseen] >= min_score:
            next_positions, is_unseen = seen.ahead(step)
            candidates = np.unique(
                self.docs[(starts[:, None] + next_positions)[is_unseen]]
            )
            for docs in np.split(
                candidates, range(batch_size, len(candidates), batch_size)
            ):
                positions = self.positions(list_ids, docs)
                seen.add(positions)
                doc_ids = np.append(doc_ids, self.doc_ids[docs])
                scores = np.append(
                    scores, weights @ self.impacts[starts[:, None] + positions]
                )
            (eligible,) = (scores >= min_score).nonzero()
            top_k = eligible[np.lexsort((doc_ids[eligible], -scores[eligible]))[:k]]
            doc_ids, scores = doc_ids[top_k], scores[top_k]
            min_score = scores[-1] if len(top_k) == k else min_score
            num_scored = num_scored + len(candidates)
            step = min(2 * step, _MAX_STEP)
        return Ranking(doc_ids, scores, num_scored)


class _SeenPositions:
    """Tracks each list's seen positions and its first unseen one, which follows the best position."""

    def __init__(self, sizes: np.ndarray) -> None:
        offsets = counts_to_offsets(sizes + 1)
        self._sizes = sizes[:, None]
        self._starts = offsets[:-1, None]
        self._closing = offsets[1:] - 1
        self._seen = np.zeros(offsets[-1], bool)
        self.first_unseen = np.zeros(len(sizes), np.int64)

    def _next(self, count: int) -> np.ndarray:
        return np.minimum(self.first_unseen[:, None] + np.arange(count), self._sizes)

    def ahead(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the next ``count`` positions of each list and a mask of those with unseen documents."""
        positions = self._next(count)
        return positions, ~self._seen[self._starts + positions] & (
            positions < self._sizes
        )

    def add(self, positions: np.ndarray) -> None:
        """Mark ``positions`` (one row per list) as seen and advance to each list's first unseen position."""
        self._seen[self._starts + positions] = True
        self._seen[self._closing] = False
        while True:
            is_seen = self._seen[self._starts + self._next(4 * _MAX_STEP)]
            seen_prefix = np.logical_and.accumulate(is_seen, axis=1)
            self.first_unseen += seen_prefix.sum(axis=1)
            if not seen_prefix[:, -1].any():
                return
