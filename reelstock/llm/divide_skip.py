"""T-occurrence search: find the records whose inverted lists have a total weight of at least T.

DivideSkip is from Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string
searches" (ICDE 2008). Here each list is weighted by the number of identical lists it represents.
Each list entry is a bitmap over a block of 64 records, so one heap operation or binary search
covers a whole block of near-duplicates.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from reelstock.llm.arrays import run_offsets

# The paper's coefficient for the cost of binary search probes relative to heap operations.
_PROBE_COST = 0.0085
_BLOCK_RECORDS = 64


def merge_skip(
    lists: Sequence[list[int]], weights: Sequence[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(record, weight)`` for each record whose total list weight is at least ``threshold``.

    Lists must be sorted and non-empty. If the smallest record misses the threshold, so does every
    record below the head of the list that would reach it, so all earlier lists skip ahead to that head.
    """
    heap = [(records[0], list_id) for list_id, records in enumerate(lists)]
    heapify(heap)
    while heap:
        min_record, popped, weight = heap[0][0], [], 0
        while heap and (
            heap[0][0] == min_record or weight + weights[heap[0][1]] < threshold
        ):
            list_id = heappop(heap)[1]
            popped.append(list_id)
            weight += weights[list_id]
        if weight >= threshold:
            yield min_record, weight
            target = min_record + 1
        elif heap:
            target = heap[0][0]
        else:
            return
        for list_id in popped:
            records = lists[list_id]
            if records[-1] >= target:
                heappush(heap, (records[bisect_left(records, target)], list_id))


class InvertedLists:
    """Inverted index from each token to the sorted blocks of records containing it. IDs are zero-based."""

    def __init__(self, tokens: np.ndarray, records: np.ndarray) -> None:
        entries, bits = np.divmod(
            np.sort((tokens << 32) * _BLOCK_RECORDS + records), _BLOCK_RECORDS
        )
        run_starts = run_offsets(entries)[:-1]
        self.entries = entries[run_starts]
        self.blocks = self.entries & 0xFFFFFFFF
        self.masks = np.bitwise_or.reduceat(1 << bits, run_starts).astype("<i8")

    def _probe(self, tokens: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Return a 0/1 membership matrix with a row per token and a column per record in ``blocks``."""
        keys = tokens[:, None] << 32 | blocks
        indices = np.minimum(self.entries.searchsorted(keys), len(self.entries) - 1)
        masks = self.masks[indices] * (self.entries[indices] == keys)
        return np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")

    def _candidates(
        self, tokens: np.ndarray, weights: np.ndarray, threshold: int, blocks: range
    ) -> list[int]:
        """Find candidate blocks by merging all but the longest lists, whose weights sum below the threshold."""
        starts = self.entries.searchsorted(tokens << 32 | blocks.start)
        sizes = self.entries.searchsorted(tokens << 32 | blocks.stop) - starts
        if weights @ (sizes > 0) < threshold:
            return []
        by_size = (-sizes).argsort()[: np.count_nonzero(sizes)]
        max_long_weight = min(
            threshold - 1, threshold / (_PROBE_COST * math.log(sizes[by_size[0]]) + 1)
        )
        num_long = weights[by_size].cumsum().searchsorted(max_long_weight, "right")
        long = by_size[:num_long]
        short = by_size[num_long:]
        lists = [
            self.blocks[start:][:size].tolist()
            for start, size in zip(starts[short], sizes[short])
        ]
        merged = merge_skip(
            lists, weights[short].tolist(), threshold - int(weights[long].sum())
        )
        return [block for block, _ in merged]

    def divide_skip(
        self,
        tokens: np.ndarray,
        weights: np.ndarray,
        threshold: int,
        start: int,
        end: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the records in ``[start, end)`` with a weighted token overlap of at least ``threshold``.

        Returns the records, their overlaps, and the index in ``tokens`` of each record's first match.
        Long lists are never scanned; they are only probed for candidate blocks from the short lists.
        """
        block_range = range(start // _BLOCK_RECORDS, -(-end // _BLOCK_RECORDS))
        blocks = np.array(
            self._candidates(tokens, weights, threshold, block_range), np.int64
        )
        membership = self._probe(tokens, blocks)
        records = (blocks[:, None] * _BLOCK_RECORDS + np.arange(_BLOCK_RECORDS)).ravel()
        overlaps = np.einsum("t,tr->r", weights, membership)
        is_match = (overlaps >= threshold) & (records >= start) & (records < end)
        return (
            records[is_match],
            overlaps[is_match],
            membership[:, is_match].argmax(axis=0),
        )
