"""Task-local hashing and sorting of fixed-length windows over a byte buffer."""

from __future__ import annotations

import numpy as np

from reelstock.llm.arrays import concat_ranges
from reelstock.llm.crowding import isin_sorted

_GRAM_BYTES = 32
_DIGIT_BYTES = 8
_STEP = 1 << 16
_LONGEST_PERIODIC_RUN = 256
_BASE = 0x9E3779B97F4A7C15


def _sliding_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding ``window``, comparing the upper 40 bits."""
    index_mask = np.uint64((1 << 24) - 1)
    minima = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < window:
        shift = min(covered, window - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    return (minima & index_mask).view(np.int64)


class WindowKeys:
    """Assigns each window a content-defined key that adjacent windows usually share.

    The key is the window's minimizer: the minimum hash of its 32-byte n-grams. A window whose
    minimizer is in the sorted array of hot keys is keyed by the hash of all its bytes instead.
    """

    def __init__(self, window: int, hot_keys: np.ndarray) -> None:
        self.window = window
        self.gram = min(window, _GRAM_BYTES)
        self.crowded = hot_keys
        self.powers = np.full(_STEP + window, _BASE, np.uint64).cumprod() * np.uint64(
            _BASE
        )
        self.inverse_powers = np.full(
            _STEP + window, pow(_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def _step(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = np.cumulative_sum(data * self.powers[: len(data)], include_initial=True)
        gram_hashes = (sums[self.gram :] - sums[: -self.gram]) * self.inverse_powers[
            : len(sums) - self.gram
        ]
        min_indices = _sliding_argmin(gram_hashes, self.window - self.gram + 1)
        is_boundary = np.zeros(len(min_indices), bool)
        is_boundary[0] = is_boundary[boundaries] = True
        is_run_start = is_boundary.copy()
        is_run_start[1:] |= min_indices[1:] != min_indices[:-1]
        (starts,) = is_run_start.nonzero()
        keys = gram_hashes[min_indices[starts]].view(np.int64)
        if (is_hot := isin_sorted(keys, self.crowded)).any():
            in_hot_run = is_hot.repeat(np.diff(starts, append=len(min_indices)))
            (starts,) = (is_run_start | in_hot_run).nonzero()
            window_hashes = (
                sums[starts + self.window] - sums[starts]
            ) * self.inverse_powers[starts]
            keys = np.where(
                in_hot_run[starts], window_hashes, gram_hashes[min_indices[starts]]
            ).view(np.int64)

        # In periodic text the same minimizer recurs every few bytes, so merge those runs.
        block_ids = starts // _LONGEST_PERIODIC_RUN
        continues_run = (
            (keys[1:] == keys[:-1])
            & (block_ids[1:] == block_ids[:-1])
            & ~is_boundary[starts[1:]]
        )
        is_first = np.append(True, ~continues_run)
        return (
            starts[is_first],
            keys[is_first],
            np.append(continues_run, False)[is_first],
        )

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Group adjacent windows with the same key into runs, covering each text's windows exactly once.

        Each run has a ``key``, the ``row`` of its text, a ``start`` offset in that text, a window
        ``count``, and a ``periodic`` flag that is set if it may contain identical windows.
        """
        padded = np.concatenate([data, np.zeros(self.window, np.uint8)])
        start_limits = np.maximum(offsets[:-1], offsets[1:] - self.window + 1)
        boundaries = np.union1d(offsets, start_limits)
        chunks = []
        for chunk_start in range(0, len(data) + 1, _STEP):
            chunk_bounds = (
                boundaries[
                    slice(*boundaries.searchsorted([chunk_start, chunk_start + _STEP]))
                ]
                - chunk_start
            )
            starts, keys, periodic = self._step(
                padded[chunk_start : chunk_start + _STEP + self.window - 1],
                chunk_bounds,
            )
            chunks.append((starts + chunk_start, keys, periodic))
        # Drop the last run, which only covers the padding.
        starts, keys, periodic = (
            np.concatenate(column)[:-1] for column in zip(*chunks)
        )
        rows = offsets.searchsorted(starts, "right") - 1
        counts = np.diff(starts, append=len(data))
        runs = {
            "key": keys,
            "row": rows,
            "start": starts - offsets[rows],
            "count": counts,
            "periodic": periodic,
        }
        within_text = starts < start_limits[rows]
        return {name: column[within_text] for name, column in runs.items()}


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``suffixes`` of ``data`` that share their first ``depth`` bytes with another in their group.

    Uses a most-significant-digit radix sort with 8-byte digits that stops at ``depth``. Each pass
    sorts every group by its next digit and splits it where the digit changes. Singleton groups are
    already sorted and are dropped, so the remaining groups are the repeated windows, in order.
    Suffixes of the same group must be contiguous in the input.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digit_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    suffixes = suffixes.copy()
    is_group_start = np.ones(len(suffixes) + 1, bool)
    is_group_start[1:-1] = groups[1:] != groups[:-1]
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_view[offset:][suffixes]
        if depth - offset < _DIGIT_BYTES:
            digits &= np.uint64(256 ** (depth - offset) - 1)
        (mismatches,) = ((digits[1:] != digits[:-1]) & ~is_group_start[1:-1]).nonzero()
        if len(mismatches):
            (starts,) = is_group_start.nonzero()
            mixed_groups = starts.searchsorted(mismatches, "right") - 1
            mixed_groups = mixed_groups[
                np.append(True, mixed_groups[1:] != mixed_groups[:-1])
            ]
            sizes = starts[mixed_groups + 1] - starts[mixed_groups]
            indices = concat_ranges(starts[mixed_groups], sizes)
            by_digit = digits[indices].byteswap().argsort()
            by_group = np.sort(
                mixed_groups.repeat(sizes)[by_digit] << 32 | np.arange(len(indices))
            )
            order = indices[by_digit[by_group & 0xFFFFFFFF]]
            suffixes[indices], digits[indices] = suffixes[order], digits[order]
            is_group_start[1:-1] |= digits[1:] != digits[:-1]
        has_match = ~(is_group_start[:-1] & is_group_start[1:])
        suffixes = suffixes[has_match]
        is_group_start = np.append(is_group_start[:-1][has_match], True)
    return suffixes
