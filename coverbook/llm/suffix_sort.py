"""Build suffix arrays with a merge sort that compares prefix hashes.

Polynomial prefix hashes test in constant time whether two suffixes match up to a given length.
Binary search then finds their longest common prefix (LCP) in logarithmic time, and the next byte
determines their order. The result is verified against the raw bytes, and the sort is retried with
another base if a hash collision produced the wrong order.

All steps are vectorised: merges of the same width run together across all groups.
"""

from collections.abc import Iterable
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_FIRST_BASE = 0x9E3779B97F4A7C13


def build_suffix_matrix(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return one row per suffix: its first `depth` bytes, each incremented by one, zero-padded."""
    padded = np.concatenate([data, np.zeros(depth + 1, np.uint8)])
    rows = sliding_window_view(padded, depth)[starts] + np.uint16(1)
    rows *= np.arange(depth) < sizes[:, None]
    return rows


def sort_suffixes(
    suffixes: np.ndarray, group_starts: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows from `build_suffix_matrix` within each group of consecutive rows.

    Returns the sorted row indices and each row's LCP length with the previous row, which is -1
    for the first row of a group.
    """
    group_sizes = np.diff(group_starts, append=len(suffixes))
    index_in_group = np.arange(len(suffixes)) - np.repeat(group_starts, group_sizes)
    for base in bases or count(_FIRST_BASE, 8):
        order = _merge_sort(_HashedSuffixes(suffixes, base), index_in_group)
        lcp, is_ordered = _compare_neighbours(suffixes[order])
        if np.all(is_ordered | (index_in_group == 0)):
            return order, np.where(index_in_group == 0, -1, lcp)
    raise ArithmeticError("the hashes collide under every base")


class _HashedSuffixes:
    """Compares suffixes using their prefix hashes, modulo 2^64."""

    def __init__(self, suffixes: np.ndarray, base: int):
        self._suffixes = suffixes
        self._depth = suffixes.shape[1]
        terms = suffixes * np.cumprod(np.full(self._depth, base, np.uint64))
        self._prefix_hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_offset = left * self._depth - 1
        right_offset = right * self._depth - 1
        lcp = np.zeros_like(left)
        for bit in reversed(range(self._depth.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self._depth)
            is_equal = np.equal(
                *(
                    self._prefix_hashes[offset + candidate]
                    for offset in (left_offset, right_offset)
                )
            )
            lcp = np.where(is_equal, candidate, lcp)
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        first_mismatch = np.minimum(self.common_extension(left, right), self._depth - 1)
        return (
            self._suffixes[left, first_mismatch]
            <= self._suffixes[right, first_mismatch]
        )


def _merge_sort(suffixes: _HashedSuffixes, index_in_group: np.ndarray) -> np.ndarray:
    """Merge bottom-up: place right-run elements by rank in the left run, which fills the gaps."""
    order, width = np.arange(len(index_in_group)), 1
    while len(right := np.flatnonzero(index_in_group & width)):
        index_in_run = index_in_group[right] % width
        left_start = right - index_in_run - width
        right_rows = order[right]
        rank = np.zeros_like(right)
        for bit in reversed(range(width.bit_length())):
            candidate = np.minimum(rank + (1 << bit), width)
            rank = np.where(
                suffixes.in_order(order[left_start + candidate - 1], right_rows),
                candidate,
                rank,
            )
        # Force non-decreasing ranks so the result is still a permutation if hashes collide.
        targets = np.maximum.accumulate(left_start + rank) + index_in_run
        merged = np.full_like(order, -1)
        merged[targets] = right_rows
        merged[merged < 0] = np.delete(order, right)
        order, width = merged, 2 * width
    return order


def _compare_neighbours(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare each row bytewise with the previous one, returning LCP lengths and in-order flags."""
    previous, current = suffixes[:-1], suffixes[1:]
    first_mismatch = np.arange(len(current)), np.argmax(previous != current, axis=1)
    lcp = np.where(
        previous[first_mismatch] == current[first_mismatch],
        suffixes.shape[1],
        first_mismatch[1],
    )
    return np.insert(lcp, 0, 0), np.insert(
        previous[first_mismatch] <= current[first_mismatch], 0, True
    )
