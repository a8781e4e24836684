"""Split texts into anchored segments and find repeated windows across segments.

A window is any substring of the minimum repeat length. Its seed is the shorter substring within it
that has the smallest hash (a minimizer, Roberts et al., 2004), and its anchor is the seed's start
position. Identical windows have identical seeds at the same offset. Consecutive windows that share
an anchor form a segment, so a text has only about three segments per window length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from coverbook.llm.arrays import sizes_to_offsets, hash_slices, run_starts
from coverbook.llm.suffix_sort import build_suffix_matrix, sort_suffixes

_BLOCK_BYTES = 1 << 17


class Segments(NamedTuple):
    """Segments as parallel arrays. `start` and `end` are relative to the text in `row`, and
    `anchor` to `start`. `is_periodic` marks self-repeating segments, which need no comparison.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    seed: np.ndarray
    is_periodic: np.ndarray


def seed_size(window: int) -> int:
    """Return the largest power of two that is at most half the window size."""
    return 1 << max(window.bit_length() - 2, 0)


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Segments]:
    """Yield segments covering every window of the texts delimited by `offsets`, block by block."""
    seed_length = seed_size(window)
    for block_start in range(0, len(data) - window + 1, _BLOCK_BYTES):
        block = data[block_start : block_start + _BLOCK_BYTES + window - 1]
        anchors = _sliding_argmin(
            _rolling_hashes(block, seed_length), window - seed_length + 1
        )

        # Also split segments where windows start or stop crossing a text boundary.
        text_offsets = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [block_start, block_start + len(block)])
                )
            ]
            - block_start
        )
        split_points = np.concatenate(
            [
                run_starts(anchors),
                text_offsets,
                text_offsets - window + 1,
                [len(anchors)],
            ]
        )
        split_points = np.unique(split_points.clip(0, len(anchors)))
        start = split_points[:-1]
        end = split_points[1:] + window - 1
        row = np.searchsorted(offsets, block_start + start, "right") - 1
        within_text = block_start + end <= offsets[row + 1]
        row = row[within_text]
        start = start[within_text]
        end = end[within_text]

        anchor = anchors[start].astype(np.int64)
        seed = hash_slices(block, anchor, np.full_like(anchor, seed_length)).view(
            np.int64
        )
        segments = Segments(
            row, start, end, anchor - start, seed, np.zeros(len(row), bool)
        )
        segments = _merge_periodic(segments, block, window)
        shift = block_start - offsets[segments.row]
        yield segments._replace(start=segments.start + shift, end=segments.end + shift)


def _rolling_hashes(block: np.ndarray, size: int) -> np.ndarray:
    """Return a 32-bit hash of the `size` bytes at each position, doubling the width each pass."""
    hashes, width = block.astype(np.uint32), 1
    while width < size:
        mixed = hashes[:-width] * np.uint32(0x9E3779B1)
        hashes = (mixed ^ (mixed >> np.uint32(15))) + hashes[width:]
        width *= 2
    return hashes * np.uint32(0x85EBCA6B)


def _sliding_argmin(values: np.ndarray, size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `size` values."""
    minima = values.astype(np.uint64) << np.uint64(32) | np.arange(
        len(values), dtype=np.uint64
    )
    width = 1
    while width < size:
        step = min(width, size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima.astype(np.uint32)


def _merge_periodic(segments: Segments, block: np.ndarray, window: int) -> Segments:
    """Merge consecutive segments that match the bytes one period earlier.

    Periodic text, such as a line of dashes, has an anchor in every period. Only the first period
    needs to be compared with other texts, since the rest is known to repeat.
    """
    distance = np.diff(segments.start + segments.anchor, prepend=0)
    repeats_seed = (np.diff(segments.seed, prepend=0) == 0) & (
        np.diff(segments.row, prepend=-1) == 0
    )
    text_start = segments.start[np.searchsorted(segments.row, segments.row)]
    is_candidate = (
        repeats_seed & (distance < window) & (segments.start - distance >= text_start)
    )
    is_periodic = np.zeros_like(is_candidate)
    for period in np.unique(distance[is_candidate]):
        indices = np.flatnonzero(is_candidate & (distance == period))
        cumulative_mismatches = sizes_to_offsets(block[period:] != block[:-period])
        at_start, at_end = (
            cumulative_mismatches[bound[indices] - period]
            for bound in (segments.start, segments.end)
        )
        is_periodic[indices] = at_start == at_end
    if not is_periodic.any():
        return segments

    merge_starts = np.flatnonzero(~(is_periodic & np.roll(is_periodic, 1)))
    merged = Segments(
        *(column[merge_starts] for column in segments._replace(is_periodic=is_periodic))
    )
    start = np.minimum.reduceat(segments.start - distance * is_periodic, merge_starts)
    return merged._replace(
        start=start, end=np.maximum.reduceat(segments.end, merge_starts)
    )


def find_repeated_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    groups: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the segments delimited by `offsets` within each run of equal `groups` values.

    Returns the start and end of the span covered by repeated windows in each segment (end is 0 if
    there is none), and the indices of the segments that remain after deduplication.

    Builds a forward and a backward suffix array at the anchors. Windows that start `lookback` bytes
    before their anchors are equal if they match backwards for that many bytes and forwards for the
    rest of the window, i.e. if they share a longest common prefix (LCP) interval in both arrays.
    """
    positions = offsets[:-1] + anchors
    forward_lengths = np.diff(offsets) - anchors
    forward_suffixes = build_suffix_matrix(data, positions, forward_lengths, window)
    backward_suffixes = build_suffix_matrix(
        data[::-1], len(data) - positions, anchors, max(anchors.max(), 1)
    )
    suffix_arrays = [
        sort_suffixes(suffixes, run_starts(groups))
        for suffixes in (forward_suffixes, backward_suffixes)
    ]
    ranks = [np.argsort(order) for order, _ in suffix_arrays]

    def get_equivalence_classes(indices: np.ndarray, *lengths: int) -> np.ndarray:
        forward_ids, backward_ids = (
            np.cumsum(lcp < length)[rank[indices]]
            for (_, lcp), rank, length in zip(suffix_arrays, ranks, lengths)
        )
        return forward_ids << 32 | backward_ids

    segment_classes = get_equivalence_classes(
        np.arange(len(anchors)), window, backward_suffixes.shape[1]
    )
    _, distinct, inverse, counts = np.unique(segment_classes, True, True, True)
    start = np.full(len(distinct), window)
    end = np.zeros(len(distinct), np.int64)
    max_lookback = anchors[distinct]
    min_lookback = window - forward_lengths[distinct]
    for lookback in range(min_lookback.min(), max_lookback.max() + 1):
        candidates = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        _, class_ids = np.unique(
            get_equivalence_classes(distinct[candidates], window - lookback, lookback),
            return_inverse=True,
        )
        repeated = candidates[np.bincount(class_ids, counts[candidates])[class_ids] > 1]
        start[repeated] = max_lookback[repeated] - lookback
        end[repeated] = np.maximum(end[repeated], start[repeated] + window)
    return start[inverse], end[inverse], distinct
