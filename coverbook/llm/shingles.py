"""Convert texts to sets of hashed word shingles and compute the overlap between sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverbook.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    hash_slices,
    concat_ranges,
    run_starts,
    concat_text_bytes,
)

_HASH_BATCH_SIZE = 1 << 19
_COLUMN_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_size` words produces a single shingle, and a text with no words produces none.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    batches = (
        pc.ascii_lower(texts[batch_slice])
        for batch_slice in bounded_slices(sizes, _HASH_BATCH_SIZE)
    )
    return [
        shingles
        for batch in batches
        for shingles in _build_shingle_sets(*concat_text_bytes(batch), shingle_size)
    ]


def _build_shingle_sets(
    data: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> list[np.ndarray]:
    in_word = (data != 32) & ((data < 9) | (data > 13))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    word_starts = boundaries[:-1][is_word]
    word_offsets = np.searchsorted(word_starts, offsets)

    # Zero-pad each text so that a short one still fills a shingle.
    hashes = hash_slices(data, word_starts, np.diff(boundaries)[is_word])
    hashes = np.insert(hashes, np.repeat(word_offsets[1:], shingle_size), 0)
    shingles = hashes
    for position in range(1, shingle_size):
        shingles = shingles[:-1] * np.uint64(0x9E3779B97F4A7C13) + hashes[position:]

    word_counts = np.diff(word_offsets)
    starts = word_offsets[:-1] + shingle_size * np.arange(len(word_counts))
    stops = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[a:b].view(np.int64)) for a, b in zip(starts, stops)
    )
    return [
        text_shingles[run_starts(text_shingles)] for text_shingles in sorted_shingles
    ]


class SetFamily:
    """An indexed collection of sets that supports batched pairwise comparison."""

    def __init__(self, sets: pa.ChunkedArray):
        self.sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        elements = pc.list_flatten(sets)
        _, codes, frequencies = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[codes] > 1
        self._vocabulary_size = len(frequencies)
        self._codes = codes[is_shared]
        self._bounds = sizes_to_offsets(is_shared)[sizes_to_offsets(self.sizes)]

    def overlaps(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return intersection and union size matrices, with one row per query (the smaller side)."""
        query_rows, query_codes = self._elements(queries)
        candidate_rows, candidate_codes = self._elements(candidates)
        query_vocab, query_columns = np.unique(query_codes, return_inverse=True)
        code_to_column = np.full(self._vocabulary_size, -1, np.int32)
        code_to_column[query_vocab] = np.arange(len(query_vocab))
        is_match = code_to_column[candidate_codes] >= 0
        candidate_columns = code_to_column[candidate_codes[is_match]]
        matched, candidate_rows = np.unique(
            candidate_rows[is_match], return_inverse=True
        )

        intersection = np.zeros((len(queries), len(candidates)), np.int64)
        for start in range(0, len(query_vocab), _COLUMN_BATCH_SIZE):
            width = min(_COLUMN_BATCH_SIZE, len(query_vocab) - start)
            left = _incidence_matrix(
                query_rows, query_columns - start, (len(queries), width)
            )
            right = _incidence_matrix(
                candidate_rows, candidate_columns - start, (len(matched), width)
            )
            intersection[:, matched] += (left @ right.T).astype(np.int64)
        intersection = np.where(
            queries[:, None] == candidates, self.sizes[candidates], intersection
        )
        return (
            intersection,
            self.sizes[queries, None] + self.sizes[candidates] - intersection,
        )

    def distances(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the Jaccard distance matrix, with one row per query."""
        intersection, union = self.overlaps(queries, candidates)
        return 1 - intersection / union

    def _elements(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self._bounds[indices + 1] - self._bounds[indices]
        positions = concat_ranges(self._bounds[indices], counts)
        return np.repeat(np.arange(len(indices)), counts), self._codes[positions]


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
