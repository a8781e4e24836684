"""Convert texts to bags of hashed words and character n-grams (Bojanowski et al., 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coverbook.llm.arrays import sizes_to_offsets, hash_slices, iter_text_blocks

BUCKET_BITS = 21
BUCKETS = 1 << BUCKET_BITS
NO_SUBWORD, END_OF_TEXT, DITTO = range(3)

_BLOCK_CHARACTERS = 1 << 16
_BLANK = ord(" ")


@dataclass(frozen=True)
class Subwords:
    """Extracts whitespace-delimited words and n-grams of `shortest` (>= 3) to `longest` characters.

    Word boundaries count as characters, so a prefix differs from the same letters mid-word.
    With `ditto`, a word that repeats the previous one is mapped to the special token `DITTO`, since
    a bag of words can't otherwise capture consecutive repetition.
    """

    shortest: int = 3
    longest: int = 6
    fold_case: bool = True
    ditto: bool = False

    def blocks(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices, offsets and subword hash buckets for each block of text chunks.

        The bucket matrix has one column per character. It holds the subwords that start at that
        character, and `NO_SUBWORD` for each subword type that doesn't.
        """
        for rows, chunks in iter_text_blocks(texts, _BLOCK_CHARACTERS):
            chunks = [
                f" {chunk.lower() if self.fold_case else chunk}" for chunk in chunks
            ]
            offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
            yield rows, offsets, self._buckets("".join(chunks), offsets)

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sorted distinct buckets and their counts."""
        current_row, bag = 0, None
        for rows, offsets, buckets in self.blocks(texts):
            for row, start, stop in zip(rows, offsets, offsets[1:]):
                chunk_buckets = buckets[:, start:stop]
                chunk_bag = np.unique(
                    chunk_buckets[chunk_buckets != NO_SUBWORD], return_counts=True
                )
                if row != current_row:
                    yield bag
                    current_row, bag = row, None
                bag = chunk_bag if bag is None else _merge_bags(bag, chunk_bag)
        if bag is not None:
            yield bag

    def _buckets(self, text: str, offsets: np.ndarray) -> np.ndarray:
        size = len(text)
        chars = np.frombuffer(
            (text + " " * self.longest).encode("utf-32-le"), np.uint32
        )
        chars = np.where((chars >= 9) & (chars <= 13), np.uint32(_BLANK), chars)
        in_word = chars != _BLANK
        buckets = np.zeros((self.longest - self.shortest + 2, size), np.uint32)

        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        word_hashes = hash_slices(chars.view(np.uint8), 4 * starts, 4 * (ends - starts))
        buckets[0, starts] = word_hashes >> np.uint64(64 - BUCKET_BITS)
        if self.ditto:
            in_same_chunk = np.diff(np.searchsorted(offsets, starts)) == 0
            buckets[
                0, starts[1:][in_same_chunk & (word_hashes[1:] == word_hashes[:-1])]
            ] = DITTO

        hashes = chars[:size] * np.uint32(0x9E3779B1)
        is_valid_ngram = np.ones(size, bool)
        for length in range(2, self.longest + 1):
            last = slice(length - 1, length - 1 + size)
            hashes = ((hashes ^ (hashes >> np.uint32(15))) + chars[last]) * np.uint32(
                0x85EBCA6B
            )
            if length >= self.shortest:
                buckets[length - self.shortest + 1] = (
                    hashes >> (32 - BUCKET_BITS)
                ) * is_valid_ngram
            is_valid_ngram &= in_word[last]
        return buckets


def _merge_bags(*bags: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = map(np.concatenate, zip(*bags))
    distinct, inverse = np.unique(buckets, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)
