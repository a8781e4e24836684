"""Convert texts to token ids, caching per-word encodings when that doesn't change the result."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coverbook.llm.arrays import sizes_to_offsets, concat_ranges, concat_text_bytes

# About 80 MB per Python worker. Frequent words appear early, so they are cached before it fills up.
WORD_CACHE_SIZE = 500_000

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE = (
    f"  The cat's  42 toys,\tsat.\n\n{_LETTERS}{_PUNCTUATION} (on) Études... the mat!! "
)


class Encoder:
    """Produces the same ids as the tokenizer without special tokens, several times faster.

    A tokenizer that drops whitespace encodes each word independently, so ids can be kept in `cache`.
    Most of the cost of a cache miss is normalisation and pre-tokenisation, which for plain letters
    and trailing punctuation is a table lookup. Falls back to encoding whole texts if per-word
    encoding differs from the tokenizer's output on a probe text.
    """

    def __init__(self, tokenizer: Tokenizer, cache: dict[str, bytes]):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._memo = cache
        self._spelling = {
            ord(char): self._spell(char) for char in _LETTERS + _PUNCTUATION
        }
        self._by_word = self._encode_words(pa.array([_PROBE]))[0].tolist() == self._ids(
            _PROBE
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids as a flat uint32 array, and the token count of each text."""
        texts = texts.fill_null("")
        if self._by_word:
            return self._encode_words(texts)
        ids = [np.array(self._ids(text), "<u4") for text in texts.to_pylist()]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = pc.dictionary_encode(words.flatten())
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._memo.get
        packed_ids = pa.array(
            [get_cached(word) or self._learn(word) for word in distinct_words],
            pa.binary(),
        )
        data, offsets = concat_text_bytes(packed_ids)
        word_indices = dict_encoded.indices.to_numpy()
        starts = (offsets // 4)[word_indices]
        sizes = (np.diff(offsets) // 4)[word_indices]
        counts = np.diff(sizes_to_offsets(sizes)[words.offsets.to_numpy()])
        return data.view("<u4")[concat_ranges(starts, sizes)], counts

    def _learn(self, word: str) -> bytes:
        if plain_match := _PLAIN_WORD.fullmatch(word):
            pieces = [
                piece.translate(self._spelling)
                for piece in plain_match.groups()
                if piece
            ]
            ids = [
                token.id for piece in pieces for token in self._model.tokenize(piece)
            ]
        else:
            ids = self._ids(word)
        packed_ids = np.array(ids, "<u4").tobytes()
        if len(self._memo) < WORD_CACHE_SIZE and len(word) <= 64:
            self._memo[word] = packed_ids
        return packed_ids

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spell(self, char: str) -> str:
        """Return the character after normalisation and pre-tokenisation."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char = normalizer.normalize_str(char) if normalizer is not None else char
        return (
            char
            if pre_tokenizer is None
            else "".join(p for p, _ in pre_tokenizer.pre_tokenize_str(char))
        )
