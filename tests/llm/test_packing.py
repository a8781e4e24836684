"""Tests for tokenisation and sequence packing: token IDs, round trips and minimum-slack bins."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverbook.llm.packing import (
    assemble_sequences,
    tokenise_and_split,
    minimum_slack_bins,
    pack_pieces,
    assign_bins,
)
from coverbook.llm.queries import TOKENIZER_FILE, packed_sequences
from coverbook.llm.tokenising import Encoder
from coverbook.operators.frames import small_table
from coverbook.sources.inputs import read_input
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [*" \t\n\x1c\x85\xa0.,!'’-7JeÀßíİΣ😀́̌", "'s", "The", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_ids_match_tokenizer(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer, {})
    text_strategy = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=1, max_size=3))
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert (list(ids), list(counts)) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_ids_match()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_bin_has_minimum_slack_given_its_longest_piece(lengths):
    remaining = Counter(lengths)
    for bin_lengths in minimum_slack_bins(lengths, 30):
        *others, longest = sorted(remaining.elements())
        subsets = (
            subset
            for size in range(len(others) + 1)
            for subset in combinations(others, size)
        )
        assert sum(bin_lengths) == max(
            t for t in (longest + sum(subset) for subset in subsets) if t <= 30
        )
        remaining.subtract(bin_lengths)
    assert not any(remaining.values())


def test_rejects_piece_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_bins(np.array([3, 9]), 8)


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer_file):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, n) for n in range(60)),
        "a " * 63,
        "a " * 64,
        prose(1, 20_000),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "x"), (None, None)]
    pieces = tokenise_and_split(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file, 64
    )
    packed = pack_pieces(with_conflicting_columns(pieces), 64, lot_pieces=400)
    assert_columns_preserved(packed.collect(), "length")

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, *ids[start : start + 64]) for start in range(0, len(ids), 64)
        )
    for sequence in assemble_sequences(packed).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")
        parts = np.split(ids, sequence.offsets[1:])
        actual.update((doc_id, *part) for doc_id, part in zip(sequence.doc_ids, parts))
        assert len(ids) <= 64
    assert actual == expected


def test_duplicate_pieces_are_distributed_across_packing_batches(spark, tiny_slices):
    pieces = small_table(
        spark, [(7, 0, 4)] * 1_000, "doc_id long, piece int, length long"
    )
    packed = pack_pieces(pieces, 8, lot_pieces=100).collect()
    assert (
        len({(row.sequence_id, row.offset) for row in packed}) == len(packed) == 1_000
    )
    assert max(row.sequence_id for row in packed) < 10 * 75


def test_handles_empty_input(spark, tokenizer_file):
    assert (
        pack_pieces(tokenise_and_split(documents(spark, []), tokenizer_file)).collect()
        == []
    )


def test_sample_documents_pack_into_minimum_number_of_sequences(
    spark, sample_dir, tokenizer_file
):
    docs = read_input(spark, sample_dir, "documents").collect()
    expected = set()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc in docs:
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, piece_tokens in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected.add(
                (
                    doc.doc_id,
                    piece,
                    4096 * piece,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    pieces = packed_sequences(spark, sample_dir).orderBy("offset").collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)

    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_length <= 4096
    assert len(sequences) == math.ceil(sum(piece.length for piece in pieces) / 4096)
