"""Tests for repeated passage removal against a brute-force sliding-window count."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverbook.llm.queries import repeated_passage_removal
from coverbook.llm.repeated_passages import remove_repeats
from coverbook.llm.segments import find_segments
from coverbook.llm.suffix_sort import build_suffix_matrix, sort_suffixes
from coverbook.sources.inputs import read_input
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    edited,
    prose,
    with_conflicting_columns,
)


def brute_force_remove_repeats(texts: list, window_size: int) -> list[tuple]:
    """Return the removed byte ranges and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[n : n + window_size]
        for data in encoded_texts
        for n in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded_texts:
        repeat_mask = bytearray(len(data))
        for n in range(len(data) - window_size + 1):
            if counts[data[n : n + window_size]] > 1:
                repeat_mask[n : n + window_size] = b"\1" * window_size
        remaining = b"".join(
            data[slice(*gap.span())] for gap in re.finditer(b"\0+", repeat_mask)
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", repeat_mask)], remaining)
        )
    return results


def assert_matches_brute_force(docs, window_size: int, **options) -> list:
    rows = remove_repeats(docs, window_size, **options).collect()
    actual = [(list(map(tuple, row.removed)), bytes(row.kept)) for row in rows]
    assert len(rows) == docs.count() and actual == brute_force_remove_repeats(
        [row.text for row in rows], window_size
    )
    return rows


def all_suffixes(text: bytes, depth: int) -> np.ndarray:
    starts = np.arange(len(text))
    return build_suffix_matrix(
        np.frombuffer(text, np.uint8), starts, len(text) - starts, depth
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=2, max_size=90).map(bytes),
    st.integers(1, 40),
)
def test_suffixes_are_sorted_within_their_groups(text, depth):
    middle = len(text) // 2
    order, lcp = sort_suffixes(all_suffixes(text, depth), np.array([0, middle]))
    assert list(order) == sorted(
        range(len(text)), key=lambda n: (n >= middle, text[n : n + depth])
    )
    assert lcp[0] == lcp[middle] == -1


def test_detects_hash_collision_and_retries_with_next_base():
    text = b"".join(b"ab" * 20 + bytes([last_byte]) for last_byte in b"zyxwv")
    suffixes = all_suffixes(text, 64)
    colliding_base = 1 << 32
    with pytest.raises(ArithmeticError):
        sort_suffixes(suffixes, np.array([0]), bases=[colliding_base])
    order, _ = sort_suffixes(suffixes, np.array([0]), bases=[colliding_base, 1_000_003])
    assert list(order) == sorted(range(len(text)), key=lambda n: text[n : n + 64])


def test_periodic_text_produces_few_segments():
    line = np.frombuffer(b"-=" * 100_000, np.uint8)
    assert (
        sum(
            len(segments.row)
            for segments in find_segments(line, np.array([0, len(line)]), 200)
        )
        < 10
    )


def test_handles_shared_passages_duplicates_and_edge_cases(spark):
    passage = prose(1, 80)
    ascii_only = prose(2, 90).replace("é", "e")
    long_text = prose(3, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(10 + n, 50)} {passage} {prose(20 + n, 50)}" for n in range(3)),
        *(f"{sep}{ascii_only[:199]}{sep}{ascii_only[250:450]}{sep}" for sep in "#%"),
        f"{prose(4, 60)}|{prose(5, 9)}|{prose(4, 60)}",
        prose(6, 60)[:150],
        prose(6, 60)[150:],
        prose(6, 60),
        *(
            "a" * 200,
            "b" * 201,
            "c" * 140_000,
            f"{prose(7, 50)} {'xyz' * 90} end",
            "uv" * 100,
        ),
        *(long_text, long_text[120_000:150_000]),
    ]
    rows = [
        *enumerate(texts),
        (0, prose(8, 70)),
        (0, prose(8, 70)),
        (None, passage),
        (None, "y"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_columns_preserved(assert_matches_brute_force(docs, 200))


def test_handles_groups_too_large_for_one_sort(spark):
    shared_passage = prose(1, 14)
    rng = np.random.default_rng(0)
    texts = [
        *(
            f"{prose(n, 6)} {shared_passage[n % 9 :]} {prose(-n, 6)}"
            for n in range(2, 90)
        ),
        *(edited(prose(0, 40), n, 1) for n in range(60)),
        *[prose(99, 20)] * 150,
        *("".join(rng.choice(["a", "b"], 300, p=[0.85, 0.15])) for _ in range(20)),
    ]
    assert_matches_brute_force(
        documents(spark, enumerate(texts)).repartition(3), 30, group_segments=24
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    docs = read_input(spark, input_dir, "documents").collect()
    expected = {}
    for doc, (removed_spans, remaining) in zip(
        docs, brute_force_remove_repeats([doc.text for doc in docs], 200)
    ):
        size = len(doc.text.encode())
        expected[doc.doc_id] = (
            size,
            size - len(remaining),
            len(removed_spans),
            hashlib.sha256(remaining).hexdigest(),
        )
    assert {
        r[0]: r[1:] for r in repeated_passage_removal(spark, input_dir).collect()
    } == expected
