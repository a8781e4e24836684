"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coverbook.llm import metric_join
from coverbook.llm.links import compare_in_tiles
from coverbook.llm.metric_join import similar_pairs, voronoi_partition
from coverbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    with_duplicate_groups,
)
from coverbook.llm.queries import near_duplicate_groups
from coverbook.llm.shingles import SetFamily, shingle_sets
from coverbook.sources.inputs import read_input
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    edited,
    brute_force_components,
    prose,
    with_conflicting_columns,
)

WORDS = [f"w{n}" for n in range(900)]


def plain_shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_near_duplicates(rows: list) -> list[tuple]:
    """Return each row's shingle count, link count and the minimum ID in its connected component."""
    sets = [plain_shingles(row.text) for row in rows]

    def is_similar(left: int, right: int) -> bool:
        intersection = len(sets[left] & sets[right])
        return intersection and 100 * intersection >= 80 * (
            len(sets[left]) + len(sets[right]) - intersection
        )

    components = brute_force_components([row.doc_id for row in rows], is_similar)
    return [
        (len(shingles), *component) for shingles, component in zip(sets, components)
    ]


def make_overlapping_texts() -> list[str]:
    """Build a long chain of shifted texts, a dense cluster, and texts that share only a template."""
    return [
        *(" ".join(WORDS[start : start + 60]) for start in range(0, 700, 4)),
        *(edited(prose(1, 120), seed, 1 + seed % 3) for seed in range(90)),
        *(f"{prose(2, 100)} {prose(100 + seed, 8 + seed % 12)}" for seed in range(60)),
    ]


def test_shingle_overlaps_match_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A b c d e a b c d e",
        "É b",
        "é b",
        "a" * 99,
        "a" * 98 + "b",
    ]
    actual = [set(shingles) for shingles in shingle_sets(pa.array(texts), 5)]
    expected = list(map(plain_shingles, texts))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_voronoi_partitioning_finds_each_pair_once_and_prunes_most_comparisons():
    family = SetFamily(
        pa.chunked_array([shingle_sets(pa.array(make_overlapping_texts()), 5)])
    )
    indices = np.arange(len(family.sizes))
    intersection, union = family.overlaps(indices, indices)
    actual = np.concatenate(list(similar_pairs(family, indices, indices, 80)), axis=1)
    assert sorted(zip(*actual)) == sorted(
        zip(*np.nonzero(100 * intersection >= 80 * union))
    )
    assert voronoi_partition(family, indices[::40], indices, 80)[1][:-1].mean() < 0.2


def test_handles_threshold_boundaries_duplicates_and_edge_cases(spark):
    long_text = prose(5, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(WORDS[:size]) for size in (84, 104, 131)),
        *(" ".join(WORDS[500 : 500 + size]) for size in (8, 9)),
        *(long_text, edited(long_text, 0, 300), long_text[:100_000]),
    ]
    rows = [
        *enumerate(texts),
        (90, "same row"),
        (90, "same row"),
        (None, "Same  row"),
        (None, "z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = with_duplicate_groups(docs).collect()
    assert len(actual) == len(rows)
    assert [
        (row.n_shingles, row.n_links, row.component_id) for row in actual
    ] == brute_force_near_duplicates(actual)

    deduplicated = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        {row.component_id for row in actual}
    )
    assert_columns_preserved(actual + deduplicated)


def test_handles_regions_too_large_for_one_task(spark):
    templated_texts = (f"{prose(3, 80)} {number}" for number in range(150))
    docs = documents(
        spark,
        enumerate(
            [*make_overlapping_texts(), *templated_texts, *[prose(1, 120)] * 200]
        ),
    )
    actual = with_duplicate_groups(
        docs.repartition(3), SimilarityConfig(tile_sets=40)
    ).collect()
    assert [
        (row.n_shingles, row.n_links, row.component_id) for row in actual
    ] == brute_force_near_duplicates(actual)


@pytest.fixture
def tiled_members(monkeypatch) -> list:
    """Capture the members of the leaf regions that the join passes to compare_in_tiles."""
    members = []

    def compare_spy(leaves, *args):
        members.extend(leaves.select("region", "resident", "clique").collect())
        return compare_in_tiles(leaves, *args)

    monkeypatch.setattr(metric_join, "compare_in_tiles", compare_spy)
    return members


def test_connected_dense_clusters_each_form_a_clique(spark, tiled_members):
    chain = [" ".join(WORDS[start : start + 60]) for start in range(0, 164, 4)]
    cluster_texts = [
        f"{text} {number}" for text in chain[::20] for number in range(100)
    ]
    docs = documents(spark, enumerate([*chain, *cluster_texts]))
    actual = with_duplicate_groups(docs, SimilarityConfig(tile_sets=50)).collect()
    assert [
        (row.n_shingles, row.n_links, row.component_id) for row in actual
    ] == brute_force_near_duplicates(actual)
    assert sum(
        member.resident and member.clique is None for member in tiled_members
    ) <= len(chain)


def test_texts_sharing_passages_are_split_into_bounded_regions(spark, tiled_members):
    rng = random.Random(0)
    passages = [prose(seed, 40) for seed in range(300)]
    passage_samples = [rng.sample(passages, 12) for _ in range(400)]
    texts = [
        *map(" ".join, passage_samples),
        *(" ".join(sample[::-1]) for sample in passage_samples[:80]),
    ]
    docs = documents(spark, enumerate(texts))
    actual = with_duplicate_groups(docs, SimilarityConfig(tile_sets=40)).collect()
    assert [
        (row.n_shingles, row.n_links, row.component_id) for row in actual
    ] == brute_force_near_duplicates(actual)
    assert sum(row.n_links for row in actual) == 160
    assert max(Counter(member.region for member in tiled_members).values()) <= 40


def test_handles_empty_input(spark):
    assert with_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    docs = read_input(spark, input_dir, "documents").collect()
    actual = near_duplicate_groups(spark, input_dir).collect()
    expected = dict(
        zip((doc.doc_id for doc in docs), brute_force_near_duplicates(docs))
    )
    assert {
        r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in actual
    } == expected
