"""Tests for embedding deduplication, checked against a brute-force pairwise comparison."""

import numpy as np
import pytest

from coverbook.llm.embedding_duplicates import (
    SearchConfig,
    measure_recall,
    with_embedding_groups,
)
from coverbook.llm.multi_index import MultiIndex, unit_vectors
from coverbook.llm.queries import embedding_duplicate_groups
from coverbook.operators.frames import small_table
from tests.llm.corpora import (
    assert_columns_preserved,
    brute_force_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def random_unit_vectors(seed: int, count: int, dimension: int = 32) -> np.ndarray:
    return unit_vectors(np.random.default_rng(seed).normal(size=(count, dimension)))


def rotate_to_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Return a vector with exactly the given cosine similarity to each input unit vector."""
    orthogonal = random_unit_vectors(seed, *vectors.shape)
    orthogonal = unit_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_nearest_cells_are_ordered_by_ascending_distance():
    index = MultiIndex.fit(random_unit_vectors(0, 500), 6)
    vectors = random_unit_vectors(1, 40)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.argsort(
        ((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1
    )
    for num_cells in (1, 4, 36):
        assert (
            index.nearest_cells(vectors, num_cells) == cells_by_distance[:, :num_cells]
        ).all()


def test_higher_recall_probes_more_cells_without_full_scan():
    sample = random_unit_vectors(0, 3_000)
    index = MultiIndex.fit(sample, 16)
    low_recall_cells, high_recall_cells = (
        index.cells_for_recall(sample, 0.93, recall) for recall in (0.8, 0.99)
    )
    assert low_recall_cells < high_recall_cells < 40


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    originals = random_unit_vectors(0, 1_500)
    vectors = np.concatenate(
        [
            originals,
            rotate_to_cosine(originals[:1_000], 0.9301, 1),
            rotate_to_cosine(originals[1_000:], 0.9299, 2),
        ]
    )
    embeddings_df = small_table(
        spark, [(n, list(3 * vector), 0) for n, vector in enumerate(vectors)], SCHEMA
    )
    config = SearchConfig(cell_vectors=16, sample_rows=1_000)
    grouped_df = with_embedding_groups(embeddings_df, config)
    actual_links = np.array(
        [row.n_links for row in grouped_df.orderBy("vec_id").collect()]
    )
    exact_links = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (
        actual_links <= exact_links
    ).all() and actual_links.sum() >= 0.98 * exact_links.sum()
    recall = actual_links[::10].sum() / exact_links[::10].sum()
    assert measure_recall(grouped_df, config, 10) == pytest.approx(recall)


def test_handles_dense_clusters_chains_and_invalid_vectors(spark):
    centre = np.repeat(random_unit_vectors(0, 1, 4), 70, axis=0)
    cluster = [
        *rotate_to_cosine(centre, 0.999, 1).tolist(),
        *rotate_to_cosine(centre, 0.975, 2).tolist(),
    ]
    chain = [[np.cos(step / 4), np.sin(step / 4), 0, 0] for step in range(8)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0, 0],
        [np.nan, 1, 0, 0],
        [np.inf, 1, 0, 0],
    ]
    valid_rows = [
        *((vector, 0) for vector in [*cluster, *[cluster[0]] * 50]),
        *(
            (vector, 1)
            for vector in [*chain, [1e300, 0, 0, 0], [1.0, 0], [2.0, 0], [1.0]]
        ),
    ]
    invalid_rows = [
        *((vector, 0) for vector in invalid_vectors * 2),
        (cluster[0], None),
        (cluster[0], None),
    ]
    rows = [(n, *row) for n, row in enumerate([*valid_rows, *invalid_rows])]
    rows = [(None, *valid_rows[1]), rows[2], *rows]
    embeddings_df = with_conflicting_columns(small_table(spark, rows, SCHEMA))
    result_rows = with_embedding_groups(
        embeddings_df, SearchConfig(recall=1.0, tile_vectors=32)
    ).collect()

    def is_linked(*indices: int) -> bool:
        (_, first, label), (_, second, other_label) = (rows[i] for i in indices)
        if max(indices) >= len(valid_rows) + 2 or (label, len(first)) != (
            other_label,
            len(second),
        ):
            return False
        return np.dot(*unit_vectors(np.array([first, second]))) >= 0.93

    ids = [row[0] for row in rows]
    expected = [
        (n, *group, n == group[1])
        for n, group in zip(ids, brute_force_components(ids, is_linked))
    ]
    actual = [
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_columns_preserved(result_rows, "label")


def test_handles_empty_input(spark, tmp_path):
    small_table(spark, [], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = embedding_duplicate_groups(spark, str(tmp_path))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )
