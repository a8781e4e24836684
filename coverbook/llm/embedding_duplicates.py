"""Group near-duplicate embeddings by cosine similarity using an inverted multi-index.

The index is fitted on a bounded sample, and every distinct vector is assigned to its nearest cell.
Each vector probes as many neighbouring cells as the target recall requires, and is compared with
their vectors by exact cosine similarity. There are no false positives and few false negatives.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from coverbook.llm.arrays import concat_ranges, list_array
from coverbook.llm.frames import (
    bounded_sample,
    restore_input_columns,
    stores_result,
    alias_input_columns,
)
from coverbook.llm.links import (
    CLIQUE,
    COPIES,
    N_LINKS,
    RESIDENT,
    SUMMARY_SCHEMA,
    clique_links,
    compare_in_tiles,
    summarise_links,
    with_groups,
)
from coverbook.llm.multi_index import MultiIndex, unit_vectors
from coverbook.operators.components import NODE
from coverbook.operators.hot_groups import salted_join
from coverbook.sources.scratch import materialise, cache_row_count

_VECTOR_SPACE_KEYS = ["label", "dimension"]
_MIN_CODEBOOK_SIZE = 4
# Number of sampled vectors tried as clique seeds, and minimum sampled near-duplicates per clique.
_CLIQUE_SEEDS, _CLIQUE_SAMPLES = 256, 16


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the similarity search.

    `cosine` is the minimum similarity for a link, and `recall` is the target recall at exactly that
    threshold. More similar pairs have higher recall. The codebooks are fitted on at most
    `sample_rows` vectors, and sized so that the most frequent label has about `cell_vectors` vectors
    per cell. `tile_vectors` bounds the work per task and doesn't affect the result.
    """

    cosine: float = 0.93
    recall: float = 0.995
    sample_rows: int = 50_000
    cell_vectors: int = 128
    tile_vectors: int = 1024


def with_embedding_groups(
    embeddings: DataFrame,
    search: SearchConfig = SearchConfig(),
    vector_col: str = "embedding",
    label_col: str = "label",
    id_col: str = "vec_id",
) -> DataFrame:
    """Group near-duplicate embeddings, adding `n_links`, `component_id` and `kept`.

    `n_links` counts the other rows linked directly, `component_id` is the minimum id in the row's
    connected component, and `kept` is true if that is the row's own id. Only vectors with the same
    label and dimension are compared. Rows with a null label, or with a vector that is null, zero or
    contains a null or non-finite value, have no links. Repeated rows link like any other duplicates,
    and null ids are ignored when choosing the minimum.
    """
    keyed = embeddings.select(
        *alias_input_columns(embeddings),
        *_prepare_vector_columns(vector_col, label_col, id_col),
    )
    groups = _group_vectors(keyed, search)
    return (
        salted_join(
            cache_row_count(keyed, embeddings.count()),
            groups,
            ["label", "vector"],
            "left",
            ["id"],
        )
        .fillna(0, [N_LINKS])
        .withColumn("component_id", coalesce("component_id", "id"))
        .withColumn("kept", col("component_id").eqNullSafe(col("id")))
        .select(*restore_input_columns(embeddings, N_LINKS, "component_id", "kept"))
    )


def measure_recall(
    grouped: DataFrame,
    search: SearchConfig = SearchConfig(),
    sample_modulus: int = 100,
    vector_col: str = "embedding",
    label_col: str = "label",
    id_col: str = "vec_id",
) -> float:
    """Return the fraction of true links that `with_embedding_groups` found, or 1 if there are none.

    Rows whose id is divisible by `sample_modulus` are compared with all rows, one tile at a time.
    """

    def count_links(
        tile: pa.Table, queries: np.ndarray, candidates: np.ndarray
    ) -> pa.Table:
        first, second = _close_pairs(tile, queries, candidates, search.cosine)
        return pa.table({N_LINKS: [int((first != second).sum())]})

    vectors = materialise(
        grouped.select(N_LINKS, *_prepare_vector_columns(vector_col, label_col, id_col))
        .dropna(subset="vector")
        .withColumns({"dimension": size("vector"), NODE: monotonically_increasing_id()})
        .withColumn(RESIDENT, (col("id") % sample_modulus).eqNullSafe(0))
        .withColumn(CLIQUE, lit(None).cast("long"))
    )
    load = lit(1 / search.tile_vectors)
    exact_counts = compare_in_tiles(
        vectors, _VECTOR_SPACE_KEYS, load, count_links, f"{N_LINKS} long"
    )
    found, expected = (
        df.agg(F.sum(N_LINKS)).first()[0]
        for df in (vectors.filter(RESIDENT), exact_counts)
    )
    return found / expected if expected else 1.0


def _prepare_vector_columns(
    vector_col: str, label_col: str, id_col: str
) -> list[Column]:
    """Return `id`, `label` and `vector` columns, with a null vector if the row can't be linked."""
    is_finite = forall(vector_col, lambda x: F.abs(x) < math.inf)
    is_valid = (
        col(label_col).isNotNull() & is_finite & exists(vector_col, lambda x: x != 0)
    )
    valid_vector = when(is_valid, col(vector_col))
    return [
        col(id_col).alias("id"),
        col(label_col).alias("label"),
        valid_vector.alias("vector"),
    ]


@stores_result
def _group_vectors(keyed: DataFrame, search: SearchConfig) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct `label` and `vector`."""
    distinct = materialise(
        keyed.dropna(subset="vector")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), count("*").alias(COPIES))
        .withColumns({"dimension": size("vector"), NODE: monotonically_increasing_id()})
    )
    indexed = distinct.withColumn("place", _assign_index_cells(distinct, search))
    indexed = materialise(
        indexed.select(*_VECTOR_SPACE_KEYS, NODE, COPIES, "vector", "place.*")
    )
    is_resident = col("cell") == col("home")
    members = indexed.withColumns(
        {"home": col("cells")[0], "cell": explode("cells")}
    ).withColumns({RESIDENT: is_resident, "cells": when(is_resident, col("cells"))})

    def link_tile(
        tile: pa.Table, residents: np.ndarray, candidates: np.ndarray
    ) -> pa.Table:
        first, second = _close_pairs(tile, residents, candidates, search.cosine)
        # Vectors that probe each other's home cells match twice. Count the pair in the lower node's.
        cells = tile["cells"].combine_chunks()
        home_cells = tile["home"].to_numpy()
        probe_keys = pc.list_flatten(cells).to_numpy() * len(
            tile
        ) + pc.list_parent_indices(cells)
        keep_mask = (first < second) | ~np.isin(
            home_cells[second] * len(tile) + first, probe_keys
        )
        return summarise_links(tile, first[keep_mask], second[keep_mask])

    load = lit(1 / search.tile_vectors)
    links = compare_in_tiles(
        members, [*_VECTOR_SPACE_KEYS, "cell"], load, link_tile, SUMMARY_SCHEMA
    )
    links = links.unionByName(clique_links(indexed, _VECTOR_SPACE_KEYS))
    groups = with_groups(
        distinct.select(NODE, COPIES, "id"), links, {"component_id": F.min("id")}
    )
    return distinct.join(groups, NODE).select(
        "label", "vector", N_LINKS, "component_id"
    )


def _assign_index_cells(distinct: DataFrame, search: SearchConfig) -> Column:
    """Fit the index and return each vector's `cells` to probe, nearest first, and its clique."""
    assignment_type = f"struct<cells: array<long>, {CLIQUE}: long>"
    raw_sample = bounded_sample(
        distinct.select("vector"), search.sample_rows
    ).toArrow()["vector"]
    if not len(raw_sample):
        return lit(None).cast(assignment_type)
    most_common_dimension = np.bincount(pc.list_value_length(raw_sample)).argmax()
    sample = _to_unit_vectors(raw_sample, most_common_dimension)
    max_group_size = (
        distinct.groupBy(*_VECTOR_SPACE_KEYS).count().agg(F.max("count")).first()[0]
    )
    index = MultiIndex.fit(
        sample,
        max(_MIN_CODEBOOK_SIZE, math.isqrt(max_group_size // search.cell_vectors)),
    )
    n_probes = index.cells_for_recall(sample, search.cosine, search.recall)
    centroids = _dense_cluster_centroids(sample, search.cosine)
    half_angle_cosine = math.sqrt((1 + search.cosine) / 2) + 1e-9

    @arrow_udf(assignment_type)
    def assign_cells(vectors: pa.Array) -> pa.Array:
        normalised = _to_unit_vectors(vectors, index.dimension)
        cells = list_array(
            index.nearest_cells(normalised, n_probes).ravel(),
            np.full(len(normalised), n_probes),
        )
        is_near = normalised @ centroids.T >= half_angle_cosine
        is_near &= pc.list_value_length(vectors).to_numpy()[:, None] == index.dimension
        clique = np.where(is_near, np.arange(len(centroids)), -1).max(
            axis=1, initial=-1
        )
        fields = cells, pa.array(clique, mask=clique < 0)
        return pa.StructArray.from_arrays(fields, ["cells", CLIQUE])

    return assign_cells("vector")


def _dense_cluster_centroids(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the unit-length centroids of the dense near-duplicate clusters in a sample."""
    sums = []
    is_unassigned = np.ones(len(sample), bool)
    for seed in range(min(_CLIQUE_SEEDS, len(sample))):
        if (
            is_unassigned[seed]
            and (in_cluster := sample @ sample[seed] >= min_cosine).sum()
            >= _CLIQUE_SAMPLES
        ):
            sums.append(sample[in_cluster].sum(axis=0))
            is_unassigned &= ~in_cluster
    return unit_vectors(np.reshape(sums, (-1, sample.shape[1])))


def _close_pairs(
    tile: pa.Table, residents: np.ndarray, candidates: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    normalised = _to_unit_vectors(tile["vector"], tile["dimension"][0].as_py())
    row, column = np.nonzero(
        normalised[residents] @ normalised[candidates].T >= min_cosine
    )
    return residents[row], candidates[column]


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert Arrow lists to unit vectors, truncating or zero-padding them to `dimension`."""
    sizes = pc.list_value_length(vectors).to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = concat_ranges(0 * sizes, sizes)
    in_bounds = column < dimension
    matrix = np.zeros((len(sizes), dimension))
    matrix[row[in_bounds], column[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    return unit_vectors(matrix)
