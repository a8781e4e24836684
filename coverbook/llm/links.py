"""Shared helpers for similarity joins: comparison in bounded tiles, and link summaries.

A group, such as an index cell, contains residents (members assigned to it) and replicas from other
groups. Every resident is compared with every other member, but pairs are never materialised as rows.
A task emits each member's link count and one link that preserves connectivity, so its output is no
larger than its input.

By the triangle inequality, near-duplicates within half the distance threshold of a common centre
form a clique. Its links are counted without pairwise comparisons, so a large cluster of
near-duplicates is processed in linear time.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from coverbook.functions.text import is_true
from coverbook.operators.components import NODE, OTHER, with_component_totals
from coverbook.operators.frames import repartition_for_compute
from coverbook.operators.hot_groups import salted_join
from coverbook.sources.scratch import materialise

RESIDENT = "resident"
COPIES = "copies"
CLIQUE = "clique"
N_LINKS = "n_links"
SUMMARY_SCHEMA = f"{NODE} long, {OTHER} long, {N_LINKS} long"

# Takes a tile's members sorted by ascending node, and the row indices of the residents and
# candidates to compare. A pair of residents is compared twice, once in each direction.
TileFunction = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def compare_in_tiles(
    members: DataFrame,
    keys: Sequence[str],
    load: Column,
    tile_fn: TileFunction,
    schema: str,
) -> DataFrame:
    """Apply `tile_fn`, pairing each `RESIDENT` with each member of its group in exactly one tile.

    `load` is the fraction of a tile's side that one member occupies. A larger group is split into a
    grid, with residents hash-partitioned across rows and all members across columns. The residents
    of each `CLIQUE` get a separate grid, whose columns exclude that clique.
    """
    n_rows, n_cols = (greatest(ceil(axis), lit(1)) for axis in ("rows", "columns"))
    row_index = pmod(xxhash64(NODE), n_rows)
    col_index = pmod(xxhash64(NODE), n_cols)
    has_row = col(RESIDENT) & (isnull("rows") | col(CLIQUE).eqNullSafe(col("grid")))
    has_column = ~is_true(col(CLIQUE) == col("grid"))

    row_tiles = when(
        has_row, sequence(row_index * n_cols, row_index * n_cols + n_cols - 1)
    )
    col_tiles = when(
        has_column, sequence(col_index, col_index + (n_rows - 1) * n_cols, n_cols)
    )
    tiled = (
        salted_join(
            members, _plan_tile_grids(members, keys, load), keys, "left", [NODE]
        )
        .filter(isnull("rows") | (least("rows", "columns") > 0))
        .withColumn(
            "tile",
            explode(coalesce(array_union(row_tiles, col_tiles), row_tiles, col_tiles)),
        )
        .withColumn("in_row", has_row & (floor(col("tile") / n_cols) == row_index))
        .withColumn("in_column", has_column & (col("tile") % n_cols == col_index))
        .drop("rows", "columns")
    )

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(NODE)
        return tile_fn(
            tile, *(np.flatnonzero(tile[flag]) for flag in ("in_row", "in_column"))
        )

    tile_keys = [*keys, "grid", "tile"]
    return (
        repartition_for_compute(tiled, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare, schema)
    )


def _plan_tile_grids(
    members: DataFrame, keys: Sequence[str], load: Column
) -> DataFrame:
    """Compute the load on the `rows` and `columns` of each `grid`, for groups exceeding one tile."""
    grids = members.groupBy(*keys, col(CLIQUE).alias("grid")).agg(
        F.sum(when(col(RESIDENT), load).otherwise(0)).alias("rows"),
        F.sum(load).alias("own"),
    )
    excluded_load = when(isnotnull("grid"), col("own")).otherwise(0)
    return materialise(
        grids.withColumn("total", F.sum("own").over(Window.partitionBy(*keys)))
        .filter(col("total") > 1)
        .select(*keys, "grid", "rows", (col("total") - excluded_load).alias("columns"))
    )


def clique_links(nodes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarise the links among nodes with the same `keys` and `CLIQUE`."""
    members = nodes.filter(isnotnull(CLIQUE)).select(*keys, CLIQUE, NODE, COPIES)
    aggregations = F.min(NODE).alias(OTHER), F.sum(COPIES).alias("size")
    cliques = members.groupBy(*keys, CLIQUE).agg(*aggregations)
    joined = salted_join(members, cliques, [*keys, CLIQUE], "inner", [NODE])
    return joined.select(NODE, OTHER, (col("size") - col(COPIES)).alias(N_LINKS))


def summarise_links(tile: pa.Table, first: np.ndarray, second: np.ndarray) -> pa.Table:
    """Return the minimum reachable node and the link count for each linked member of a tile.

    The count sums the neighbours' `COPIES`. Links within a clique are handled by `clique_links`.
    """
    cliques = tile[CLIQUE].fill_null(-1).to_numpy()
    outside_clique = (cliques[first] < 0) | (cliques[first] != cliques[second])
    first = first[outside_clique]
    second = second[outside_clique]
    nodes = tile[NODE].to_numpy()
    copies = tile[COPIES].to_numpy()
    counts = np.bincount(first, copies[second], len(nodes))
    counts += np.bincount(second, copies[first], len(nodes))
    parents = np.arange(len(nodes))
    while len(first):
        np.minimum.at(parents, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[first] != parents[second]
        first = parents[first[unmerged]]
        second = parents[second[unmerged]]
    linked = np.flatnonzero(counts)
    columns = nodes[linked], nodes[parents[linked]], counts[linked].astype(np.int64)
    return pa.table(list(columns), [NODE, OTHER, N_LINKS])


def with_groups(
    nodes: DataFrame, summaries: DataFrame, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Add each node's `N_LINKS`, including its exact duplicates, and its component's aggregates."""
    summaries = materialise(summaries)
    link_counts = summaries.groupBy(NODE).agg(F.sum(N_LINKS).alias(N_LINKS))
    n_links = coalesce(N_LINKS, lit(0)) + col(COPIES) - 1
    nodes_with_counts = nodes.join(link_counts, NODE, "left").withColumn(
        N_LINKS, n_links
    )
    return with_component_totals(nodes_with_counts, summaries, aggregations)
