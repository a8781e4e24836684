"""Exact set similarity join in the metric space of Jaccard distance (after Jacox and Samet, 2008).

Pivots partition a region into Voronoi regions, and each set is a resident of its nearest pivot's
region. By the triangle inequality, a set can have a match in another region only if that region's
pivot is at most twice the join distance further away than its own. The set is replicated to such
regions, which are then joined independently: across the cluster while they are larger than a task,
and within the task after that.

Most texts are at distance 1 from nearly all others, and would lie on every partition boundary. A
virtual pivot at a fixed distance from every set gives them a separate region.

Pivots are ineffective in two cases. A large cluster of near-duplicates is too dense, and is linked
as a clique in the first region that it dominates. Texts composed of shared passages are too evenly
spaced, and are partitioned by their rarest shingles (prefix filtering). Any region that is still
too large is compared in tiles.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from coverbook.llm.links import (
    CLIQUE,
    COPIES,
    RESIDENT,
    SUMMARY_SCHEMA,
    clique_links,
    compare_in_tiles,
    summarise_links,
)
from coverbook.llm.shingles import SetFamily
from coverbook.operators.components import NODE
from coverbook.operators.dedupe import top_per_key
from coverbook.operators.frames import repartition_for_compute, union_all
from coverbook.operators.hot_groups import salted_join
from coverbook.sources.scratch import materialise

REGION = "region"
SHINGLES = "shingles"
KIND = "kind"

PIVOTS = 8
LEAF_SETS = 64
TILE_SETS = 1024

# Distance to the virtual pivot. Any value of at least 0.5 preserves the triangle inequality.
_OUTER_DISTANCE = 0.5
# A region with more than this fraction of its parent's load is too dense or uniform for pivots.
_STALL_RATIO = 0.75
_TYPICAL_SET_SIZE = 512
_CENTRE_SAMPLE_SIZE = 31
_EARLIER_KINDS = "earlier_kinds"
_MEMBER_COLUMNS = [REGION, NODE, COPIES, CLIQUE, SHINGLES, RESIDENT]


def join_regions(
    sets: DataFrame, prefixes: DataFrame, threshold_pct: int, tile_sets: int = TILE_SETS
) -> DataFrame:
    """Summarise links between sets in each `REGION` with Jaccard similarity >= `threshold_pct`.

    `sets` is a materialised table with a unique `NODE`, `COPIES` and `SHINGLES`. `prefixes` has rows
    of `NODE` and `KIND`, a blocking key such that any two similar sets share at least one. A task
    gets about `tile_sets` residents, or fewer if they are large.
    """
    load = greatest(size(SHINGLES) / _TYPICAL_SET_SIZE, lit(1.0)) / tile_sets
    members = sets.withColumns(
        {
            REGION: col(REGION).cast("string"),
            RESIDENT: lit(True),
            "parent_load": lit(np.inf),
        }
    )
    members, leaf_parts, summaries = (
        members.withColumn(CLIQUE, lit(None).cast("long")),
        [],
        [],
    )
    has_stalled = False
    for depth in count():
        oversized = _find_oversized_regions(members, load)
        if oversized.isEmpty():
            break
        members = materialise(
            _with_cliques(members, oversized, threshold_pct, clique_no=depth)
        )
        summaries.append(clique_links(members.filter(col(CLIQUE) == depth), [REGION]))
        oversized = _find_oversized_regions(members, load)
        has_stalled = has_stalled or not oversized.filter("is_stalled").isEmpty()
        splittable = oversized.filter(~col("is_stalled"))
        if splittable.isEmpty():
            break
        leaf_parts.append(
            salted_join(members, splittable, [REGION], "left_anti", [NODE])
        )
        members_to_split = salted_join(members, splittable, [REGION], "inner", [NODE])
        members = materialise(_split_regions(members_to_split, threshold_pct))

    def join_tile(
        tile: pa.Table, residents: np.ndarray, candidates: np.ndarray
    ) -> pa.Table:
        pairs = similar_pairs(
            SetFamily(tile[SHINGLES]), residents, candidates, threshold_pct
        )
        first, second = np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1)
        keep_mask = (first < second) | ~tile[RESIDENT].to_numpy()[second]
        keep_mask &= ~_lists_overlap(tile[_EARLIER_KINDS], first, second)
        return summarise_links(tile, first[keep_mask], second[keep_mask])

    leaves = union_all(part.select(*_MEMBER_COLUMNS) for part in (*leaf_parts, members))
    leaves = leaves.withColumn(_EARLIER_KINDS, array().cast("array<long>"))
    leaves = materialise(leaves) if leaf_parts else leaves
    leaves = _split_by_kind(leaves, prefixes, load) if has_stalled else leaves
    summaries.append(
        compare_in_tiles(leaves, [REGION], load, join_tile, SUMMARY_SCHEMA)
    )
    return union_all(summaries)


def _with_cliques(
    members: DataFrame, oversized: DataFrame, threshold_pct: int, clique_no: int
) -> DataFrame:
    """Assign one more clique in each oversized region.

    Its centre is the set of shingles found in a majority of the sampled unassigned residents.
    """
    unassigned = salted_join(
        members.filter(_is_unassigned_resident()),
        oversized,
        [REGION],
        "left_semi",
        [NODE],
        members,
    )
    sample = top_per_key(
        unassigned, [REGION], [xxhash64(NODE), NODE], _CENTRE_SAMPLE_SIZE, "voter"
    )
    centres = materialise(
        sample.withColumn("voters", F.count("*").over(Window.partitionBy(REGION)))
        .withColumn("shingle", explode(SHINGLES))
        .groupBy(REGION, "voters", "shingle")
        .count()
        .filter(2 * col("count") > col("voters"))
        .groupBy(REGION)
        .agg(collect_list("shingle").alias("centre"))
    )
    intersection_size = array_size(array_intersect(SHINGLES, "centre")).cast("long")
    union_size = array_size(SHINGLES) + array_size("centre") - intersection_size
    in_clique = _is_unassigned_resident() & (
        200 * intersection_size >= (100 + threshold_pct) * union_size
    )
    clique = when(in_clique, clique_no).otherwise(col(CLIQUE))
    members_with_centre = salted_join(members, centres, [REGION], "left", [NODE])
    return members_with_centre.withColumn(CLIQUE, clique).drop("centre")


def _is_unassigned_resident() -> Column:
    return col(RESIDENT) & isnull(CLIQUE)


def _find_oversized_regions(members: DataFrame, load: Column) -> DataFrame:
    """Find regions whose residents outside cliques exceed one task's capacity.

    `own_load` is those residents' load, and `shares` is the number of tasks needed for all members.
    """
    unassigned_load = F.sum(when(_is_unassigned_resident(), load))
    regions = members.groupBy(REGION).agg(
        unassigned_load.alias("own_load"),
        ceil(F.sum(load)).alias("shares"),
        (unassigned_load > F.max("parent_load") * _STALL_RATIO).alias("is_stalled"),
    )
    return materialise(regions.filter(col("own_load") > 1))


def _split_by_kind(leaves: DataFrame, prefixes: DataFrame, load: Column) -> DataFrame:
    """Partition each large region by blocking key (`KIND`) if that reduces its total tile count.

    A set is replicated to each of its sorted keys, and a pair counts only under its first shared key.
    """
    non_clique_load = F.sum(when(isnull(CLIQUE), col("load")))
    estimated_tiles = F.sum("load") * greatest(non_clique_load, lit(1.0))
    loads = leaves.select(REGION, NODE, CLIQUE, load.alias("load"))
    large_regions = (
        loads.groupBy(REGION)
        .agg(estimated_tiles.alias("as_one"))
        .filter(col("as_one") > 1)
    )
    regions_to_split = materialise(
        salted_join(loads, large_regions, [REGION], "inner", [NODE], leaves)
        .join(prefixes, NODE)
        .groupBy(REGION, "as_one", KIND)
        .agg(estimated_tiles.alias("tiles"))
        .groupBy(REGION, "as_one")
        .agg(F.sum("tiles").alias("by_kind"))
        .filter(col("by_kind") < col("as_one"))
    )
    if regions_to_split.isEmpty():
        return leaves
    blocking_keys = prefixes.groupBy(NODE).agg(
        sort_array(collect_set(KIND)).alias("kinds")
    )
    replicated = (
        salted_join(leaves, regions_to_split, [REGION], "left_semi", [NODE])
        .join(blocking_keys, NODE)
        .select("*", posexplode("kinds").alias("place", KIND))
        .withColumn(REGION, concat_ws("#", REGION, KIND))
        .withColumn(_EARLIER_KINDS, F.slice("kinds", 1, col("place")))
    )
    unsplit = salted_join(leaves, regions_to_split, [REGION], "left_anti", [NODE])
    return materialise(unsplit.unionByName(replicated.select(*leaves.columns)))


def _lists_overlap(
    lists: pa.ChunkedArray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return whether the lists at each pair of indices have an element in common."""
    if not len(first) or not len(pc.list_flatten(lists)):
        return np.zeros(len(first), bool)
    unique_rows, inverse = np.unique(first, return_inverse=True)
    intersection_sizes, _ = SetFamily(lists).overlaps(
        unique_rows, np.arange(len(lists))
    )
    return intersection_sizes[inverse, second] > 0


def _split_regions(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign members to Voronoi regions as residents or replicas, processing one shard per task."""
    sample_order = [xxhash64(REGION, NODE), NODE]
    pivots = top_per_key(
        members.filter(RESIDENT), [REGION], sample_order, PIVOTS, "pivot"
    )
    pivots = pivots.withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
    sharded = members.withColumns(
        {"pivot": lit(0), "share": pmod(xxhash64(NODE), "shares")}
    )

    def split_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("pivot")
        is_pivot = shard["pivot"].to_numpy() > 0
        family = SetFamily(shard[SHINGLES])
        member_indices = np.flatnonzero(~is_pivot)
        home_cells, in_window = voronoi_partition(
            family, np.flatnonzero(is_pivot), member_indices, threshold_pct
        )
        # Residents of two different regions are compared only in the lower-numbered region.
        is_resident = shard[RESIDENT].to_numpy()[member_indices]
        cells = np.arange(len(in_window))[:, None]
        cell, row = np.nonzero(in_window & (~is_resident | (cells <= home_cells)))
        assigned = shard.select(
            [REGION, NODE, COPIES, CLIQUE, SHINGLES, "own_load"]
        ).take(row)
        assigned = assigned.append_column(
            RESIDENT, pa.array(is_resident[row] & (cell == home_cells[row]))
        )
        return assigned.append_column("cell", pa.array(cell))

    schema = (
        f"{REGION} string, {NODE} long, {COPIES} long, {CLIQUE} long, {SHINGLES} array<long>, "
        f"own_load double, {RESIDENT} boolean, cell long"
    )
    return (
        repartition_for_compute(sharded.unionByName(pivots), REGION, "share")
        .groupBy(REGION, "share")
        .applyInArrow(split_shard, schema)
        .withColumn(REGION, concat_ws("/", REGION, "cell"))
        .select(*_MEMBER_COLUMNS, col("own_load").alias("parent_load"))
    )


def voronoi_partition(
    family: SetFamily, pivots: np.ndarray, set_indices: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's region, and a per-region mask of the sets that may match its residents.

    A pivot close to an earlier one is dropped, since all its residents would be replicated to the
    earlier pivot's region.
    """
    radius = 1 - threshold_pct / 100 + 1e-9
    is_redundant = np.tril(family.distances(pivots, pivots) <= 2 * radius, -1).any(
        axis=1
    )
    pivot_distances = family.distances(pivots[~is_redundant], set_indices)
    distances = np.vstack([pivot_distances, np.full(len(set_indices), _OUTER_DISTANCE)])
    max_distances = np.minimum(
        distances.min(axis=0) + 2 * radius, _OUTER_DISTANCE + radius
    )
    return distances.argmin(axis=0), distances <= max_distances


def similar_pairs(
    family: SetFamily, residents: np.ndarray, candidates: np.ndarray, threshold_pct: int
) -> Iterator[np.ndarray]:
    """Yield similar (resident, candidate) index pairs as arrays of shape (2, n)."""
    if len(residents) <= LEAF_SETS:
        intersection_sizes, union_sizes = family.overlaps(residents, candidates)
        row, column = np.nonzero(
            100 * intersection_sizes >= threshold_pct * union_sizes
        )
        yield np.stack([residents[row], candidates[column]])
        return

    pivots = np.random.default_rng(0).choice(residents, PIVOTS, replace=False)
    home_cells, _ = voronoi_partition(family, pivots, residents, threshold_pct)
    _, in_window = voronoi_partition(family, pivots, candidates, threshold_pct)
    for cell in np.unique(home_cells):
        cell_residents = residents[home_cells == cell]
        has_stalled = len(cell_residents) > _STALL_RATIO * len(residents)
        for chunk in np.array_split(
            cell_residents, -(-len(cell_residents) // LEAF_SETS) if has_stalled else 1
        ):
            yield from similar_pairs(
                family, chunk, candidates[in_window[cell]], threshold_pct
            )
