"""Connected components by iterative graph contraction.

Each pass merges every node into the lowest-ranked of itself and its neighbours. Ranks are
re-randomised by hashing, so on average a pass removes a constant fraction of the nodes for any graph
topology. Even a long path needs only O(log n) passes (Bögeholz, Brand and Todor, 2020).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from coverbook.operators.hot_groups import salted_join
from coverbook.sources.scratch import materialise, row_count

NODE = "node"
OTHER = "other"
COMPONENT = "component"

_PASSES_PER_DRAW = 3


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `NODE` and `COMPONENT` for every node with an edge to another node.

    `edges_df` must have non-null `NODE` and `OTHER` columns of the same orderable type. Each
    component is labelled with one of its nodes; which one is unspecified.
    """
    active_edges_df = _materialise_symmetric_edges(edges_df)
    target_dfs: list[DataFrame] = []
    while not target_dfs or row_count(active_edges_df):
        target_dfs.append(
            materialise(_choose_targets(active_edges_df, pass_no=len(target_dfs)))
        )
        active_edges_df = _materialise_symmetric_edges(
            _contract_edges(active_edges_df, target_dfs[-1])
        )

    labels_df = target_dfs.pop().toDF(NODE, COMPONENT)
    for targets_df in reversed(target_dfs):
        target_labels_df = labels_df.toDF("target", COMPONENT)
        joined_df = salted_join(
            targets_df, target_labels_df, ["target"], "left", spread_by=[NODE]
        )
        labels_df = joined_df.select(
            NODE, coalesce(COMPONENT, "target").alias(COMPONENT)
        )
    return labels_df


def with_component_totals(
    nodes_df: DataFrame, edges_df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add `aggregates`, computed per connected component, to each row of `nodes_df`.

    `NODE` must be unique. An isolated node forms its own component.
    """
    labelled_df = nodes_df.join(connected_components(edges_df), NODE, "left")
    labelled_df = materialise(
        labelled_df.withColumn(COMPONENT, coalesce(COMPONENT, NODE))
    )
    totals_df = labelled_df.groupBy(COMPONENT).agg(
        *(c.alias(name) for name, c in aggregates.items())
    )
    return salted_join(labelled_df, totals_df, [COMPONENT], "inner", [NODE]).drop(
        COMPONENT
    )


def _materialise_symmetric_edges(edges_df: DataFrame) -> DataFrame:
    forward = struct(NODE, OTHER)
    backward = struct(col(OTHER).alias(NODE), col(NODE).alias(OTHER))
    no_self_loops_df = edges_df.filter(col(NODE) != col(OTHER))
    return materialise(
        no_self_loops_df.select(inline(array(forward, backward))).distinct()
    )


def _choose_targets(edges_df: DataFrame, pass_no: int) -> DataFrame:
    """Return the `target` that each node merges into.

    Ranks stay fixed for a few passes, so a lowest-ranked node also absorbs its new neighbours.
    The first passes rank by node value. Callers link each group to its minimum member, so this
    contracts the resulting star graph in a single pass.
    """
    seed = pass_no // _PASSES_PER_DRAW

    def build_rank_key(name: str) -> Column:
        rank = xxhash64(lit(seed), name) if seed else lit(0)
        return struct(rank.alias("rank"), col(name).alias(NODE))

    lowest_ranked = F.min(least(build_rank_key(NODE), build_rank_key(OTHER)))
    return edges_df.groupBy(NODE).agg(lowest_ranked[NODE].alias("target"))


def _contract_edges(edges_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return each undirected edge once, with both endpoints replaced by their targets."""
    canonical_df = edges_df.filter(col(NODE) < col(OTHER))
    source_mapped_df = salted_join(
        canonical_df,
        targets_df.toDF(NODE, "near"),
        [NODE],
        "inner",
        [OTHER],
        like=edges_df,
    )
    mapped_df = salted_join(
        source_mapped_df,
        targets_df.toDF(OTHER, "far"),
        [OTHER],
        "inner",
        [NODE],
        like=edges_df,
    )
    return mapped_df.select(col("near").alias(NODE), col("far").alias(OTHER))
