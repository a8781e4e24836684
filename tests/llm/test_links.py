"""Tests for tiled comparison: which pairs are compared, and how many times."""

from collections import Counter
from itertools import product

import pyarrow as pa
from pyspark.sql.functions import lit

from coverbook.llm.links import compare_in_tiles
from coverbook.operators.frames import small_table


def test_tiles_are_bounded_and_skip_pairs_within_a_clique(spark):
    hot_key_rows = [
        (0, node, node % 3 > 0, {0: None, 1: 1}.get(node % 10, 0))
        for node in range(200)
    ]
    members = [*hot_key_rows, (1, 200, True, None), (1, 201, False, None)]
    members_df = small_table(
        spark, members, "key int, node long, resident boolean, clique long"
    )

    def list_tile_nodes(tile, residents, partners):
        sides = [
            [tile["node"].take(indices).to_pylist()]
            for indices in (residents, partners)
        ]
        return pa.table(
            [pa.array(side, pa.list_(pa.int64())) for side in sides], ["own", "far"]
        )

    schema = "own array<long>, far array<long>"
    tiles = compare_in_tiles(
        members_df, ["key"], lit(1 / 16), list_tile_nodes, schema
    ).collect()
    expected = [
        (node, other_node)
        for (key, node, resident, clique), (
            other_key,
            other_node,
            _,
            other_clique,
        ) in product(members, members)
        if key == other_key and resident and (clique is None or clique != other_clique)
    ]
    assert Counter(pair for tile in tiles for pair in product(*tile)) == Counter(
        expected
    )
    assert max(len(side) for tile in tiles for side in tile) <= 32
