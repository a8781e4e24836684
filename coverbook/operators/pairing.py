"""Many-to-many equi-join that limits skew by splitting each key into tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from coverbook.operators.hot_groups import salted_join, materialise_if_large
from coverbook.sources.scratch import materialise, row_count

FIRST, SECOND = "first", "second"
TILE_SIDE = 1_000


def pair_up(
    df: DataFrame,
    keys: Sequence[str],
    payload: Column,
    first_filter: Column | bool = True,
    second_filter: Column | bool = True,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Self-join on `keys`, pairing rows matching `first_filter` with rows matching `second_filter`.

    Returns the join keys and each side's `payload` as `FIRST` and `SECOND`. Filters on the result
    are pushed into the join. Keys with a single row are dropped before the join.

    Each key is split into a grid of tiles. The first side is hashed to grid rows and the second to
    grid columns, so every pair lands in exactly one tile. Nearly all keys need only one tile.
    """
    filters = {FIRST: lit(first_filter), SECOND: lit(second_filter)}
    bucket_counts = [
        ceil(count_if(filters[side]) / tile_side).alias(f"{side}_lines")
        for side in filters
    ]
    grid_sizes_df = materialise_if_large(
        df.groupBy(*keys)
        .agg(count("*").alias("_members"), *bucket_counts)
        .filter(
            (col("_members") > 1) & (least(f"{FIRST}_lines", f"{SECOND}_lines") > 0)
        ),
        at_most=row_count(df),
    )
    joined_df = materialise(
        salted_join(df, grid_sizes_df, keys, "inner", spread_by=[payload])
    )

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        return joined_df.filter(filters[side]).select(
            *keys,
            payload.alias(side),
            pmod(xxhash64(payload), f"{side}_lines").alias(f"{side}_line"),
            explode(sequence(lit(0), col(f"{other_side}_lines") - 1)).alias(
                f"{other_side}_line"
            ),
        )

    tile_keys = [*keys, f"{FIRST}_line", f"{SECOND}_line"]
    return (
        assign_tiles(FIRST, SECOND)
        .join(assign_tiles(SECOND, FIRST), tile_keys)
        .select(*keys, FIRST, SECOND)
    )
