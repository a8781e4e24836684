"""Compute `lead` over a global ordering without moving the whole table into a single partition."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    from_json,
    get,
    lead,
    lit,
    pmod,
    when,
    xxhash64,
)

from coverbook.operators.frames import repartition_for_compute
from coverbook.session import get_shuffle_partitions

RANGES_PER_PARTITION = 16


def with_successor(df: DataFrame, key: str, values: Mapping[str, Column]) -> DataFrame:
    """Return the integer `key`, each of the `values`, and the next row's value as `next_<name>`.

    Rows are ordered by ascending key and then by their values, wrapping around from the last row
    to the first. A row with a null key is its own successor.

    The table is range-partitioned on sampled keys, and the first row of each range is also copied
    to the previous range. The table is shuffled once, and the values are computed after the shuffle.
    """
    starts = _range_starts(df, key)
    start_array = from_json(lit(json.dumps(starts)), "array<long>")
    key_col, range_index = col(key), col("_home")
    ranged_df = (
        df.withColumn("_home", _floor_index(start_array, len(starts), key_col))
        .withColumn(
            "_guest", explode(_boundary_copy_flags(key_col == start_array[range_index]))
        )
        .withColumn(
            "_range",
            when(key_col.isNull(), -1 - pmod(xxhash64(*df.columns), lit(1 << 30)))
            .when(col("_guest"), pmod(range_index - 1, lit(len(starts))))
            .otherwise(range_index),
        )
    )
    values_df = repartition_for_compute(ranged_df, "_range").select(
        key, "_range", "_guest", *(value.alias(name) for name, value in values.items())
    )
    window_spec = Window.partitionBy("_range").orderBy("_guest", key, *values)
    lead_columns = {
        f"next_{name}": when(key_col.isNull(), col(name)).otherwise(
            lead(name).over(window_spec)
        )
        for name in values
    }
    return (
        values_df.withColumns(lead_columns)
        .filter(~col("_guest"))
        .drop("_range", "_guest")
    )


def _range_starts(df: DataFrame, key: str) -> list[int]:
    """Return the minimum key plus a bounded sample of keys, which only affects load balancing."""
    keys_df = df.select(key).dropna()
    min_key, count = keys_df.agg(F.min(key), F.count("*")).first()
    target_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    fraction = min(target_ranges / max(count, 1), 1 / RANGES_PER_PARTITION)
    sampled_rows = keys_df.sample(fraction, seed=0).distinct().take(2 * target_ranges)
    return sorted({min_key or 0, *(row[0] for row in sampled_rows)})


def _boundary_copy_flags(is_range_start: Column) -> Column:
    return when(is_range_start, lit([False, True])).otherwise(lit([False]))


def _floor_index(sorted_array: Column, size: int, value: Column) -> Column:
    """Binary search for the index of the last element less than or equal to `value`."""
    steps = lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)
