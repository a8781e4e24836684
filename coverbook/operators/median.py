"""Exact distributed median that avoids collecting a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, when

from coverbook.operators.hot_groups import materialise_if_large
from coverbook.operators.ordered_groups import (
    OrderedGroups,
    running_first,
    running_total,
)


def median_with_totals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggregates: Mapping[str, Column],
    at_most: int,
) -> DataFrame:
    """Compute `aggregates` and `median_<value_col>` per group. `value_col` must be non-null.

    For an even count the median is the mean of the two middle values. Each group's distinct
    values are counted and then scanned in order, after a subtotal row holding the group's size and
    aggregates. `at_most` is an upper bound on the row count.
    """
    counts_df = df.groupingSets([[*keys, value_col], list(keys)], *keys, value_col).agg(
        count("*").alias("_rows"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    is_value_row = isnotnull(value_col)
    frequency = col("_rows")
    cumulative_df = (
        OrderedGroups.of(
            materialise_if_large(counts_df, at_most), keys, [is_value_row, value_col]
        )
        .scan(
            _size=running_first(frequency),
            _through=running_total(when(is_value_row, frequency).otherwise(0)),
        )
        .rows()
    )
    group_size = col("_size")
    running_count = col("_through")
    is_median_row = (2 * running_count >= group_size) & (
        2 * (running_count - frequency) <= group_size
    )
    return (
        cumulative_df.filter(is_median_row | ~is_value_row)
        .groupBy(*keys)
        .agg(
            *(F.max(when(~is_value_row, col(name))).alias(name) for name in aggregates),
            avg(value_col).alias(f"median_{value_col}"),
        )
    )
