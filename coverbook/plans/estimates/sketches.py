"""Estimate distinct counts, quantiles and frequent values without shuffling the policy rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from coverbook.columns import (
    BRANCH,
    CORRECTED_NAME,
    PREMIUM,
    PRODUCT,
    START,
    CORRECTED_CHASSIS,
)
from coverbook.functions.amounts import is_payable
from coverbook.functions.keys import or_empty
from coverbook.operators.frames import unpivot_columns
from coverbook.sources.scratch import row_count

# 2^15 HyperLogLog registers have a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# A value is frequent if it occurs in at least 1 / FREQUENT_SHARE_DENOMINATOR of all rows, and in
# at least FREQUENT_MIN_ROWS rows.
FREQUENT_SHARE_DENOMINATOR = 500
FREQUENT_MIN_ROWS = 5

_SCOPE_BY_GROUPING_ID = ["state_year", "state", "year", "all"]


def estimate_distinct_customers(book_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and vehicles per state and year, per state, per year and overall.

    Totals merge the sketches of the finest-grained groups to avoid double counting.
    """

    def build_hll_sketch(key_col: str, *extra_cols: Column) -> Column:
        key_hash = when(isnotnull(key_col), xxhash64(key_col, *extra_cols))
        return hll_sketch_agg(key_hash, HLL_LG_CONFIG_K)

    state_year_df = (
        book_df.filter(isnotnull(START))
        .groupBy("state", year(START).alias("start_year"))
        .agg(
            count("*").alias("policies"),
            build_hll_sketch(CORRECTED_NAME, or_empty(BRANCH)).alias("customers"),
            build_hll_sketch(CORRECTED_CHASSIS).alias("vehicles"),
        )
    )
    totals_df = state_year_df.cube("state", "start_year").agg(
        get(lit(_SCOPE_BY_GROUPING_ID), grouping_id().cast("int")).alias("scope"),
        F.sum("policies").alias("policies"),
        *(
            hll_sketch_estimate(hll_union_agg(c)).alias(c)
            for c in ("customers", "vehicles")
        ),
    )
    return totals_df.select("scope", *state_year_df.columns)


def estimate_premium_quantiles(book_df: DataFrame) -> DataFrame:
    """Estimate the premium `QUANTILES` per product and year."""
    estimates = percentile_approx(PREMIUM, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        book_df.filter(isnotnull(START) & is_payable(PREMIUM))
        .groupBy(PRODUCT, year(START).alias("start_year"))
        .agg(count("*").alias("policies"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def find_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the heavy hitters in each column, with their row counts.

    A Misra-Gries pass finds at most 2 * `FREQUENT_SHARE_DENOMINATOR` candidates per column,
    including every frequent value. A second pass broadcasts and counts only those candidates. The
    first pass coalesces its input, so the final task merges just one summary per core.
    """
    coalesced_df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    freq_items_df = coalesced_df.freqItems(
        list(columns), support=1 / (2 * FREQUENT_SHARE_DENOMINATOR)
    ).toDF(*columns)
    candidates_df = unpivot_columns(freq_items_df, columns, "found").select(
        "column_name", explode("found").alias("identifier")
    )
    min_rows = max(FREQUENT_MIN_ROWS, row_count(df) // FREQUENT_SHARE_DENOMINATOR)
    return (
        unpivot_columns(df, columns, "identifier")
        .join(broadcast(candidates_df), candidates_df.columns, "left_semi")
        .groupBy(candidates_df.columns)
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") >= min_rows)
    )
