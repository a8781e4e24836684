"""Hot key detection and skew-resistant joins.

A fleet, a placeholder such as 'na_na' or a null key can account for a third of a table. These hot
groups are detected from a bounded sample and split into slices. Sampling only affects how work is
distributed: results are exact regardless of the slice boundaries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from coverbook.functions.text import ColumnLike, as_column
from coverbook.session import get_shuffle_partitions
from coverbook.sources.scratch import materialise, row_count, cache_row_count

# A group is hot if it is larger than both an average shuffle partition and SMALL_TASK_ROWS.
# When set, this config option overrides both thresholds.
HOT_ROWS_SETTING = "spark.coverbook.hotGroupRows"
SMALL_TASK_ROWS = 50_000

# A group at the hot threshold has MIN_SLICES slices. Slice size scales with the table to cap the
# total at about MAX_SLICES, which bounds the sample and the broadcast boundary and summary tables.
MIN_SLICES = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32

# The Bloom filter uses one 64-bit word per few groups. At its size cap, false positives increase.
GROUPS_PER_WORD, MAX_SIEVE_WORDS = 4, 1 << 20

HOT_ID, CUTS = "_hot_id", "_cuts"
_HOT_KEY = "_hot_key"
_SALT = "_salt"
_GROUP = "_group"


def small_task_rows(spark: SparkSession) -> int:
    """Return the row count that is always acceptable for a single task."""
    return int(spark.conf.get(HOT_ROWS_SETTING, None) or SMALL_TASK_ROWS)


def materialise_if_large(rows: DataFrame, at_most: int) -> DataFrame:
    """Materialise `rows` for cheap counting and sampling, unless too small for skew detection."""
    return (
        cache_row_count(rows, at_most)
        if _is_small(rows.sparkSession, at_most)
        else materialise(rows)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a materialised DataFrame and broadcast it if small, to avoid a shuffle in joins."""
    return broadcast(rows) if _is_small(rows.sparkSession, row_count(rows)) else rows


def find_hot_groups(
    df: DataFrame, keys: Sequence[ColumnLike], order_key: Column
) -> DataFrame | None:
    """Return one row per hot group, or None if there are no hot groups.

    `CUTS` holds the group's slice boundaries as ascending values of `order_key`. The input is
    counted and sampled, so it should be a table scan rather than an expensive computation.
    """
    spark, num_rows = df.sparkSession, row_count(df)
    if _is_small(spark, num_rows):
        return None

    rows_per_slice = _slice_rows(spark, num_rows)
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    row_index = row_number().over(Window.partitionBy(_HOT_KEY).orderBy("cut")) - 1
    hot_groups_df = materialise(
        df.sample(stride / rows_per_slice, seed=0)
        .select(_key(keys).alias(_HOT_KEY), order_key.alias("cut"))
        .withColumn("place", row_index)
        .filter((col("place") > 0) & (col("place") % stride == 0))
        .groupBy(_HOT_KEY)
        .agg(sort_array(collect_list("cut")).alias(CUTS))
        .filter(size(CUTS) >= MIN_SLICES)
        .withColumn(HOT_ID, monotonically_increasing_id())
    )
    return None if hot_groups_df.isEmpty() else hot_groups_df


def with_hot_group(
    rows: DataFrame, keys: Sequence[ColumnLike], hot_groups_df: DataFrame
) -> DataFrame:
    """Add `HOT_ID` and `CUTS` (null outside hot groups) with a shuffle-free broadcast join."""
    joined_df = rows.join(broadcast(hot_groups_df), _key(keys) == col(_HOT_KEY), "left")
    return joined_df.drop(_HOT_KEY)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[ColumnLike],
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on `keys`, salting the hot keys of `rows`.

    The salt is a hash of `spread_by`, which must distinguish the rows of a hot key. Only rows of
    `other` that match a hot key are replicated. Hot keys are detected in `like`, a materialised
    table with the same keys, or in `rows` by default. Spark's built-in skew handling isn't enough
    here, because it skips joins whose other side comes directly from an aggregation.
    """
    hot_groups_df = find_hot_groups(rows if like is None else like, keys, lit(0))
    if hot_groups_df is None:
        return rows.join(other, list(keys), how)

    num_salts = coalesce(array_size(CUTS), lit(0)) + 1
    row_salt = pmod(F.hash(*spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_left_df, salted_right_df = (
        with_hot_group(df, keys, hot_groups_df)
        .withColumn(_SALT, salt)
        .drop(HOT_ID, CUTS)
        for df, salt in ((rows, row_salt), (other, all_salts))
    )
    return salted_left_df.join(salted_right_df, [*keys, _SALT], how).drop(_SALT)


def in_groups_of(
    rows: DataFrame, members: DataFrame, group: Column, spread_by: Sequence[ColumnLike]
) -> DataFrame:
    """Semi-join `rows` to `members` on the `group` key. Null keys never match.

    The distinct keys of `members` are materialised and counted first. If they can be broadcast,
    `rows` is neither sampled nor shuffled. Otherwise a Bloom filter prunes it before the shuffle.
    """
    groups_df = materialise(members.select(group.alias(_GROUP)).dropna().distinct())
    keyed_df = rows.withColumn(_GROUP, group)
    if _is_small(rows.sparkSession, row_count(groups_df)):
        return keyed_df.join(broadcast(groups_df), _GROUP, "left_semi").drop(_GROUP)
    candidates_df = _apply_bloom_filter(keyed_df, groups_df)
    return salted_join(
        candidates_df, groups_df, [_GROUP], "left_semi", spread_by, like=keyed_df
    ).drop(_GROUP)


def _apply_bloom_filter(rows: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Prefilter `rows` with a size-capped broadcast Bloom filter; false positives may remain.

    The filter is skipped if the key types differ, because equal values would hash differently.
    """
    if dict(rows.dtypes)[_GROUP] != dict(groups_df.dtypes)[_GROUP]:
        return rows
    num_words = min(row_count(groups_df) // GROUPS_PER_WORD + 1, MAX_SIEVE_WORDS)
    hash_columns = {"_hash": xxhash64(_GROUP)}
    word_index = pmod(shiftright("_hash", 18), lit(num_words))
    bitmask = expr(
        "|".join(f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (0, 6, 12))
    )
    bloom_df = (
        groups_df.withColumns(hash_columns)
        .groupBy(word_index)
        .agg(bit_or(bitmask))
        .toDF("_word", "_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return (
        rows.withColumns(hash_columns)
        .join(broadcast(bloom_df), might_contain, "left_semi")
        .drop("_hash")
    )


def _is_small(spark: SparkSession, rows: int) -> bool:
    """Return whether sampling a table of this size would cost more than its worst-case skew."""
    return rows <= 2 * small_task_rows(spark)


def _slice_rows(spark: SparkSession, rows: int) -> int:
    default_threshold = max(SMALL_TASK_ROWS, rows // get_shuffle_partitions(spark))
    hot_threshold = int(spark.conf.get(HOT_ROWS_SETTING, None) or default_threshold)
    return math.ceil(max(hot_threshold / MIN_SLICES, rows / MAX_SLICES))


def _key(keys: Sequence[ColumnLike]) -> Column:
    """Combine the keys into a struct for null-safe comparison."""
    return struct(
        *(as_column(key).alias(f"key_{index}") for index, key in enumerate(keys))
    )
