"""Deduplication: collapse exact duplicates or keep the top-ranked rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from coverbook.functions.ordering import ascending
from coverbook.functions.text import ColumnLike, quoted
from coverbook.operators.hot_groups import small_task_rows

COPIES = "_copies"


def collapse_copies(df: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one row, with their count in `COPIES`.

    Counts are partially aggregated before the shuffle, so heavy duplication doesn't cause skew.
    """
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias(COPIES))


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row `times` times. This is the inverse of `collapse_copies`.

    A row with more copies than one task should write is first split into batches and repartitioned.
    """
    batch_size = small_task_rows(df.sparkSession)
    counted_df = df.withColumn("_times", times)
    count = col("_times")
    batches_df = (
        counted_df.filter(count > batch_size)
        .withColumn("_left", explode(sequence(count, lit(1), lit(-batch_size))))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_left")
        .withColumn("_times", least("_left", lit(batch_size)))
        .drop("_left")
    )
    return (
        counted_df.filter(count.between(1, batch_size))
        .unionByName(batches_df)
        .withColumn("_copy", explode(sequence(lit(1), count)))
        .drop("_times", "_copy")
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with their row number in `rank_col`.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles few rows.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*ascending(order_by))
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key. Use this when the discarded rows aren't needed."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")
