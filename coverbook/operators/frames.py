"""Helpers for creating, combining, reshaping and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from coverbook.functions.text import quoted
from coverbook.session import get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small job metadata DataFrame via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def share_within(count_col: str, *keys: str) -> Column:
    """Return each row's fraction of its group total in a pre-aggregated table."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_col: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with `id_cols`, `column_name` and `value_col`."""
    return df.unpivot(
        list(id_cols), [quoted(name) for name in columns], "column_name", value_col
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for full parallelism before a step that explodes rows or is CPU-intensive.

    Spark sizes partitions by bytes, which would give such a step too few tasks.
    """
    spark = df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table by `key` if it has fewer partitions than there are cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )
