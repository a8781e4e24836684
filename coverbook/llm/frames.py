"""DataFrame helpers for preserving input columns, sampling, and cleaning up intermediate data."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from coverbook.functions.text import quoted
from coverbook.operators.hot_groups import CUTS, HOT_ID, find_hot_groups, with_hot_group
from coverbook.sources.files import escape_glob
from coverbook.sources.scratch import materialise, create_scratch_dir, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def alias_input_columns(df: DataFrame) -> list[Column]:
    """Alias all columns to temporary names to avoid collisions with an operator's own columns."""
    return [
        quoted(name).alias(f"_stowed_{index}") for index, name in enumerate(df.columns)
    ]


def restore_input_columns(df: DataFrame, *added_columns: str) -> list[Column]:
    """Undo `alias_input_columns` and append `added_columns`, dropping inputs with the same names."""
    restored_columns = [
        col(f"_stowed_{index}").alias(name)
        for index, name in enumerate(df.columns)
        if name.lower() not in added_columns
    ]
    return [*restored_columns, *map(col, added_columns)]


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by content hash, so the result is independent of partitioning.

    The input is downsampled first; otherwise every partition would send `max_rows` rows to one task.
    """
    row_hash = xxhash64(*map(quoted, df.columns))
    sample_modulus = max(1, df.count() // (2 * max_rows))
    return (
        df.filter(pmod(row_hash, lit(sample_modulus)) == 0)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def with_hot_key_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `copy_no`, a unique salt for each row whose key is too frequent for one task.

    The salt is null for all other rows, which leaves their hashes unchanged. If any rows are salted,
    the result is materialised, because a retried task could otherwise assign different values.
    """
    hot_groups = find_hot_groups(df, keys, lit(0))
    if hot_groups is None:
        return df.withColumn("copy_no", lit(None).cast("long"))
    salt = when(isnotnull(HOT_ID), monotonically_increasing_id())
    salted = with_hot_group(df, keys, hot_groups).withColumn("copy_no", salt)
    return materialise(salted.drop(HOT_ID, CUTS))


def stores_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to write its result to shared scratch storage and read it back.

    Its intermediate tables are removed when it returns, and its shuffle files after each write,
    so peak disk usage is that of its largest step rather than of all steps together.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_dir(spark)}/result"
        with scratch_scope(), _shuffle_cleanup_enabled(spark):
            result = step(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(escape_glob(path))

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
