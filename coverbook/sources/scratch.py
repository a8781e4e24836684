"""Intermediate tables in the cluster's shared checkpoint directory.

A materialised table survives executor loss, keeps the result of sampling or range partitioning
stable, and allows column pruning in downstream steps.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from coverbook.errors import SharedFolderError
from coverbook.sources.files import Folder, TemporaryFolder, escape_glob

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Snappy compresses high-cardinality numbers and codes poorly, so use zstd at its fastest level.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Dictionary encoding doubles the write time, which isn't worth it for a table that is read once.
_WRITE_OPTIONS = {**COMPRESSION_OPTIONS, "parquet.enable.dictionary": "false"}

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all nodes. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise SharedFolderError(
        f"set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope` or application ends."""
    folder = TemporaryFolder(spark, get_shared_dir(spark))
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block or decorated function.

    Use it for work that writes its results to tables: DataFrames must not be used after it exits.
    """
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialise(df: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Evaluate `df` once by writing it to a scratch table, and return a scan of that table.

    Pass `read_with` to move a micro-batch out of its streaming session, where AQE is disabled.
    """
    spark = read_with or df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialise_partitions(
    df: DataFrame, partition_col: Column
) -> dict[int, DataFrame]:
    """Partition `df` in one pass by a low-cardinality integer, such as a year or sheet number.

    Returns a DataFrame for each non-empty partition, keyed by partition value in ascending order.
    """
    spark = df.sparkSession
    folder = Folder(spark, f"{create_scratch_dir(spark)}/parts")
    writer = df.withColumn("part_no", partition_col).write.options(**_WRITE_OPTIONS)
    writer.parquet(folder.path, partitionBy="part_no")
    reader = spark.read.schema(df.schema)
    partition_values = sorted(
        int(name.removeprefix("part_no=")) for name in folder.visible_names()
    )
    return {
        n: reader.parquet(escape_glob(f"{folder.path}/part_no={n}"))
        for n in partition_values
    }


def cache_row_count(df: DataFrame, count: int) -> DataFrame:
    """Cache the row count of `df`, or a bound on it, so that `row_count` can skip counting."""
    _row_counts[df] = count
    return df


def row_count(df: DataFrame) -> int:
    """Return a stored table's row count for job sizing, counting at most once per DataFrame."""
    if df not in _row_counts:
        _row_counts[df] = df.count()
    return _row_counts[df]
