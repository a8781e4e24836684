"""Helpers for creating a SparkSession and running independent Spark actions concurrently."""

import contextvars
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 3 << 20

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Loads and batches reuse the same plans, and there are too many for the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("coverbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few MB for the rest of the session, unless a limit is already set.

    With document data, Spark's default of 10,000 rows allocates buffers of tens of MB in the JVM
    and in each Python worker. Workers are reused, so that memory is still held in later steps.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, TEXT_BATCH_BYTES)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that small jobs don't leave the cluster idle.

    Results are returned in input order. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialise a module's functions with each task, so executors don't need the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
