"""Helpers for reading file streams and writing micro-batches to tables with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coverbook.sources.files import escape_glob
from coverbook.sources.scratch import materialise, scratch_scope
from coverbook.sources.versioned import Area


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file stream source rejects a plain file path but accepts a glob matching only that path.
    parent, _, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def process_batches(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    area: Area,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each materialised micro-batch and a label that is stable across retries.

    The query processes the available data and stops, unless given a trigger `interval` such as
    '5 minutes'. The checkpoint is stored in `area` because batch IDs only apply to its tables.
    """

    @scratch_scope()
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(materialise(batch_df, read_with=area.spark), f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{area.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
