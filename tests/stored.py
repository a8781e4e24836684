"""Test helper for inspecting the intermediate tables that a job writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def written_tables() -> Iterator[list[pa.Table]]:
    """Capture every Parquet table written inside the context, including scratch tables."""
    tables = []
    original_write = DataFrameWriter.parquet

    def write_and_capture(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        tables.append(pq.read_table(path.removeprefix("file:")))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_capture)
        yield tables
