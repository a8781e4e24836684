"""Tests for the size of the data that warehouse stages shuffle and write."""

import pyarrow.parquet as pq
from coverbook.sources.scratch import materialise


def test_versioned_and_scratch_tables_use_zstd_compression(spark, area):
    table = area.table("numbers")
    table.replace(spark.range(0, 10, 1, 1))
    for stored_df in (table.read(), materialise(table.read())):
        (path,) = stored_df.inputFiles()
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
