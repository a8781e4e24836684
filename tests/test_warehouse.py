"""Tests for the final warehouse table, pipeline runs, restarts and the export."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from coverbook.plans.warehouse import queries
from coverbook.plans.warehouse.export import (
    EXPORT_SORT_ORDER,
    export_ordered,
    read_export,
)
from coverbook.sources.inputs import read_policy_book
from coverbook.sql_checks import load_sql_statements
from tests import brute_force as loops
from tests.compare import assert_same_rows, read_rows

RUN_TIME = datetime(2025, 2, 3)
SQL = load_sql_statements()
BUILD_COLUMNS = (
    "feed",
    "policy_no",
    *loops.TERM_COLUMNS,
    "total_premium_payable",
    "corrected_chassis_no",
)


def test_export_is_sorted_when_read_in_filename_order(spark, sample_dir, area, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    policies_df = read_policy_book(spark, sample_dir)
    export_table = area.table("export")
    export_ordered(policies_df.limit(0), export_table)
    assert not export_table.exists()

    export_ordered(policies_df, export_table)
    part_files = sorted(Path(export_table.current_folders()[0]).glob("part-*"))
    exported = [row for file in part_files for row in pq.read_table(file).to_pylist()]
    assert len(part_files) > 1
    assert exported == loops.in_order(
        read_rows(sample_dir, "policy_book"), *EXPORT_SORT_ORDER
    )
    expected_lines = enumerate((row["row_id"] for row in exported), start=1)
    assert_same_rows(
        read_export(export_table).select("line_no", "row_id"), expected_lines
    )
