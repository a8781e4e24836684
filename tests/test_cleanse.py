"""Tests for the cleanse jobs: output tables, logs, reports and extracts with missing columns."""

from datetime import datetime

import pytest
from coverbook.operators.harmonise import FEED_ALIASES
from coverbook.plans.cleanse import queries
from coverbook.plans.cleanse.sheets import cleanse_sheets
from coverbook.sources.inputs import read_sheets
from coverbook.sql_checks import load_sql_statements

RUN_TIME = datetime(2025, 2, 3, 4, 5, 6)
SQL = load_sql_statements()


def sheet_as_staged_feed(
    feed: str, columns: list[dict], rows: list[list]
) -> list[dict]:
    """Map sheet rows to the staged feed schema, using valid defaults for missing columns."""
    column_index = {column["column_name"]: column["column_no"] for column in columns}
    canonical_names = {column["canonical_name"] for column in columns}
    has_premium = "total_premium_payable" in canonical_names
    has_dates = {"policy_start_date", "policy_end_date"} <= canonical_names

    def to_staged_row(raw_cells: list) -> dict:
        cells = [cell or None for cell in raw_cells] + [None] * (
            len(columns) - len(raw_cells)
        )

        def get_value(name: str) -> str | None:
            aliases = (name, *FEED_ALIASES[feed].get(name, ()))
            return next(
                filter(
                    None, (cells[column_index[a]] for a in aliases if a in column_index)
                ),
                None,
            )

        policy_count = (
            (get_value("nop") or "").strip() if "nop" in canonical_names else "1"
        )
        return {
            "variant": repr(cells),
            "policy_number": get_value("policy_no") if has_premium else None,
            "total_premium_payable": (
                get_value("total_premium_payable") if has_premium else "1"
            ),
            "policy_start_date": (
                get_value("policy_start_date") if has_dates else "2020-01-01"
            ),
            "policy_end_date": (
                get_value("policy_end_date") if has_dates else "2020-01-01"
            ),
            "nop": float(policy_count in ("1", "1.0")),
            **{
                name: get_value(name)
                for name in ("policy_no", "net_premium", "policy_issue_date")
            },
        }

    return [to_staged_row(row) for row in rows]


def test_rerun_skips_processed_sheets(spark, awkward_dir, area):
    for _ in range(2):
        results = cleanse_sheets(*read_sheets(spark, awkward_dir), area, area, RUN_TIME)
    (rejected,) = (result for result in results if result.missing)
    assert rejected.missing == (
        "policy_issue_date",
        "policy_start_date",
        "policy_end_date",
    )
    for result in results:
        expected_versions = 0 if result is rejected else 1
        assert (
            len(result.processed.labels())
            == len(result.removed.labels())
            == expected_versions
        )
