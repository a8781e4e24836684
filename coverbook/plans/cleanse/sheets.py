"""Cleanse every feed sheet in a set of workbooks, using each sheet's own schema."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from coverbook.errors import MissingColumnsError
from coverbook.plans.cleanse.job import cleanse_feed
from coverbook.plans.cleanse.rules import RULES_BY_FEED
from coverbook.plans.ingest.columns import sheet_sizes
from coverbook.plans.ingest.workbooks import (
    LOADED,
    Sheet,
    list_sheets,
    sheet_outcomes,
    split_rows,
)
from coverbook.plans.stage import run_label
from coverbook.session import run_concurrently
from coverbook.sources.scratch import scratch_scope
from coverbook.sources.versioned import Area, Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SheetCleanseResult:
    """A sheet's output tables. If columns are `missing`, it was rejected and neither was written."""

    sheet: Sheet
    processed: Table
    removed: Table
    missing: tuple[str, ...] = ()


@scratch_scope()
def cleanse_sheets(
    sheets: DataFrame, rows: DataFrame, warehouse: Area, logs: Area, run_time: datetime
) -> list[SheetCleanseResult]:
    """Cleanse each loadable base or PR sheet into `processed_<table>` and `removed_<table>`.

    A rejected sheet doesn't block the others. A rerun with the same `run_time` skips completed
    sheets.
    """
    feed_sheets = [
        sheet
        for sheet in list_sheets(sheet_outcomes(sheet_sizes(sheets, rows)))
        if sheet.status == LOADED and sheet.feed in RULES_BY_FEED
    ]
    rows_by_sheet = split_rows(rows, feed_sheets)

    def cleanse_sheet(sheet: Sheet) -> SheetCleanseResult:
        processed_table = warehouse.table(f"processed_{sheet.table_name}")
        removed_table = logs.table(f"removed_{sheet.table_name}")
        if not processed_table.is_from(run_label(run_time)):
            source_df = sheet.text_table(rows_by_sheet[sheet.sheet_id])
            try:
                cleanse_feed(
                    sheet.feed, source_df, processed_table, removed_table, run_time
                )
            except MissingColumnsError as exc:
                logger.error("refused %s: %s", sheet.table_name, exc)
                return SheetCleanseResult(
                    sheet, processed_table, removed_table, exc.missing
                )
        return SheetCleanseResult(sheet, processed_table, removed_table)

    return run_concurrently(
        sheets.sparkSession, [partial(cleanse_sheet, sheet) for sheet in feed_sheets]
    )
