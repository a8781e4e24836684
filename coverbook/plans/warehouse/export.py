"""Export the policy table sorted by vehicle, holder name and start date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coverbook.columns import CORRECTED_NAME, ROW_ID, START, CORRECTED_CHASSIS
from coverbook.functions.ordering import ascending
from coverbook.operators.numbering import number_across_ranges
from coverbook.session import get_shuffle_partitions
from coverbook.sources.versioned import Table

EXPORT_SORT_ORDER = (CORRECTED_CHASSIS, CORRECTED_NAME, START, ROW_ID)
PREVIEW_ROWS = 1000

# Spark zero-pads part file numbers to five digits, so only this many files sort correctly by name.
_MAX_ORDERED_FILES = 100_000


def preview_policies(book: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first policies in export order. A per-task top-N avoids a full sort."""
    return book.orderBy(*ascending(EXPORT_SORT_ORDER)).limit(num_rows)


def export_ordered(book: DataFrame, target: Table) -> None:
    """Overwrite `target` with files that are globally sorted when read in file name order.

    Nothing is written if `book` is empty.
    """
    if book.isEmpty():
        return
    order = ascending(EXPORT_SORT_ORDER)
    if get_shuffle_partitions(book.sparkSession) <= _MAX_ORDERED_FILES:
        target.replace(book.orderBy(*order))
    else:
        partitioned = book.repartitionByRange(_MAX_ORDERED_FILES, *order)
        target.replace(partitioned.sortWithinPartitions(*order))


def read_export(export: Table) -> DataFrame:
    """Read the export and add `line_no`, the 1-based row number across all files."""
    indexed = export.read().withColumns(
        {"_file": col("_metadata.file_name"), "_line": col("_metadata.row_index")}
    )
    return number_across_ranges(indexed, "_file", "_line", "line_no").drop(
        "_file", "_line"
    )
