"""Jobs that build and export the final policy table from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coverbook.columns import (
    CUSTOMER_ID,
    END,
    FEED,
    CORRECTED_NAME,
    POLICY_NO,
    PREMIUM,
    ROW_ID,
    START,
    CORRECTED_CHASSIS,
)
from coverbook.plans.renewal.chains import FLAG, INITIAL_POLICY_NO
from coverbook.plans.stage import AS_OF, utc_now, create_scratch_area
from coverbook.plans.warehouse.export import (
    export_ordered,
    preview_policies,
    read_export,
)
from coverbook.sources.inputs import (
    read_policy_book,
    read_landing_files,
    read_history,
    read_staged,
)
from coverbook.sources.scratch import create_scratch_dir
from coverbook.sources.versioned import Table

_RESULT_COLUMNS = (
    CORRECTED_NAME,
    CUSTOMER_ID,
    FLAG,
    INITIAL_POLICY_NO,
    "cumulative_tenure_months",
    "customer_tenure",
    "new_customers",
)


def ordered_policy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sorted policy book and return each row's line number in the export."""
    book = read_policy_book(spark, data_dir)
    export = create_scratch_area(spark).table("policy_export")
    export_ordered(book, export)
    empty_result = book.withColumn("line_no", lit(None).cast("bigint"))
    numbered = read_export(export) if export.exists() else empty_result
    return numbered.select(ROW_ID, "line_no", CORRECTED_CHASSIS, CORRECTED_NAME, START)


def first_policies_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 policies in export order."""
    first_policies = preview_policies(read_policy_book(spark, data_dir))
    return first_policies.select(
        ROW_ID, CORRECTED_CHASSIS, CORRECTED_NAME, START, END, POLICY_NO
    )
