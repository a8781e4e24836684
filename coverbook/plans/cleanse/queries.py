"""Cleansing jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from coverbook.columns import (
    END,
    FEED,
    ISSUED,
    NET_PREMIUM,
    POLICY_NO,
    PREMIUM,
    REASON,
    START,
)
from coverbook.operators.frames import small_table, union_all
from coverbook.operators.harmonise import BASE, PR
from coverbook.plans.cleanse.rules import (
    CHASSIS_ENGINE,
    CLEANED_COLUMN_SOURCES,
    DURATION,
    RULES_BY_FEED,
    base_rules,
    pr_rules,
)
from coverbook.plans.cleanse.sheets import cleanse_sheets
from coverbook.plans.stage import utc_now, create_scratch_area
from coverbook.sources.inputs import read_input, read_sheets


def cleanse_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse every ingested feed sheet and return its status, row counts and retained premium."""
    sheets_df, rows_df = read_sheets(spark, data_dir)
    results = cleanse_sheets(
        sheets_df,
        rows_df,
        create_scratch_area(spark),
        create_scratch_area(spark),
        utc_now(),
    )

    output_dfs = [
        small_table(spark, [], f"sheet_id bigint, kept boolean, {PREMIUM} double")
    ]
    for result in (result for result in results if not result.missing):
        sheet_id = lit(result.sheet.sheet_id).alias("sheet_id")
        processed_df = result.processed.read()
        premium_cols = [PREMIUM] if PREMIUM in processed_df.columns else []
        output_dfs.append(
            processed_df.select(sheet_id, lit(True).alias("kept"), *premium_cols)
        )
        output_dfs.append(
            result.removed.read().select(sheet_id, lit(False).alias("kept"))
        )
    totals_df = (
        union_all(output_dfs)
        .groupBy("sheet_id")
        .agg(
            count_if("kept").alias("rows_kept"),
            count_if(~col("kept")).alias("rows_removed"),
            F.sum(PREMIUM).alias("premium_kept"),
        )
    )
    statuses = [
        (
            r.sheet.sheet_id,
            r.sheet.feed,
            "refused" if r.missing else "cleansed",
            r.sheet.row_count,
        )
        for r in results
    ]
    schema = "sheet_id bigint, feed string, status string, rows_in bigint"
    return small_table(spark, statuses, schema).join(totals_df, "sheet_id", "left")
