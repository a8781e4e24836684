"""Paths, schemas and readers for the input tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from coverbook.sources.versioned import Table

STAGE_BASE_SCHEMA = """
    policy_number string, insured_name string, reg_no string, chassis_number string,
    enginenumber string, make_name string, model_name string, variant string,
    new_branch_name__2 string, office_name string, state2 string, system_channel string,
    biztype string, product_name__2 string, age double, sum_insured double,
    net_od_premium double, total_tp_premium double, add_on_cover_premium double,
    current_year_ncb_amount double, total_premium_payable string, policy_start_date string,
    policy_end_date string, month_text string, booked string
"""

STAGE_PR_SCHEMA = """
    policy_no string, insured_name string, veh_reg_no string, chassis_no string,
    engine_number string, manufacturer string, model string, variant string,
    new_branch_name__2 string, office_name string, state2 string, channel string,
    business_type string, product_name_2 string, age double, total_sum_insured double,
    nop double, net_premium string, policy_issue_date string, policy_start_date string,
    policy_end_date string, month_text string, loaded_at timestamp_ntz
"""

_HISTORY_COLUMNS = """
    row_id bigint, policy_no string, cleaned_insured_name string, cleaned_veh_reg_no string,
    cleaned_chassis_no string, cleaned_engine_no string, cleaned_model string,
    cleaned_new_branch_name string, manufacturer string, policy_start_date timestamp_ntz,
    policy_end_date timestamp_ntz, month_text string, total_premium_payable double
"""
HISTORY_BASE_SCHEMA = (
    f"{_HISTORY_COLUMNS}, vehicle_idv double, file_source string, booked string"
)
HISTORY_PR_SCHEMA = (
    f"{_HISTORY_COLUMNS}, net_premium double, policy_issue_date timestamp_ntz"
)

POLICY_BOOK_SCHEMA = """
    row_id bigint, policy_no string, corrected_name string, corrected_chassis_no string,
    cleaned_veh_reg_no string, cleaned_new_branch_name string, cleaned_model string,
    manufacturer string, state string, new_vertical string, business_type string,
    product_name_2 string, vehicle_age double, vehicle_idv double,
    previous_year_ncb_percentage double, total_premium_payable double,
    policy_start_date timestamp_ntz, policy_end_date timestamp_ntz, loaded_at timestamp_ntz
"""

DECLARED_SCHEMAS = {
    "stage_base": STAGE_BASE_SCHEMA,
    "stage_pr": STAGE_PR_SCHEMA,
    "history_base": HISTORY_BASE_SCHEMA,
    "history_pr": HISTORY_PR_SCHEMA,
    "policy_book": POLICY_BOOK_SCHEMA,
}


def is_catalog_table(spark: SparkSession, source: str) -> bool:
    """Return whether `source` names an existing table or view as `[catalog.]schema.table`."""
    return bool(re.fullmatch(r"\w+(\.\w+){1,2}", source)) and spark.catalog.tableExists(
        source
    )


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """Read `source` as a catalog table or a versioned table, falling back to plain Parquet."""
    if is_catalog_table(spark, source):
        return spark.table(source)
    table = Table(spark, source)
    return table.read() if table.exists() else spark.read.parquet(source)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full input table using its stored schema."""
    return spark.read.parquet(input_path(data_dir, name))


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone files. Office files override workbook files with the same name."""
    workbook_df = read_input(spark, data_dir, "workbook_files")
    office_df = read_input(spark, data_dir, "office_files")
    return office_df.unionByName(workbook_df.join(office_df, "file_name", "left_anti"))


def read_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the sheets and sheet rows of the large workbooks."""
    return read_input(spark, data_dir, "workbook_sheets"), read_input(
        spark, data_dir, "sheet_rows"
    )


def read_staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw base and PR feeds."""
    return read_input(spark, data_dir, "stage_base"), read_input(
        spark, data_dir, "stage_pr"
    )


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the cleansed base and PR feeds."""
    return read_input(spark, data_dir, "history_base"), read_input(
        spark, data_dir, "history_pr"
    )


def read_policy_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merged policy book."""
    return read_input(spark, data_dir, "policy_book")
