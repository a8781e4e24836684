"""Load CSV extracts from a landing folder with an explicit schema."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
)
from pyspark.sql.types import StructType

from coverbook.columns import LOADED_AT, POLICY_NO
from coverbook.operators.frames import small_table, union_all
from coverbook.session import run_concurrently
from coverbook.sources.csv_files import FILE_PATH, MALFORMED, read_csv
from coverbook.sources.files import Folder
from coverbook.sources.scratch import materialise, scratch_scope
from coverbook.sources.versioned import Area, Table

MALFORMED_RECORDS = "malformed_records"

_QUARANTINE_SCHEMA = "table_name string, file_name string, record string"


@scratch_scope()
def ingest_csv_folder(
    folder: str, schema: StructType, stage: Area, log: Table
) -> dict[str, Table]:
    """Overwrite one staging table per subfolder and return the tables by name.

    Records with the wrong field count or a type mismatch are quarantined in `log` with their source
    file and raw text. All outputs are overwritten, so the load is idempotent.
    """
    spark = stage.spark
    landing_dir = Folder(spark, folder)
    tables = {
        name: stage.table(name)
        for name in landing_dir.visible_names()
        if landing_dir.has_folder(name)
    }

    def load_table(name: str) -> DataFrame:
        records_df = materialise(read_csv(spark, f"{landing_dir.path}/{name}", schema))
        tables[name].replace(
            records_df.filter(isnull(MALFORMED)).drop(MALFORMED, FILE_PATH)
        )
        return records_df.filter(isnotnull(MALFORMED)).select(
            lit(name).alias("table_name"),
            col(FILE_PATH).alias("file_name"),
            col(MALFORMED).alias("record"),
        )

    malformed_dfs = run_concurrently(
        spark, [partial(load_table, name) for name in tables]
    )
    log.replace(union_all([small_table(spark, [], _QUARANTINE_SCHEMA), *malformed_dfs]))
    return tables


def compute_control_totals(tables: Mapping[str, Table], log: Table) -> DataFrame:
    """Compute control totals for each loaded PR table, for reconciliation against the source."""
    loaded_dfs = (
        table.read().select(
            lit(name).alias("table_name"), POLICY_NO, "insured_name", LOADED_AT
        )
        for name, table in tables.items()
    )
    quarantined_df = log.read().selectExpr(
        "table_name",
        "true AS quarantined",
        f"string(NULL) AS {POLICY_NO}",
        "string(NULL) AS insured_name",
        f"cast(NULL AS timestamp_ntz) AS {LOADED_AT}",
    )
    is_loaded = isnull("quarantined")
    return (
        union_all([quarantined_df, *loaded_dfs])
        .groupBy("table_name")
        .agg(
            count_if(is_loaded).alias("rows_loaded"),
            count("quarantined").alias("rows_quarantined"),
            count_if(is_loaded & isnull(POLICY_NO)).alias("null_policy_numbers"),
            count_if(col(POLICY_NO) == "").alias("empty_policy_numbers"),
            coalesce(F.sum(length("insured_name")), lit(0)).alias("name_chars"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
    )
