"""Incremental jobs that split a directory of input tables into existing and new rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from coverbook.columns import ISSUED, LOADED_AT, NET_PREMIUM
from coverbook.functions.dates import timestamp_literal
from coverbook.functions.text import is_true
from coverbook.plans.cleanse.rules import PR_KEY
from coverbook.plans.refresh.appended import AppendStore
from coverbook.plans.refresh.policies import (
    FIRST_LOAD,
    INITIAL_LOAD,
    LAST_LOAD,
    PolicyStore,
)
from coverbook.plans.refresh.register import CustomerRegister
from coverbook.plans.refresh.renewals import RenewalStore
from coverbook.plans.stage import AS_OF, create_scratch_area
from coverbook.sources.inputs import read_policy_book, read_history, read_input

LAST_YEAR = datetime(2024, 1, 1)
LAST_QUARTER = datetime(2024, 10, 1)


def pr_upsert(
    spark: SparkSession, data_dir: str, since: datetime = LAST_YEAR
) -> DataFrame:
    """Upsert each quarter from `since` and return the PR table with each row's change type."""
    store = PolicyStore(create_scratch_area(spark))
    store.merge_by_quarter(read_input(spark, data_dir, "stage_pr"), since)
    change_type = (
        when(col(FIRST_LOAD) != INITIAL_LOAD, "inserted")
        .when(col(LAST_LOAD) != INITIAL_LOAD, "updated")
        .otherwise("unchanged")
    )
    stored = store.policies.read()
    return stored.select(
        *PR_KEY, ISSUED, NET_PREMIUM, LOADED_AT, change_type.alias("change_type")
    )


def append_refresh(
    spark: SparkSession, data_dir: str, since: datetime = LAST_YEAR
) -> DataFrame:
    """Return the appended table's change log for PR policies issued on or after `since`."""
    base, pr = read_history(spark, data_dir)
    is_new = is_true(col(ISSUED) >= timestamp_literal(since))
    store = AppendStore(create_scratch_area(spark))
    store.rebuild(base, pr.filter(~is_new))
    store.add(base.filter(lit(False)), pr.filter(is_new), f"issued-from-{since:%Y%m%d}")
    return store.changes.read().drop("load")


def renewal_refresh(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_QUARTER,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the renewal flag and chain changes caused by policies loaded on or after `since`."""
    book = read_policy_book(spark, data_dir)
    is_new = col(LOADED_AT) >= timestamp_literal(since)
    store = RenewalStore(create_scratch_area(spark), as_of)
    store.rebuild(book.filter(~is_new))
    store.add(book.filter(is_new), f"loaded-from-{since:%Y%m%d}")
    return store.changes.read().drop("load")


def stable_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the policy book in yearly batches and return the customer register."""
    register = CustomerRegister(create_scratch_area(spark))
    register.enter(read_policy_book(spark, data_dir))
    return register.table.read()
