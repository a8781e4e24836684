"""Customer reports that run on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans.customers import reports
from coverbook.plans.stage import AS_OF
from coverbook.sources.inputs import read_policy_book


def customer_yearly_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's covered months per year and cumulative tenure."""
    return reports.tenure_by_year(read_policy_book(spark, data_dir))


def new_customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, continuing and returning customer counts and premium per branch and year."""
    return reports.business_mix(read_policy_book(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly retention for customer cohorts defined by acquisition year and channel."""
    return reports.cohort_retention(read_policy_book(spark, data_dir))


def customer_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one summary row per customer."""
    return reports.build_customer_profiles(read_policy_book(spark, data_dir), as_of)


def top_customers_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's top ten customers by premium, with their share of the branch total."""
    return reports.top_customers(read_policy_book(spark, data_dir))
