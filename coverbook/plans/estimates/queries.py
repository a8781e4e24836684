"""Approximate queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from coverbook.columns import CORRECTED_NAME, POLICY_NO, REGISTRATION, CORRECTED_CHASSIS
from coverbook.plans.estimates import sketches
from coverbook.sources.inputs import read_policy_book


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and vehicles per state and year, with deduplicated totals."""
    return sketches.estimate_distinct_customers(read_policy_book(spark, data_dir))


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate premium quantiles per product and year, for setting plausibility limits."""
    return sketches.estimate_premium_quantiles(read_policy_book(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter keys in the policy book, such as fleets and placeholder values."""
    key_cols = [CORRECTED_NAME, CORRECTED_CHASSIS, REGISTRATION, POLICY_NO]
    return sketches.find_frequent_values(read_policy_book(spark, data_dir), key_cols)
