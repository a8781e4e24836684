"""Entry points that run the vehicle reports on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans.stage import AS_OF
from coverbook.plans.vehicles import history, in_force
from coverbook.sources.inputs import read_policy_book


def vehicle_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's policyholder history, with one row per ownership period."""
    return history.build_ownership_periods(read_policy_book(spark, data_dir))


def overlapping_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies that start while an earlier policy still covers the same vehicle."""
    return history.overlaps(read_policy_book(spark, data_dir))


def new_registration_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill registration numbers for policies written before the vehicle was registered."""
    return history.find_next_registrations(read_policy_book(spark, data_dir))


def policies_in_force(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return in-force policy count, vehicle count and insured value by state and month start."""
    return in_force.monthly_in_force(read_policy_book(spark, data_dir), as_of)
