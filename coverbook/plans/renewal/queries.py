"""Entry points that run the renewal reports on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans.renewal import reports
from coverbook.plans.renewal.history import backfill_history
from coverbook.plans.stage import AS_OF, create_scratch_area
from coverbook.sources.inputs import read_policy_book


def renewal_chains(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each policy's renewal status, predecessor and initial policy number."""
    return reports.policy_links(read_policy_book(spark, data_dir), as_of)


def renewal_chain_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per renewal chain, with its length, date range, premium and status."""
    return reports.chain_summary(read_policy_book(spark, data_dir), as_of)


def renewal_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate policy count and premium by branch and renewal status."""
    return reports.branch_summary(read_policy_book(spark, data_dir), as_of)


def renewal_rate_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the renewal rate by expiry month, state and branch, with subtotals."""
    return reports.rate_rollup(read_policy_book(spark, data_dir), as_of)


def renewal_gap_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the distribution of days to the next policy and the renewal rate per grace period."""
    return reports.gap_distribution(read_policy_book(spark, data_dir), as_of)


def chain_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the probability that a renewal chain survives each term, by product."""
    return reports.chain_survival(read_policy_book(spark, data_dir), as_of)


def renewals_due(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each branch's call list of unrenewed policies that expire within 60 days."""
    return reports.call_list(read_policy_book(spark, data_dir), as_of)


def lapse_winback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether and when each lapsed policy's customer returned, and if the vehicle matches."""
    return reports.winbacks(read_policy_book(spark, data_dir), as_of)


def renewal_premium_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise premium changes at renewal by year and product."""
    return reports.premium_changes(read_policy_book(spark, data_dir))


def renewal_channel_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales channel transitions and branch changes at renewal."""
    return reports.channel_transitions(read_policy_book(spark, data_dir))


def renewal_status_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each policy's open, renewed and lapsed intervals, based on monthly snapshots."""
    history = create_scratch_area(spark).table("renewal_history")
    backfill_history(read_policy_book(spark, data_dir), history, as_of.date())
    return history.read()
