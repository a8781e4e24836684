"""Finance reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans.append.stacking import union_feeds
from coverbook.plans.finance import reports
from coverbook.sources.inputs import read_history, read_input


def gst_by_branch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PR feed net premium and tax per branch and booking month, with year-to-date tax."""
    return reports.monthly_tax(read_input(spark, data_dir, "history_pr"))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feeds, flagging policies in only one feed and premium or chassis mismatches."""
    return reports.reconcile_feeds(union_feeds(*read_history(spark, data_dir)))
