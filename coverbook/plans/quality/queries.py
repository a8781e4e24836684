"""Entry points that run the profiles and audits on a directory of input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coverbook.columns import END, ISSUED, START
from coverbook.operators.frames import union_all
from coverbook.plans.append.stacking import union_feeds
from coverbook.plans.quality import audits, profiles
from coverbook.sources.inputs import read_policy_book, read_history, read_input

_RAW_BASE_IDENTIFIERS = (
    "insured_name",
    "reg_no",
    "chassis_number",
    "enginenumber",
    "model_name",
    "new_branch_name__2",
)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in both raw feeds."""
    return _profile_staged_feeds(spark, data_dir, profiles.text_profile)


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats in both raw feeds, counting dates with ambiguous day/month order."""

    def profile_dates(feed: DataFrame) -> DataFrame:
        return profiles.profile_date_formats(
            feed, [c for c in (START, END, ISSUED) if c in feed.columns]
        )

    return _profile_staged_feeds(spark, data_dir, profile_dates)


def identifier_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw spellings in the base feed that normalise to the same identifier."""
    return profiles.spellings(
        read_input(spark, data_dir, "stage_base"), _RAW_BASE_IDENTIFIERS
    )


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder vehicle identifiers that would merge unrelated customers' vehicles."""
    return audits.find_placeholder_identifiers(
        union_feeds(*read_history(spark, data_dir))
    )


def pr_rule_failures_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the PR rows that fail each validation rule, per branch."""
    return audits.count_pr_failures_by_branch(read_input(spark, data_dir, "stage_pr"))


def business_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared business types with the renewals actually detected."""
    return audits.compare_business_types(read_policy_book(spark, data_dir))


def _profile_staged_feeds(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(read_input(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("stage_base", "stage_pr")
    )
