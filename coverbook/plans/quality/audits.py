"""Data quality audits for placeholder identifiers, validation failures and business types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    when,
)

from coverbook.columns import (
    BRANCH,
    CHASSIS,
    ENGINE,
    NAME,
    REASON,
    REGISTRATION,
    ROW_ID,
    START,
    CORRECTED_CHASSIS,
)
from coverbook.functions.text import null_if_empty
from coverbook.operators.frames import share_within, unpivot_columns
from coverbook.operators.hot_groups import salted_join
from coverbook.plans.cleanse import rules
from coverbook.plans.cleanse.routing import validate
from coverbook.plans.renewal.chains import group_by_vehicle_holder, with_renewal_chains
from coverbook.sources.scratch import row_count

# A real vehicle is not expected to appear under this many distinct names.
PLACEHOLDER_MIN_NAMES = 5

_FAILURE_COLUMNS = {
    rules.PR_INVALID_POLICY_NO: "bad_policy_no",
    rules.PR_INVALID_POLICY_COUNT: "bad_nop",
    rules.PR_INVALID_PREMIUM: "bad_premium",
    rules.PR_INVALID_DATES: "bad_dates",
    rules.PR_SHORT_TERM: "short_term",
}


def find_placeholder_identifiers(
    policies: DataFrame, min_names: int = PLACEHOLDER_MIN_NAMES
) -> DataFrame:
    """Find registration, chassis and engine numbers shared by at least `min_names` distinct names."""
    identifier_keys = ["column_name", "identifier"]
    return (
        unpivot_columns(
            policies, [REGISTRATION, CHASSIS, ENGINE], "identifier", [NAME, BRANCH]
        )
        .filter(isnotnull("identifier"))
        .groupBy(*identifier_keys, NAME, BRANCH)
        .agg(count("*").alias("rows"))
        .groupBy(*identifier_keys)
        .agg(
            count_distinct(null_if_empty(NAME)).alias("distinct_names"),
            count_distinct(BRANCH).alias("distinct_branches"),
            F.sum("rows").alias("row_count"),
        )
        .filter(col("distinct_names") >= min_names)
        .withColumn("row_share", col("row_count") / row_count(policies))
    )


def count_pr_failures_by_branch(raw_df: DataFrame) -> DataFrame:
    """Count PR validation failures per branch, including every rule a row fails, not just the first."""
    rule_set = rules.pr_rules(raw_df)
    failure_counts = (
        count_if(fails).alias(_FAILURE_COLUMNS[reason])
        for reason, fails in rule_set.checks.items()
    )
    return (
        validate(raw_df, rule_set)
        .groupBy(col(BRANCH).alias("branch"))
        .agg(
            count("*").alias("row_count"),
            *failure_counts,
            count_if(isnull(REASON)).alias("valid_rows"),
        )
        .withColumn("valid_share", col("valid_rows") / col("row_count"))
    )


def compare_business_types(book: DataFrame) -> DataFrame:
    """Compare the seller's declared business type with the type inferred from vehicle history."""
    first_seen = book.groupBy(CORRECTED_CHASSIS).agg(F.min(START).alias("first_seen"))
    renewal_chains = with_renewal_chains(group_by_vehicle_holder(book))
    detected_type = (
        when(col("renews"), "renewal")
        .when(isnotnull("previous"), "other_repeat")
        .when(col("first_seen") < col(START), "known_vehicle")
        .otherwise("first_seen")
    )
    return (
        salted_join(
            renewal_chains,
            first_seen,
            [CORRECTED_CHASSIS],
            "left",
            spread_by=[ROW_ID],
            like=book,
        )
        .groupBy("business_type", detected_type.alias("detected"))
        .agg(count("*").alias("policies"))
        .withColumn("share", share_within("policies", "business_type"))
    )
