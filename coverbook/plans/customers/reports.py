"""Customer reports. All aggregate before shuffling, which limits skew from fleet customers."""

from datetime import datetime

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    first,
    isnotnull,
    lag,
    struct,
    try_divide,
    when,
    year,
)

from coverbook.columns import (
    BRANCH,
    CHANNEL,
    END,
    CORRECTED_NAME,
    POLICY_NO,
    PREMIUM,
    ROW_ID,
    START,
    CORRECTED_CHASSIS,
)
from coverbook.functions.amounts import finite_sum, is_payable
from coverbook.functions.dates import timestamp_literal
from coverbook.functions.keys import or_empty
from coverbook.functions.ordering import descending_amount_key
from coverbook.operators.dedupe import top_per_key
from coverbook.plans.customers.tenure import FIRST_YEAR, START_YEAR, yearly_tenure

CUSTOMER_KEY_COLUMNS = (CORRECTED_NAME, "branch")
TOP_CUSTOMERS = 10


def customer_policies(book_df: DataFrame) -> DataFrame:
    """Return policies with a non-null customer name, with `branch` empty where it is unknown."""
    return book_df.filter(isnotnull(CORRECTED_NAME)).withColumn(
        "branch", or_empty(BRANCH)
    )


def tenure_by_year(book_df: DataFrame) -> DataFrame:
    """Return each customer's covered months and cumulative tenure per start year."""
    dated_df = customer_policies(book_df).filter(isnotnull(START))
    return yearly_tenure(dated_df, CUSTOMER_KEY_COLUMNS).drop(FIRST_YEAR)


def business_mix(book_df: DataFrame) -> DataFrame:
    """Count new, continuing and returning (previously lapsed) customers per branch and year."""
    previous_year = lag(START_YEAR).over(
        Window.partitionBy(*CUSTOMER_KEY_COLUMNS).orderBy(START_YEAR)
    )
    year_gap = col("years_since_last")
    return (
        _group_by_customer_year(book_df)
        .agg(count("*").alias("policies"), finite_sum(PREMIUM).alias("paid"))
        .withColumn("years_since_last", col(START_YEAR) - previous_year)
        .groupBy("branch", START_YEAR)
        .agg(
            count_if(year_gap.isNull()).alias("new_customers"),
            count_if(year_gap == 1).alias("continuing_customers"),
            count_if(year_gap > 1).alias("returning_customers"),
            F.sum("policies").alias("policies"),
            F.sum("paid").alias("premium"),
            F.sum(when(year_gap.isNull(), col("paid")).otherwise(0.0)).alias(
                "new_premium"
            ),
        )
    )


def cohort_retention(book_df: DataFrame) -> DataFrame:
    """Return yearly retention for customer cohorts defined by acquisition year and channel."""
    first_policy = F.min("first_of_year").over(
        Window.partitionBy(*CUSTOMER_KEY_COLUMNS)
    )
    cohort_year = year(col("first")[START])
    cohort_window = Window.partitionBy("cohort_year", "first_channel").orderBy(
        "years_since"
    )
    return (
        _group_by_customer_year(book_df)
        .agg(
            F.min(struct(START, ROW_ID, CHANNEL)).alias("first_of_year"),
            finite_sum(PREMIUM).alias("paid"),
        )
        .withColumn("first", first_policy)
        .groupBy(
            cohort_year.alias("cohort_year"),
            col("first")[CHANNEL].alias("first_channel"),
            (col(START_YEAR) - cohort_year).alias("years_since"),
        )
        .agg(count("*").alias("active_customers"), F.sum("paid").alias("paid"))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .withColumn("premium", col("paid"))
        .drop("paid")
    )


def build_customer_profiles(book_df: DataFrame, as_of: datetime) -> DataFrame:
    """Summarise each customer's holdings, premium, top channel, latest policy and cover in force."""
    policies_df = customer_policies(book_df)
    is_in_force = (col(START) <= timestamp_literal(as_of)) & (
        col(END) > timestamp_literal(as_of)
    )
    per_channel_df = policies_df.groupBy(*CUSTOMER_KEY_COLUMNS, CHANNEL).agg(
        count("*").alias("sold"),
        F.min(START).alias(START),
        F.max(END).alias(END),
        finite_sum(PREMIUM).alias("paid"),
        F.max(struct(START, ROW_ID, POLICY_NO)).alias("latest"),
        count_if(is_in_force).alias("in_force"),
    )
    channel_sort_key = when(
        isnotnull(CHANNEL), struct(descending_amount_key("sold"), CHANNEL)
    )
    agg_exprs = {
        "first_start": F.min(START),
        "last_end": F.max(END),
        "premium": F.sum("paid"),
        "usual_channel": F.min(channel_sort_key)[CHANNEL],
        "latest_policy_no": F.max("latest")[POLICY_NO],
        "policies_in_force": F.sum("in_force"),
    }
    summaries_df = per_channel_df.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        F.sum("sold").alias("policies"),
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    vehicle_counts_df = policies_df.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        count_distinct(CORRECTED_CHASSIS).alias("vehicles")
    )
    joined_df = summaries_df.join(vehicle_counts_df, list(CUSTOMER_KEY_COLUMNS))
    return joined_df.select(*CUSTOMER_KEY_COLUMNS, "policies", "vehicles", *agg_exprs)


def top_customers(book_df: DataFrame, limit: int = TOP_CUSTOMERS) -> DataFrame:
    """Return each branch's top customers by premium, with their share of the branch total."""
    customer_totals_df = (
        customer_policies(book_df)
        .filter(is_payable(PREMIUM))
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(count("*").alias("policies"), F.round(F.sum(PREMIUM), 2).alias("premium"))
    )
    branch_totals_df = customer_totals_df.groupBy("branch").agg(
        F.sum("premium").alias("branch_premium")
    )
    top_df = top_per_key(
        customer_totals_df,
        ["branch"],
        [descending_amount_key("premium"), CORRECTED_NAME],
        limit,
        "place",
    )
    cumulative_window = Window.partitionBy("branch").orderBy("place")
    return (
        top_df.join(branch_totals_df, "branch")
        .withColumn("branch_share", try_divide("premium", "branch_premium"))
        .select(
            "branch", "place", CORRECTED_NAME, "policies", "premium", "branch_share"
        )
        .withColumn("cumulative_share", F.sum("branch_share").over(cumulative_window))
    )


def _group_by_customer_year(book_df: DataFrame) -> GroupedData:
    dated_df = customer_policies(book_df).filter(isnotnull(START))
    return dated_df.groupBy(*CUSTOMER_KEY_COLUMNS, year(START).alias(START_YEAR))
