"""Renewal reports. Each computes renewal status on the full policy book before filtering."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    lit,
    struct,
    trunc,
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
    PRODUCT,
    ROW_ID,
    START,
    CORRECTED_CHASSIS,
)
from coverbook.functions.amounts import finite_sum, is_payable
from coverbook.functions.dates import elapsed_days, timestamp_literal
from coverbook.functions.keys import or_empty
from coverbook.functions.ordering import descending_integer_key
from coverbook.functions.text import is_distinct_from, is_true
from coverbook.operators.as_of import next_event
from coverbook.operators.frames import share_within
from coverbook.operators.hot_groups import materialise_if_large
from coverbook.operators.median import median_with_totals
from coverbook.operators.ordered_groups import OrderedGroups, place, running_product
from coverbook.plans.renewal.chains import (
    FLAG,
    INITIAL_POLICY_NO,
    has_expired,
    group_by_vehicle_holder,
    is_open,
    renewal_columns,
    renewed_flag,
    with_renewal_chains,
    with_next_policy,
)
from coverbook.sources.scratch import materialise, row_count

CALL_HORIZON = timedelta(days=60)


def policy_links(book: DataFrame, as_of: datetime) -> DataFrame:
    """Return each policy's status, renewal details, predecessor and initial policy number."""
    columns = renewal_columns(as_of)
    return (
        with_renewal_chains(group_by_vehicle_holder(book))
        .withColumns(columns)
        .select(ROW_ID, *columns)
    )


def chain_summary(book: DataFrame, as_of: datetime) -> DataFrame:
    """Return each chain's first and last policy, date range, length, premium and status."""
    last_policy = F.max(when(~col("renewed"), struct(POLICY_NO, END)))
    first, last = col("first"), col("last")
    return (
        with_renewal_chains(group_by_vehicle_holder(book), of_first=[ROW_ID, START])
        .groupBy(
            first[ROW_ID].alias("first_row_id"),
            first[POLICY_NO].alias(INITIAL_POLICY_NO),
            first[START].alias("chain_start"),
        )
        .agg(
            last_policy.alias("last"),
            count("*").alias("policies"),
            finite_sum(PREMIUM).alias("premium"),
        )
        .select(
            "first_row_id",
            INITIAL_POLICY_NO,
            last[POLICY_NO].alias("latest_policy_no"),
            "chain_start",
            last[END].alias("chain_end"),
            "policies",
            "premium",
            is_open(as_of, last[END]).alias("is_open"),
        )
    )


def branch_summary(book: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate policy count and premium by branch and renewal status."""
    return (
        with_next_policy(book)
        .groupBy(BRANCH, renewed_flag(as_of).alias(FLAG))
        .agg(count("*").alias("policies"), finite_sum(PREMIUM).alias("premium"))
        .withColumn("branch_share", share_within("policies", BRANCH))
    )


def rate_rollup(book: DataFrame, as_of: datetime) -> DataFrame:
    """Return the renewal rate of expired policies by month, state and branch, with subtotals.

    `depth` is the number of dimensions a row is grouped by. The rollup runs on pre-aggregated
    groups to avoid duplicating policy rows for each level.
    """
    levels = ["expiry_month", "state", BRANCH]
    pre_aggregated = (
        with_next_policy(book)
        .filter(has_expired(as_of))
        .withColumn("expiry_month", trunc(END, "month"))
        .groupBy(*levels)
        .agg(
            count("*").alias("expired"),
            count_if("renewed").alias("kept"),
            finite_sum(when(~col("renewed"), col(PREMIUM))).alias("lost"),
        )
    )
    totals = pre_aggregated.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("expired").alias("expired"),
        F.sum("kept").alias("renewed"),
        (F.sum("kept") / F.sum("expired")).alias("renewal_rate"),
        F.sum("lost").alias("lapsed_premium"),
    )
    return totals.select(
        "depth", *levels, "expired", "renewed", "renewal_rate", "lapsed_premium"
    )


def gap_distribution(book: DataFrame, as_of: datetime) -> DataFrame:
    """Count expired policies by days to the next one, with the renewal rate at that grace period.

    The running total sees one row per distinct gap, so the date range bounds the window's size.
    """
    gaps = materialise(
        with_next_policy(book)
        .filter(has_expired(as_of))
        .groupBy("gap_days")
        .agg(count("*").alias("policies"))
    )
    not_early = col("gap_days") >= 0
    cumulative_count = F.sum("policies").over(
        Window.partitionBy(not_early).orderBy("gap_days")
    )
    total_expired = gaps.select(F.sum("policies")).scalar()
    return gaps.withColumn(
        "rate_if_allowed", when(not_early, cumulative_count / total_expired)
    )


def chain_survival(book: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of chain survival after each term, by initial product.

    Open policies are censored: they count as neither renewed nor lapsed.
    """
    renewed = col("renewed")
    still_open = ~col("renewed") & is_open(as_of)
    term_counts = (
        with_renewal_chains(group_by_vehicle_holder(book), of_first=[PRODUCT])
        .withColumns(
            {PRODUCT: col("first")[PRODUCT], "term_no": col("term_no").cast("int")}
        )
        .groupBy(PRODUCT, "term_no")
        .agg(
            count_if(renewed).alias("renewed"),
            count_if(still_open).alias("still_open"),
            count_if(~renewed & ~still_open).alias("lapsed"),
        )
    )
    renewal_rate = coalesce(try_divide(renewed, renewed + col("lapsed")), lit(1.0))
    by_product = OrderedGroups.of(
        materialise_if_large(term_counts, row_count(book)), [PRODUCT], ["term_no"]
    )
    return by_product.scan(survival=running_product(renewal_rate)).rows()


def call_list(
    book: DataFrame, as_of: datetime, horizon: timedelta = CALL_HORIZON
) -> DataFrame:
    """Rank each branch's unrenewed policies due within `horizon` by days left, then most renewals."""
    due = (
        with_renewal_chains(group_by_vehicle_holder(book))
        .filter(~col("renewed") & is_open(as_of) & has_expired(as_of + horizon))
        .select(
            ROW_ID,
            BRANCH,
            POLICY_NO,
            elapsed_days(timestamp_literal(as_of), END).alias("days_left"),
            (col("term_no") - 1).cast("int").alias("earlier_renewals"),
        )
    )
    priority_order = ["days_left", descending_integer_key("earlier_renewals"), ROW_ID]
    by_branch = OrderedGroups.of(
        materialise_if_large(due, row_count(book)), [BRANCH], priority_order
    )
    return by_branch.scan(call_order=place()).rows()


def winbacks(book: DataFrame, as_of: datetime) -> DataFrame:
    """Match each lapsed policy to the customer's first policy on or after expiry, on any vehicle."""
    named_policies = with_next_policy(book).filter(isnotnull(CORRECTED_NAME))
    policies = named_policies.withColumn(BRANCH, or_empty(BRANCH))
    joined = next_event(
        policies,
        [CORRECTED_NAME, BRANCH],
        probe_time=when(~col("renewed") & has_expired(as_of), col(END)),
        event_time=col(START),
        row_id=ROW_ID,
        carry=[CORRECTED_CHASSIS],
        at_most=row_count(book),
    )
    match = col("match")
    return joined.select(
        ROW_ID,
        match[ROW_ID].alias("return_row_id"),
        elapsed_days("time", match["time"]).alias("days_away"),
        when(
            match.isNotNull(),
            is_true(match[CORRECTED_CHASSIS] == col(CORRECTED_CHASSIS)),
        ).alias("same_vehicle"),
    )


def premium_changes(book: DataFrame) -> DataFrame:
    """Summarise premium changes at renewal by renewal year and the expiring policy's product."""
    old_premium = col(PREMIUM)
    new_premium = col("next")[PREMIUM]
    renewals = (
        with_next_policy(book, of_next=[PREMIUM])
        .filter(col("renewed") & is_payable(old_premium) & is_payable(new_premium))
        .withColumns(
            {
                "renewal_year": year(col("next")[START]),
                "ratio": new_premium / old_premium,
            }
        )
    )
    totals = {
        "renewals": count("*"),
        "increases": count_if(new_premium > old_premium),
        "old_premium": F.sum(old_premium),
        "new_premium": F.sum(new_premium),
    }
    group_cols = ["renewal_year", PRODUCT]
    return median_with_totals(
        renewals, group_cols, "ratio", totals, at_most=row_count(book)
    )


def channel_transitions(book: DataFrame) -> DataFrame:
    """Count renewals and branch changes for each pair of old and new sales channels."""
    next_policy = col("next")
    return (
        with_next_policy(book, of_next=[CHANNEL, BRANCH])
        .filter("renewed")
        .groupBy(
            col(CHANNEL).alias("from_channel"), next_policy[CHANNEL].alias("to_channel")
        )
        .agg(
            count("*").alias("renewals"),
            count_if(is_distinct_from(BRANCH, next_policy[BRANCH])).alias(
                "branch_moves"
            ),
        )
        .withColumn("share", share_within("renewals", "from_channel"))
    )
