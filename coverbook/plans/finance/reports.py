"""Monthly tax totals per branch and feed reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    struct,
    trunc,
    when,
    year,
)

from coverbook.columns import (
    BRANCH,
    CHASSIS,
    END,
    FEED,
    MONTH,
    NET_PREMIUM,
    POLICY_NO,
    PREMIUM,
    ROW_ID,
    START,
)
from coverbook.functions.amounts import finite_or_null, tax_columns
from coverbook.functions.parsing import parse_booking_month
from coverbook.functions.text import is_distinct_from
from coverbook.operators.harmonise import BASE, PR

# Premiums match if they differ by at most half of the minor currency unit.
PREMIUM_TOLERANCE = 0.005


def monthly_tax(policies_df: DataFrame) -> DataFrame:
    """Return net premium and tax per branch and booking month, with year-to-date tax.

    Rows are pre-aggregated by the raw month string, so each value is parsed once per branch.
    """
    month = col("booking_month")
    ytd_window = Window.partitionBy(BRANCH, year(month)).orderBy(month)
    return (
        policies_df.filter(finite_or_null(NET_PREMIUM).isNotNull())
        .groupBy(BRANCH, MONTH)
        .agg(count("*").alias("policies"), F.sum(NET_PREMIUM).alias(NET_PREMIUM))
        .groupBy(
            BRANCH,
            trunc(parse_booking_month(col(MONTH)), "month").alias("booking_month"),
        )
        .agg(F.sum("policies").alias("policies"), F.sum(NET_PREMIUM).alias(NET_PREMIUM))
        .withColumns(tax_columns(NET_PREMIUM))
        .withColumn(
            "gst_year_to_date", when(month.isNotNull(), F.sum("gst").over(ytd_window))
        )
    )


def reconcile_feeds(feeds_df: DataFrame) -> DataFrame:
    """Return each feed's row count and premium, and a reconciliation status, per policy and term.

    Each feed is represented by its row with the lowest id. A single aggregation over both feeds
    replaces a full outer join.
    """
    key_cols = [POLICY_NO, START, END]
    row_struct = struct(ROW_ID, finite_or_null(PREMIUM).alias(PREMIUM), CHASSIS)

    def build_feed_aggs(feed: str) -> list[Column]:
        in_feed = col(FEED) == feed
        return [
            count_if(in_feed).alias(f"{feed}_rows"),
            F.min(when(in_feed, row_struct)).alias(feed),
        ]

    base, pr = col(BASE), col(PR)
    premium_differs = coalesce(
        F.abs(base[PREMIUM] - pr[PREMIUM]) > PREMIUM_TOLERANCE,
        is_distinct_from(base[PREMIUM], pr[PREMIUM]),
    )
    status = (
        when(pr.isNull(), "base_only")
        .when(base.isNull(), "pr_only")
        .when(premium_differs, "premium_differs")
        .when(is_distinct_from(base[CHASSIS], pr[CHASSIS]), "chassis_differs")
        .otherwise("agrees")
    )
    return (
        feeds_df.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(*build_feed_aggs(BASE), *build_feed_aggs(PR))
        .withColumns(
            {"base_premium": base[PREMIUM], "pr_premium": pr[PREMIUM], "status": status}
        )
        .drop(BASE, PR)
    )
