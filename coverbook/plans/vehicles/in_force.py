"""In-force policy metrics at the start of each month."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from coverbook.columns import END, START, CORRECTED_CHASSIS
from coverbook.functions.amounts import finite_sum
from coverbook.functions.dates import timestamp_literal, month_index, month_start


def monthly_in_force(book: DataFrame, as_of: datetime) -> DataFrame:
    """Total policies, distinct vehicles and insured value by state and month start up to `as_of`.

    Each policy covers an interval of months. Identical intervals are pre-aggregated, so only their
    totals are exploded by month. To count a vehicle once, its intervals are trimmed to exclude
    months covered by an earlier one; each window partition has at most one row per month.
    """
    on_month_start = col(START) == trunc(START, "month").cast("timestamp_ntz")
    intervals = (
        book.dropna(subset=[START, END])
        .withColumn("first", month_index(START) + when(on_month_start, 0).otherwise(1))
        .withColumn("last", month_index(least(END, timestamp_literal(as_of))))
        .filter(col("first") <= col("last"))
    )
    interval_key = ["state", "first", "last"]
    policy_totals = intervals.groupBy(*interval_key).agg(
        count("*").alias("policies"), finite_sum("vehicle_idv").alias("insured_value")
    )

    preceding_window = (
        Window.partitionBy("state", CORRECTED_CHASSIS)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    vehicle_counts = (
        intervals.filter(isnotnull(CORRECTED_CHASSIS))
        .groupBy("state", CORRECTED_CHASSIS, "first")
        .agg(F.max("last").alias("last"))
        .withColumn(
            "first", greatest("first", F.max("last").over(preceding_window) + 1)
        )
        .filter(col("first") <= col("last"))
        .groupBy(*interval_key)
        .agg(count("*").alias("vehicles"))
    )
    return (
        policy_totals.unionByName(vehicle_counts, allowMissingColumns=True)
        .withColumn("month", explode(sequence("first", "last")))
        .groupBy(month_start(col("month")).alias("month_start"), "state")
        .agg(
            F.sum("policies").alias("policies"),
            coalesce(F.sum("vehicles"), lit(0)).alias("vehicles"),
            F.sum("insured_value").alias("insured_value"),
        )
    )
