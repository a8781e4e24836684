"""SCD Type 2 history of policy renewal status, based on snapshots on the first of each month.

Whether a policy is renewed can change only when its vehicle-holder group receives a new row, so
chains are computed once per period between such changes (the `era` column), not once per month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    date_add,
    explode,
    expr,
    isnotnull,
    lag,
    last_day,
    lead,
    lit,
    when,
)

from coverbook.columns import END, LOADED_AT, ROW_ID
from coverbook.functions.text import is_distinct_from
from coverbook.operators.hot_groups import salted_join
from coverbook.plans.renewal.chains import (
    FLAG,
    VEHICLE_HOLDER_KEY,
    LAPSED,
    OPEN,
    POLICY_ORDER,
    RENEWED,
    has_vehicle_and_holder,
    with_next_policy,
)
from coverbook.sources.scratch import (
    materialise,
    row_count,
    scratch_scope,
    cache_row_count,
)
from coverbook.sources.versioned import Table


@scratch_scope()
def backfill_history(book: DataFrame, target: Table, last_snapshot: date) -> None:
    """Overwrite `target` with the output of `build_status_history` up to `last_snapshot`."""
    target.replace(
        build_status_history(book, last_snapshot), f"until-{last_snapshot:%Y%m%d}"
    )


def build_status_history(book: DataFrame, last_snapshot: date) -> DataFrame:
    """Return one row per policy and status interval; the current row has a null `valid_to`.

    A snapshot includes the rows loaded before it. Rows that appear in no snapshot are excluded.
    """
    period_start = col("era")
    cutoff = lit(last_snapshot)
    lapse_date = _next_snapshot_date(col(END) - expr("INTERVAL 1 MICROSECOND"))
    period_window = Window.partitionBy(ROW_ID).orderBy("era")
    lapses_in_period = (lapse_date > period_start) & (lapse_date < col("next_era"))
    flag = when(col("renewed"), RENEWED).when(col("valid_from") < lapse_date, OPEN)
    status_window = Window.partitionBy(ROW_ID).orderBy("valid_from")
    return (
        with_next_policy(_explode_by_snapshot_period(book, cutoff), apart_by=["era"])
        .withColumn(
            "next_era", coalesce(lead("era").over(period_window), date_add(cutoff, 1))
        )
        .withColumn(
            "valid_from",
            explode(array(period_start, when(lapses_in_period, lapse_date))),
        )
        .filter(isnotnull("valid_from"))
        .select(ROW_ID, "valid_from", flag.otherwise(LAPSED).alias(FLAG))
        .withColumn("changed", is_distinct_from(FLAG, lag(FLAG).over(status_window)))
        .filter("changed")
        .select(
            ROW_ID,
            "valid_from",
            lead("valid_from").over(status_window).alias("valid_to"),
            FLAG,
        )
    )


def _explode_by_snapshot_period(book: DataFrame, cutoff: Column) -> DataFrame:
    """Repeat each row for every snapshot period of its vehicle-holder group that includes it.

    A group has at most one period per month.
    """
    known_from = col("known_from")
    first_snapshot = _next_snapshot_date(col(LOADED_AT)).alias("known_from")
    visible = book.select(*VEHICLE_HOLDER_KEY, *POLICY_ORDER, first_snapshot)
    visible = cache_row_count(visible.filter(known_from <= cutoff), row_count(book))
    periods = (
        visible.filter(has_vehicle_and_holder())
        .groupBy(*VEHICLE_HOLDER_KEY)
        .agg(collect_set(known_from).alias("eras"))
    )
    return materialise(
        salted_join(visible, periods, VEHICLE_HOLDER_KEY, "left", [ROW_ID])
        .withColumn("era", explode(coalesce("eras", array(known_from))))
        .filter(col("era") >= known_from)
        .drop("eras", "known_from")
    )


def _next_snapshot_date(timestamp: Column) -> Column:
    return date_add(last_day(timestamp.cast("date")), 1)
