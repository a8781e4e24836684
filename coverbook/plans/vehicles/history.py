"""Chronological policy history for each vehicle, across all holders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, least, struct, when

from coverbook.columns import (
    END,
    CORRECTED_NAME,
    REGISTRATION,
    ROW_ID,
    START,
    CORRECTED_CHASSIS,
)
from coverbook.functions.dates import elapsed_days
from coverbook.functions.keys import UNREGISTERED, has_registration
from coverbook.functions.ordering import descending_time_key
from coverbook.functions.text import is_distinct_from, is_true
from coverbook.operators.as_of import next_event
from coverbook.operators.ordered_groups import (
    OrderedGroups,
    lead_struct,
    running_last,
    min_before,
    place,
    previous,
    running_total,
)


def build_ownership_periods(book: DataFrame) -> DataFrame:
    """Collapse a vehicle's consecutive policies under the same name into ownership periods.

    Each period is valid until the next starts. Its row is taken from its last policy, which avoids
    an aggregation after the window.
    """
    policies = book.dropna(subset=[CORRECTED_CHASSIS, CORRECTED_NAME, START])
    previous_name = col("before")[CORRECTED_NAME]
    is_first = is_distinct_from(previous_name, CORRECTED_NAME)
    is_last = is_distinct_from(col("after")[CORRECTED_NAME], CORRECTED_NAME)
    period_start = struct("place", START, previous_name.alias("previous_name"))
    return (
        OrderedGroups.of(policies, [CORRECTED_CHASSIS], [START, END, ROW_ID])
        .scan(
            before=previous(CORRECTED_NAME),
            after=lead_struct(CORRECTED_NAME, START),
            place=place(),
        )
        .scan(
            spell_no=running_total(is_first.cast("int")),
            first=running_last(when(is_first, period_start)),
        )
        .rows()
        .filter(is_last)
        .select(
            CORRECTED_CHASSIS,
            "spell_no",
            CORRECTED_NAME,
            "first.previous_name",
            col("first")[START].alias("valid_from"),
            col("after")[START].alias("valid_to"),
            (col("place") - col("first.place") + 1).alias("policies"),
        )
    )


def overlaps(book: DataFrame) -> DataFrame:
    """Find policies that start while an earlier policy still covers the same vehicle.

    Each is compared only with the earlier policy that ends last, which avoids a self-join.
    """
    policies = book.filter(isnotnull(CORRECTED_CHASSIS) & (col(END) > col(START)))
    latest_ending = min_before(
        struct(
            descending_time_key(END).alias("rank"), START, ROW_ID, END, CORRECTED_NAME
        )
    )
    earlier = col("earlier")
    return (
        OrderedGroups.of(policies, [CORRECTED_CHASSIS], [START, END, ROW_ID])
        .scan(earlier=latest_ending)
        .rows()
        .filter(col(START) < earlier[END])
        .select(
            ROW_ID,
            CORRECTED_CHASSIS,
            earlier[ROW_ID].alias("earlier_row_id"),
            elapsed_days(START, least(END, earlier[END])).alias("overlap_days"),
            is_true(col(CORRECTED_NAME) == earlier[CORRECTED_NAME]).alias("same_name"),
        )
    )


def find_next_registrations(book: DataFrame) -> DataFrame:
    """Find the next known registration number for each policy on an unregistered vehicle."""
    backfilled = next_event(
        book.dropna(subset=[CORRECTED_CHASSIS, START]),
        [CORRECTED_CHASSIS],
        probe_time=when(col(REGISTRATION) == UNREGISTERED, col(START)),
        event_time=when(has_registration(), col(START)),
        row_id=ROW_ID,
        carry=[REGISTRATION],
    ).select(
        ROW_ID,
        col("match")[REGISTRATION].alias("filled_reg_no"),
        col("match")[ROW_ID].alias("source_row_id"),
        elapsed_days("time", "match.time").alias("days_until_known"),
    )
    null_key_rows = book.filter(
        (col(REGISTRATION) == UNREGISTERED)
        & (isnull(CORRECTED_CHASSIS) | isnull(START))
    )
    return backfilled.unionByName(
        null_key_rows.select(ROW_ID), allowMissingColumns=True
    )
