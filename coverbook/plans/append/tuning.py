"""Analyses for tuning the append's fuzzy correction of names and vehicle keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from coverbook.columns import NAME, CORRECTED_CHASSIS
from coverbook.functions.similarity import SCORERS, similarity
from coverbook.functions.text import is_distinct_from
from coverbook.operators.frames import repartition_for_compute, small_table
from coverbook.operators.leader_walk import follow_leaders
from coverbook.operators.numbering import number_rows
from coverbook.operators.ordered_groups import OrderedGroups, previous
from coverbook.plans.append.steps import (
    CHASSIS_SIMILARITY,
    CHASSIS_THRESHOLD,
    ROW_KEY_COLUMNS,
    VEHICLE_KEY,
    CorrectNames,
)

SWEEP_THRESHOLDS = (50, 60, 70, 80, 90)


def score_name_changes(df: DataFrame) -> DataFrame:
    """Score name changes between a vehicle's consecutive policies with every similarity measure.

    Name pairs are aggregated first, so each distinct pair is scored once.
    """
    lagged_df = _group_policies_by_vehicle(df).scan(before=previous(NAME)).rows()
    previous_name = col("previous_name")
    next_name = col("next_name")
    changes_df = (
        lagged_df.select(col("before")[NAME], NAME)
        .toDF("previous_name", "next_name")
        .filter(
            (previous_name != next_name) & (previous_name != "") & (next_name != "")
        )
        .groupBy(previous_name, next_name)
        .agg(count("*").alias("occurrences"))
    )
    scores = {
        f"{measure}_score": similarity(previous_name, next_name, measure)
        for measure in SCORERS
    }
    return repartition_for_compute(
        changes_df, "previous_name", "next_name"
    ).withColumns(scores)


def sweep_name_thresholds(
    df: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count corrected rows, affected vehicles and remaining policyholders for each name threshold.

    All thresholds are evaluated in a single shuffle and scan.
    """
    thresholds_by_col = {f"at_{threshold}": threshold for threshold in thresholds}
    clustered_df = follow_leaders(
        _group_policies_by_vehicle(df.filter(isnotnull(VEHICLE_KEY))),
        NAME,
        thresholds_by_col,
    )
    result_structs = [
        struct(lit(threshold).alias("threshold"), col(col_name)["text"].alias("holder"))
        for col_name, threshold in thresholds_by_col.items()
    ]
    per_vehicle_df = (
        clustered_df.select(VEHICLE_KEY, NAME, inline(array(*result_structs)))
        .groupBy("threshold", VEHICLE_KEY)
        .agg(
            count_if(is_distinct_from("holder", NAME)).alias("changed"),
            count_distinct("holder").alias("holders"),
        )
    )
    totals_df = per_vehicle_df.groupBy("threshold").agg(
        F.sum("changed").alias("rows_changed"),
        count_if(col("changed") > 0).alias("vehicles_changed"),
        F.sum("holders").alias("holders"),
    )
    thresholds_df = small_table(df.sparkSession, zip(thresholds), "threshold int")
    return thresholds_df.join(totals_df, "threshold", "left").fillna(0)


def find_adjacent_row_corrections(
    df: DataFrame, threshold: int = CHASSIS_THRESHOLD
) -> DataFrame:
    """Return rows whose vehicle key changes when matching only adjacent rows in a global sort.

    This is more conservative than `CorrectChassis`: one row with another name between two keys
    prevents a match. Rows are numbered globally, then each name is scanned independently,
    restarting at every gap in its row numbers. Rows with the same key and name share one result,
    so their relative order doesn't matter.
    """
    keyed_df = df.filter(isnotnull(VEHICLE_KEY)).select(
        *ROW_KEY_COLUMNS, VEHICLE_KEY, NAME
    )
    numbered_df = number_rows(
        keyed_df, [VEHICLE_KEY, NAME, *ROW_KEY_COLUMNS], "line"
    ).filter(col(NAME) != "")
    name_groups = OrderedGroups.of(numbered_df, [NAME], ["line"]).scan(
        before=previous("line")
    )
    is_after_gap = col("before.line") != col("line") - 1
    return (
        follow_leaders(
            name_groups, VEHICLE_KEY, {"leader": threshold}, restart=is_after_gap
        )
        .withColumns(
            {
                CORRECTED_CHASSIS: col("leader.text"),
                CHASSIS_SIMILARITY: col("leader.score"),
            }
        )
        .filter(col(CORRECTED_CHASSIS) != col(VEHICLE_KEY))
        .select(*ROW_KEY_COLUMNS, VEHICLE_KEY, CORRECTED_CHASSIS, CHASSIS_SIMILARITY)
    )


def _group_policies_by_vehicle(df: DataFrame) -> OrderedGroups:
    return CorrectNames().ordered(df, CorrectNames.order)
