"""Entry points that run the append job or its individual steps on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, when

from coverbook.columns import (
    CHASSIS,
    END,
    ENGINE,
    CORRECTED_NAME,
    MODEL,
    NAME,
    POLICY_NO,
    REASON,
    START,
    CORRECTED_CHASSIS,
)
from coverbook.functions.keys import vehicle_key
from coverbook.functions.text import is_distinct_from
from coverbook.operators.hot_groups import materialise_if_large
from coverbook.plans.append import steps, tuning
from coverbook.plans.append.stacking import (
    BOOKED,
    FILE_SOURCE,
    has_blank_chassis,
    union_feeds,
    write_feed_union,
)
from coverbook.plans.append.steps import FILLED_COLUMNS, ROW_KEY_COLUMNS, VEHICLE_KEY
from coverbook.plans.stage import utc_now, create_scratch_area
from coverbook.sources.inputs import read_history
from coverbook.sources.scratch import row_count
from coverbook.sources.versioned import Table


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both feeds with each row's source, booking month and policy key."""
    union_table = create_scratch_area(spark).table("stacked")
    write_feed_union(*read_history(spark, data_dir), union_table)
    return union_table.read().select(
        *ROW_KEY_COLUMNS, FILE_SOURCE, BOOKED, "formatted_month", "policy_key"
    )


def vehicle_identifier_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair model, chassis and engine values from other policies with the same registration."""
    is_changed = greatest(
        *(
            is_distinct_from(name, filled_name)
            for name, filled_name in FILLED_COLUMNS.items()
        )
    )
    repaired_columns = (
        col(filled_name).alias(name) for name, filled_name in FILLED_COLUMNS.items()
    )
    filled_df = steps.FillIdentifiers().apply(_read_candidates(spark, data_dir))
    return filled_df.select(
        *ROW_KEY_COLUMNS, *repaired_columns, VEHICLE_KEY, is_changed.alias("changed")
    )


def correct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each name to the spelling already used for its vehicle, using stored values."""
    return _apply_step(steps.CorrectNames(), _read_with_stored_key(spark, data_dir))


def correct_chassis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge near-duplicate vehicle keys that share a name, using stored values."""
    df = (
        _read_with_stored_key(spark, data_dir)
        .withColumnRenamed(NAME, CORRECTED_NAME)
        .drop(START, END)
    )
    return _apply_step(steps.CorrectChassis(), df)


def correct_chassis_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle key corrections found by comparing only adjacent rows in global order."""
    corrections_df = tuning.find_adjacent_row_corrections(
        _read_with_stored_key(spark, data_dir)
    )
    return corrections_df.withColumnRenamed(VEHICLE_KEY, "vehicle_key")


def cross_feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row as kept, a duplicate cover or a duplicate policy, using exact keys only."""
    df = _read_with_stored_key(spark, data_dir).withColumns(
        {CORRECTED_NAME: col(NAME), CORRECTED_CHASSIS: col(VEHICLE_KEY)}
    )
    vehicle_dedup_df = materialise_if_large(
        steps.DeduplicateByVehicleTerm().apply(df), row_count(df)
    )
    outcome = (
        when(isnotnull(steps.COVER_WINNER), "duplicate_chassis")
        .when(isnotnull(steps.POLICY_WINNER), "duplicate_policy")
        .otherwise("kept")
    )
    policy_dedup_df = steps.DeduplicateByPolicyTerm().apply(vehicle_dedup_df)
    return policy_dedup_df.select(
        *ROW_KEY_COLUMNS,
        col(CORRECTED_CHASSIS).alias("vehicle_key"),
        outcome.alias("outcome")
    )


def name_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score consecutive names for each vehicle with three similarity metrics."""
    return tuning.score_name_changes(_read_with_stored_key(spark, data_dir))


def name_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrections and vehicle holders at each name similarity threshold."""
    return tuning.sweep_name_thresholds(_read_with_stored_key(spark, data_dir))


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(*read_history(spark, data_dir)).filter(~has_blank_chassis())


def _read_with_stored_key(spark: SparkSession, data_dir: str) -> DataFrame:
    key = vehicle_key(CHASSIS, ENGINE).alias(VEHICLE_KEY)
    return _read_candidates(spark, data_dir).select(
        *ROW_KEY_COLUMNS, POLICY_NO, START, END, NAME, key
    )


def _apply_step(step: steps.Step, df: DataFrame) -> DataFrame:
    return step.apply(df).select(
        *ROW_KEY_COLUMNS, col(VEHICLE_KEY).alias("vehicle_key"), *step.outputs
    )
