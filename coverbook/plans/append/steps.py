"""Append steps that resolve each row's vehicle and policyholder, and flag duplicates.

Each step operates only within the groups defined by its `group`, and adds its `outputs` without
changing any other column. An incremental load therefore only recomputes the affected groups.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from coverbook.columns import (
    CHASSIS,
    END,
    ENGINE,
    FEED,
    CORRECTED_NAME,
    MODEL,
    NAME,
    POLICY_NO,
    REGISTRATION,
    ROW_ID,
    START,
    CORRECTED_CHASSIS,
)
from coverbook.functions.keys import has_registration, vehicle_key
from coverbook.operators.hot_groups import salted_join
from coverbook.operators.leader_walk import follow_leaders
from coverbook.operators.ordered_groups import OrderedGroups, running_first

# Minimum similarity for treating a name or vehicle key as a misspelling of another.
NAME_THRESHOLD = 70
CHASSIS_THRESHOLD = 80

ROW_KEY_COLUMNS = (FEED, ROW_ID)
TIE_BREAK_COLUMNS = (FEED, POLICY_NO, ROW_ID)

VEHICLE_KEY = "cleaned_chassis_engine_no"
FILLED_COLUMNS = {
    MODEL: "filled_model",
    CHASSIS: "filled_chassis_no",
    ENGINE: "filled_engine_no",
}
NAME_SIMILARITY = "name_similarity"
CHASSIS_SIMILARITY = "chassis_similarity"
COVER_WINNER = "cover_winner"
POLICY_WINNER = "policy_winner"


class Step(ABC):
    """A transformation over rows grouped by `keys`. Rows not matching `members` stay ungrouped."""

    keys: ClassVar[tuple[str, ...]]
    outputs: ClassVar[tuple[str, ...]]

    def members(self) -> Column:
        """Return a predicate for rows that belong to a group."""
        return isnotnull(self.keys[0])

    def reads(self, col_name: str) -> bool:
        """Return whether the step may need this column."""
        return True

    def group(self) -> Column:
        """Return the grouping key as a struct, or null for an ungrouped row."""
        return when(self.members(), struct(*self.keys))

    def ordered(self, df: DataFrame, order_by: Sequence[str]) -> OrderedGroups:
        """Sort each group by `order_by`, breaking ties by feed, policy number and row id."""
        tie_breakers = [name for name in TIE_BREAK_COLUMNS if name not in self.keys]
        return OrderedGroups.of(
            df, self.keys, [*order_by, *tie_breakers], where=self.members()
        )

    @abstractmethod
    def apply(self, df: DataFrame) -> DataFrame:
        """Return `df` with the `outputs` columns added."""


@dataclass(frozen=True)
class FillIdentifiers(Step):
    """Fill each policy with the longest model, chassis and engine values for its registration.

    Numbers are often truncated and models lose their variant, so the longest is the most complete.
    """

    enabled: bool = True

    keys = (REGISTRATION,)
    outputs = (*FILLED_COLUMNS.values(), VEHICLE_KEY)

    def members(self) -> Column:
        return has_registration() & lit(self.enabled)

    def reads(self, col_name: str) -> bool:
        return col_name in (*ROW_KEY_COLUMNS, *self.keys, *FILLED_COLUMNS)

    def apply(self, df: DataFrame) -> DataFrame:
        longest_values_df = (
            df.filter(self.members())
            .groupBy(REGISTRATION)
            .agg(
                *(
                    _longest_value(source).alias(target)
                    for source, target in FILLED_COLUMNS.items()
                )
            )
        )
        return (
            salted_join(
                df, longest_values_df, self.keys, "left", spread_by=ROW_KEY_COLUMNS
            )
            .withColumns(
                {
                    target: coalesce(target, source)
                    for source, target in FILLED_COLUMNS.items()
                }
            )
            .withColumn(
                VEHICLE_KEY,
                vehicle_key(FILLED_COLUMNS[CHASSIS], FILLED_COLUMNS[ENGINE]),
            )
        )


@dataclass(frozen=True)
class _FuzzyCorrectionStep(Step):
    """Replace `text` with the current canonical spelling in its group when the two fuzzy-match."""

    threshold: int
    measure: str = "subsequence"

    text: ClassVar[str]
    order: ClassVar[tuple[str, ...]]

    def reads(self, col_name: str) -> bool:
        return col_name in (*TIE_BREAK_COLUMNS, *self.keys, *self.order, self.text)

    def apply(self, df: DataFrame) -> DataFrame:
        groups = self.ordered(df, self.order)
        clustered_df = follow_leaders(
            groups, self.text, {"_leader": self.threshold}, self.measure
        )
        output_exprs = (col("_leader.text"), col("_leader.score"))
        return clustered_df.withColumns(dict(zip(self.outputs, output_exprs))).drop(
            "_leader"
        )


@dataclass(frozen=True)
class CorrectNames(_FuzzyCorrectionStep):
    """Standardise similar names to the earlier spelling, over a vehicle's policies in date order."""

    threshold: int = NAME_THRESHOLD

    keys = (VEHICLE_KEY,)
    order = (START, END)
    text = NAME
    outputs = (CORRECTED_NAME, NAME_SIMILARITY)


@dataclass(frozen=True)
class CorrectChassis(_FuzzyCorrectionStep):
    """Merge each policyholder's near-duplicate vehicle keys, scanning them in sorted order.

    A repeated key gets the result of its first row, so no `distinct` is needed before the scan.
    """

    threshold: int = CHASSIS_THRESHOLD

    keys = (CORRECTED_NAME,)
    order = (VEHICLE_KEY,)
    text = VEHICLE_KEY
    outputs = (CORRECTED_CHASSIS, CHASSIS_SIMILARITY)

    def members(self) -> Column:
        return (col(CORRECTED_NAME) != "") & isnotnull(VEHICLE_KEY)


class _DeduplicationStep(Step):
    """Flag each duplicate with the row key of the surviving row, which is the first in its group."""

    order: ClassVar[tuple[str, ...]]

    def reads(self, col_name: str) -> bool:
        return col_name in (*TIE_BREAK_COLUMNS, *self.keys, *self.order, COVER_WINNER)

    def apply(self, df: DataFrame) -> DataFrame:
        (winner_col,), row_key = self.outputs, struct(*ROW_KEY_COLUMNS)
        ranked_df = (
            self.ordered(df, self.order)
            .scan(**{winner_col: running_first(row_key)})
            .rows()
        )
        return ranked_df.withColumn(
            winner_col, when(col(winner_col) != row_key, col(winner_col))
        )


class DeduplicateByVehicleTerm(_DeduplicationStep):
    """Flag duplicates by vehicle and policy term."""

    keys = (CORRECTED_CHASSIS, START, END)
    order = (VEHICLE_KEY, CORRECTED_NAME)
    outputs = (COVER_WINNER,)


class DeduplicateByPolicyTerm(_DeduplicationStep):
    """Flag duplicates by policy number and term among the rows not already flagged."""

    keys = (POLICY_NO, START, END)
    order = (CORRECTED_CHASSIS,)
    outputs = (POLICY_WINNER,)

    def members(self) -> Column:
        return isnotnull(POLICY_NO) & isnull(COVER_WINNER)


def build_append_steps(
    fill_identifiers: bool = True,
    name_threshold: int = NAME_THRESHOLD,
    chassis_threshold: int = CHASSIS_THRESHOLD,
    measure: str = "subsequence",
) -> tuple[Step, ...]:
    """Build the append steps in execution order. `measure` is 'subsequence', 'block' or 'edit'."""
    return (
        FillIdentifiers(fill_identifiers),
        CorrectNames(name_threshold, measure),
        CorrectChassis(chassis_threshold, measure),
        DeduplicateByVehicleTerm(),
        DeduplicateByPolicyTerm(),
    )


DEFAULT_STEPS = build_append_steps()


def _longest_value(col_name: str) -> Column:
    """Aggregate to the longest non-null string, breaking ties by the greatest value."""
    return F.max(struct(length(col_name), col(col_name).alias("text")))["text"]
