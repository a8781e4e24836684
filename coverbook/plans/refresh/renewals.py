"""Stored renewal flags and chains, recomputed only for vehicle-holder groups with new policies."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from coverbook.columns import ROW_ID
from coverbook.functions.text import is_distinct_from
from coverbook.plans.renewal.chains import (
    FLAG,
    VEHICLE_HOLDER_KEY,
    INITIAL_POLICY_NO,
    POLICY_ORDER,
    group_by_vehicle_holder,
    filter_by_vehicle_holders,
    renewal_columns,
    with_renewal_chains,
)
from coverbook.sources.scratch import materialise, scratch_scope
from coverbook.sources.versioned import Area

_INPUT_COLUMNS = (*VEHICLE_HOLDER_KEY, *POLICY_ORDER)
_RESULT_COLUMNS = (FLAG, INITIAL_POLICY_NO)


class RenewalStore:
    """Stores each policy's renewal flag at `as_of` and initial policy number, plus a change log."""

    def __init__(self, area: Area, as_of: datetime):
        self.as_of = as_of
        self.renewals = area.table("renewals", key=[ROW_ID], lookup=VEHICLE_HOLDER_KEY)
        self.changes = area.table("renewal_changes")

    @scratch_scope()
    def rebuild(self, book: DataFrame) -> None:
        """Overwrite the renewals table with results computed from `book` alone."""
        self.renewals.replace(self._judge(book.select(*_INPUT_COLUMNS)))

    @scratch_scope()
    def add(self, incoming: DataFrame, label: str) -> None:
        """Add policies with new row IDs. A late-arriving policy may merge or split stored chains.

        A redelivered policy must have the same vehicle and holder as before.
        """
        incoming = incoming.select(*_INPUT_COLUMNS)
        existing = self.renewals.read(
            lambda df: df.join(incoming, ROW_ID, "semi"), incoming
        )
        new = materialise(incoming.join(existing, ROW_ID, "left_anti"))
        stored = self.renewals.read(
            lambda df: filter_by_vehicle_holders(df, new), near=new
        )
        affected = stored.select(
            *_INPUT_COLUMNS, struct(*_RESULT_COLUMNS).alias("old")
        ).unionByName(new, allowMissingColumns=True)
        recomputed = self._judge(materialise(affected))
        changed = materialise(
            recomputed.filter(is_distinct_from("old", struct(*_RESULT_COLUMNS)))
        )
        change_log = changed.select(
            ROW_ID,
            when(isnull("old"), "inserted").otherwise("updated").alias("change_type"),
            col("old")[FLAG].alias("previous_flag"),
            *_RESULT_COLUMNS,
            lit(label).alias("load"),
        )
        self.changes.append(change_log, label)
        self.renewals.merge(changed.drop("old"), label)

    def _judge(self, policies: DataFrame) -> DataFrame:
        columns = renewal_columns(self.as_of)
        result_cols = (columns[name].alias(name) for name in _RESULT_COLUMNS)
        return with_renewal_chains(group_by_vehicle_holder(policies)).select(
            *policies.columns, *result_cols
        )
