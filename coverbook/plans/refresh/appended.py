"""Incrementally maintain the appended table so that it matches a full rebuild.

A new row can lengthen a registration's chassis number, which moves older rows to another vehicle
key, changing their corrected name and ultimately which rows are duplicates. The refresh propagates
these changes through the append steps: each recomputes only the groups that a changed row has left
or entered, and passes on the rows that actually changed. An index from groups to row ids enables
file pruning when reading those groups from a large ledger.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from coverbook.columns import CORRECTED_NAME, MODEL, ROW_ID, CORRECTED_CHASSIS
from coverbook.errors import require_columns
from coverbook.functions.text import is_distinct_from
from coverbook.operators.hot_groups import broadcast_if_small, in_groups_of
from coverbook.plans.append.job import (
    STEP_INPUTS,
    appended_rows,
    build_ledger,
    checked_stack,
)
from coverbook.plans.append.stacking import HISTORY_NAMES, has_blank_chassis
from coverbook.plans.append.steps import (
    ROW_KEY_COLUMNS,
    VEHICLE_KEY,
    DEFAULT_STEPS,
    Step,
)
from coverbook.session import run_concurrently
from coverbook.sources.scratch import materialise, scratch_scope
from coverbook.sources.versioned import Area

_STORED = "_stored"
_BEFORE = "_before"
_GROUP_HASH = "group_hash"
_CHANGE_LOG_COLUMNS = (MODEL, VEHICLE_KEY, CORRECTED_NAME, CORRECTED_CHASSIS)


class AppendStore:
    """Manages the appended table, its source ledger (which retains removed rows) and a change log."""

    def __init__(
        self,
        storage: Area,
        names: Sequence[str] = HISTORY_NAMES,
        steps: Sequence[Step] = DEFAULT_STEPS,
    ):
        self.appended = storage.table("appended_policies", key=ROW_KEY_COLUMNS)
        self.ledger = storage.table("append_ledger", key=ROW_KEY_COLUMNS)
        self.changes = storage.table("append_changes")
        self._index = storage.table("append_ledger_index", lookup=[_GROUP_HASH])
        self._names, self._steps = names, steps
        self._outputs = [name for step in steps for name in step.outputs]

    @scratch_scope()
    def rebuild(self, base: DataFrame, pr: DataFrame) -> None:
        """Overwrite the stored state with a full rebuild from the given feeds."""
        self.ledger.replace(build_ledger(self._stack(base, pr), self._steps))
        ledger = self.ledger.read()
        writes = [
            partial(self.appended.replace_from, self.ledger, appended_rows),
            partial(self._index.replace, self._index_entries(ledger)),
        ]
        run_concurrently(ledger.sparkSession, writes)

    @scratch_scope()
    def add(self, base: DataFrame, pr: DataFrame, label: str) -> None:
        """Insert rows with new ids from either feed, update affected rows and log the changes."""
        incoming = self._stack(base, pr)
        existing = self.ledger.read_matching(incoming, ROW_KEY_COLUMNS)
        new_rows = materialise(
            incoming.join(existing, list(ROW_KEY_COLUMNS), "left_anti")
        )
        outputs = self._ripple(new_rows).select(*ROW_KEY_COLUMNS, *self._outputs)

        old_rows = materialise(self._stored_rows(outputs))
        inputs = old_rows.drop(*self._outputs).unionByName(
            new_rows.drop(*self._outputs)
        )
        upserts = materialise(inputs.join(outputs, list(ROW_KEY_COLUMNS), "left"))
        before = appended_rows(old_rows)
        after = appended_rows(upserts)

        changes = _diff_snapshots(before, after).withColumn("load", lit(label))
        deleted = before.join(after, list(ROW_KEY_COLUMNS), "left_anti")
        writes = [
            partial(self.changes.append, changes, label),
            partial(self.appended.merge, after, label, deleted),
            partial(self._index.append, self._index_entries(upserts), label),
        ]
        run_concurrently(upserts.sparkSession, writes)
        self.ledger.merge(upserts, label)

    def stored_members(self, step: Step, df: DataFrame) -> DataFrame:
        """Read the ledger rows whose group key for `step` matches a row in `df`."""
        group_hashes = df.select(_group_hash(step).alias(_GROUP_HASH))
        row_filter = partial(
            in_groups_of, members=df, group=step.group(), spread_by=ROW_KEY_COLUMNS
        )
        return self.ledger.read(
            row_filter, near=self._index.read_matching(group_hashes, [_GROUP_HASH])
        )

    def _stored_rows(self, df: DataFrame) -> DataFrame:
        """Read the ledger rows whose row key appears in `df`."""
        row_key = when(isnotnull(ROW_ID), struct(*ROW_KEY_COLUMNS))
        row_filter = partial(
            in_groups_of, members=df, group=row_key, spread_by=ROW_KEY_COLUMNS
        )
        return self.ledger.read(row_filter, near=df)

    def _index_entries(self, ledger: DataFrame) -> DataFrame:
        """Build index entries that map group hashes to row keys.

        Stale entries remain after a row leaves a group, but only cost an unnecessary read.
        """
        hashes = array_compact(array(*map(_group_hash, self._steps)))
        return ledger.select(*ROW_KEY_COLUMNS, explode(hashes).alias(_GROUP_HASH))

    def _stack(self, base: DataFrame, pr: DataFrame) -> DataFrame:
        """Union the feeds. Row ids are required, since generated ids would collide across loads."""
        for name, feed in zip(self._names, (base, pr)):
            require_columns(name, feed.columns, [ROW_ID])
        return checked_stack(base, pr, self._names)

    def _ripple(self, new_rows: DataFrame) -> DataFrame:
        """Propagate new rows through all steps, returning new and changed rows with their outputs."""
        empty_df = self._working_columns(
            self.ledger.read(near=new_rows.limit(0)).limit(0)
        )
        inputs = new_rows.filter(~has_blank_chassis()).select(
            *ROW_KEY_COLUMNS, *STEP_INPUTS
        )
        changed = empty_df.unionByName(inputs, allowMissingColumns=True)

        for step in self._steps:
            changed = self._redo(step, changed)
        return changed

    def _redo(self, step: Step, changed: DataFrame) -> DataFrame:
        """Recompute `step` for the groups affected by `changed`, returning all rows changed so far.

        Other rows in those groups match the ledger, so they carry only this step's previous outputs.
        """
        updated = changed.filter(isnotnull(_STORED))
        preimages = updated.select(*STEP_INPUTS, f"{_STORED}.*")
        all_versions = changed.drop(_STORED).unionByName(
            preimages, allowMissingColumns=True
        )
        unchanged = (
            self._working_columns(self.stored_members(step, all_versions))
            .drop(_STORED)
            .join(
                broadcast_if_small(updated.select(*ROW_KEY_COLUMNS)),
                list(ROW_KEY_COLUMNS),
                "left_anti",
            )
            .withColumn(_BEFORE, struct(*step.outputs))
        )
        to_recompute = changed.unionByName(unchanged, allowMissingColumns=True).drop(
            *step.outputs
        )

        before = col(_BEFORE)
        old_outputs = (
            before[name].alias(name) if name in step.outputs else name
            for name in self._outputs
        )
        stored = when(before.isNotNull(), struct(*old_outputs)).otherwise(col(_STORED))
        recomputed = (
            step.apply(materialise(to_recompute))
            .withColumn(_STORED, stored)
            .drop(_BEFORE)
        )
        return materialise(
            recomputed.filter(is_distinct_from(_STORED, struct(*self._outputs)))
        )

    def _working_columns(self, ledger: DataFrame) -> DataFrame:
        stored = struct(*self._outputs).alias(_STORED)
        candidates = ledger.filter(~has_blank_chassis())
        return candidates.select(*ROW_KEY_COLUMNS, *STEP_INPUTS, *self._outputs, stored)


def _group_hash(step: Step) -> Column:
    return when(
        step.members(), xxhash64(lit(step.outputs[0]), step.group().cast("string"))
    )


def _diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    joined = before.select(
        *ROW_KEY_COLUMNS, struct(*_CHANGE_LOG_COLUMNS).alias("old")
    ).join(
        after.select(*ROW_KEY_COLUMNS, struct(*_CHANGE_LOG_COLUMNS).alias("new")),
        list(ROW_KEY_COLUMNS),
        "full",
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    values = (
        coalesce(new, old)[name].alias(name)
        for name in (CORRECTED_NAME, CORRECTED_CHASSIS)
    )
    return joined.filter(is_distinct_from(old, new)).select(
        *ROW_KEY_COLUMNS, change_type.alias("change_type"), *values
    )
