"""Skew-resistant window functions over ordered groups of any size.

A standard window processes each group in one task. Here a hot group is range-partitioned into
slices that are processed in parallel. Each slice is also aggregated to one summary row, and a
window over the summaries computes the state carried between slices. Without hot groups, the plan
is just a standard window.

    OrderedGroups.of(df, ["vehicle"], ["start", "row_id"]).scan(before=previous("end")).rows()
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    get,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    product,
    size,
    struct,
    when,
)

from coverbook.functions.ordering import ascending, sort_key
from coverbook.functions.text import ColumnLike, as_column, is_true
from coverbook.operators.hot_groups import CUTS, HOT_ID, find_hot_groups, with_hot_group
from coverbook.sources.scratch import materialise

SLICE = "_slice"
_POSITION = "_position"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    `within` evaluates it over the rows of one slice. `summary` aggregates a slice, given each row's
    sort key. `across` evaluates it over the summaries of the other slices. `merge` combines a row's
    within-slice result with the cross-slice result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = coalesce


def previous(*columns: ColumnLike) -> SlicedWindowFunction:
    """Return the previous row's columns as a struct, or null for a group's first row."""
    row = struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: lag(row).over(window),
        summary=lambda order_key: max_by(row, order_key),
        across=lambda summary, window: lag(summary).over(window),
    )


def lead_struct(*columns: ColumnLike) -> SlicedWindowFunction:
    """Return the next row's columns as a struct, or null for a group's last row."""
    row = struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: lead(row).over(window),
        summary=lambda order_key: min_by(row, order_key),
        across=lambda summary, window: lead(summary).over(window),
    )


def running_first(value: ColumnLike) -> SlicedWindowFunction:
    """Return the first non-null value up to and including the current row."""
    value = as_column(value)
    return SlicedWindowFunction(
        within=lambda window: first(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda order_key: min_by(value, when(value.isNotNull(), order_key)),
        across=lambda summary, window: first(summary, ignorenulls=True).over(
            _before(window)
        ),
        merge=lambda within, across: coalesce(across, within),
    )


def running_last(value: ColumnLike) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row."""
    value = as_column(value)
    return SlicedWindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda order_key: max_by(value, when(value.isNotNull(), order_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _before(window)
        ),
    )


def last_before(value: ColumnLike) -> SlicedWindowFunction:
    """Return the last non-null value in the preceding rows."""
    return replace(
        running_last(value),
        within=lambda window: last(value, ignorenulls=True).over(_before(window)),
    )


def min_before(value: ColumnLike) -> SlicedWindowFunction:
    """Return the minimum value in the preceding rows."""
    return SlicedWindowFunction(
        within=lambda window: F.min(value).over(_before(window)),
        summary=lambda order_key: F.min(value),
        across=lambda summary, window: F.min(summary).over(_before(window)),
        merge=least,
    )


def running_total(value: ColumnLike) -> SlicedWindowFunction:
    """Return the cumulative sum, including the current row. `value` must be non-null."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_running_frame(window)),
        summary=lambda order_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_before(window)),
        merge=lambda within, across: within + coalesce(across, lit(0)),
    )


def running_product(value: ColumnLike) -> SlicedWindowFunction:
    """Return the cumulative product, including the current row. `value` must be non-null."""
    return SlicedWindowFunction(
        within=lambda window: product(value).over(_running_frame(window)),
        summary=lambda order_key: product(value),
        across=lambda summary, window: product(summary).over(_before(window)),
        merge=lambda within, across: within * coalesce(across, lit(1.0)),
    )


def place() -> SlicedWindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return running_total(lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame partitioned into ordered groups. Chained scans share one shuffle and one sort."""

    frame: DataFrame
    partition: tuple[str, ...]
    order: tuple[str, ...]
    helpers: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[ColumnLike],
        order_by: Sequence[ColumnLike],
        where: Column | None = None,
    ) -> "OrderedGroups":
        """Partition by `keys` (null-safe) and sort by `order_by` (ascending, nulls last).

        The sort key must be unique within a group. Rows where `where` is false or null each form
        their own group. Large inputs are read more than once, so pass computed DataFrames through
        `materialise_if_large` first.
        """
        order_key = sort_key(order_by)
        if where is not None:
            keys = [*keys, when(~is_true(where), order_key)]
        hot_groups_df = find_hot_groups(df, keys, order_key)

        helper_columns: dict[str, Column] = {}

        def register_column(column: ColumnLike) -> str:
            if isinstance(column, str):
                return column
            name = f"_computed_{len(helper_columns)}"
            helper_columns[name] = column
            return name

        key_names = tuple(map(register_column, keys))
        order_names = tuple(map(register_column, order_by))
        keyed_df = df.withColumns(helper_columns)
        if hot_groups_df is None:
            return cls(keyed_df, key_names, order_names, tuple(helper_columns))
        keyed_df = _with_slice(keyed_df, key_names, order_names, hot_groups_df)
        return cls(
            keyed_df,
            (*key_names, HOT_ID, SLICE),
            order_names,
            (*helper_columns, HOT_ID, SLICE),
        )

    @property
    def is_sliced(self) -> bool:
        """Whether any group is split; if so, `HOT_ID` and `SLICE` identify each row's slice."""
        return SLICE in self.partition

    @property
    def window(self) -> WindowSpec:
        """The window spec for one slice, which spans the whole group unless the group is hot."""
        return Window.partitionBy(*self.partition).orderBy(*ascending(self.order))

    def scan(self, **functions: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function. Each may reference columns from earlier scans."""
        window = self.window
        df = self.frame.withColumns(
            {name: fn.within(window) for name, fn in functions.items()}
        )
        if not self.is_sliced:
            return replace(self, frame=df)

        order_key = sort_key(self.order)
        summary_window = Window.partitionBy(HOT_ID).orderBy(SLICE)
        cross_slice_columns = [
            fn.across(col(name), summary_window).alias(name)
            for name, fn in functions.items()
        ]
        cross_slice_df = materialise(
            self.frame.filter(col(HOT_ID).isNotNull())
            .groupBy(HOT_ID, SLICE)
            .agg(*(fn.summary(order_key).alias(name) for name, fn in functions.items()))
            .select(HOT_ID, SLICE, struct(*cross_slice_columns).alias("_inherited"))
        )
        merged_columns = {
            name: fn.merge(col(name), col("_inherited")[name])
            for name, fn in functions.items()
        }
        df = df.join(broadcast(cross_slice_df), [HOT_ID, SLICE], "left")
        return replace(self, frame=df.withColumns(merged_columns).drop("_inherited"))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all scan results, dropping the helper columns."""
        return self.frame.drop(*self.helpers)


def _with_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_groups_df: DataFrame,
) -> DataFrame:
    """Add `SLICE`, the number of slice boundaries at or before the row, using binary search.

    The search is unrolled because a higher-order function would fall out of whole-stage codegen,
    and the boundary array would then be copied for every row.
    """
    max_boundaries = hot_groups_df.agg(F.max(size(CUTS))).first()[0]
    df = with_hot_group(df, keys, hot_groups_df)
    order_key = when(col(HOT_ID).isNotNull(), sort_key(order_by))
    df = df.withColumns({_POSITION: order_key, SLICE: lit(0)})
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col(SLICE) + 2**power
        boundary_reached = get(CUTS, candidate_slice - 1) <= col(_POSITION)
        df = df.withColumn(
            SLICE, when(boundary_reached, candidate_slice).otherwise(col(SLICE))
        )
    return df.drop(CUTS, _POSITION)


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
