"""Link each policy to the next policy for the same vehicle and holder.

A policy is renewed if the next starts within the grace period after its end. A chain is a sequence
of consecutive renewals; a policy that neither renews nor is renewed forms a single-policy chain.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from coverbook.columns import (
    END,
    CORRECTED_NAME,
    POLICY_NO,
    ROW_ID,
    START,
    CORRECTED_CHASSIS,
)
from coverbook.functions.dates import elapsed_days, timestamp_literal
from coverbook.functions.text import ColumnLike, as_column, is_true
from coverbook.operators.hot_groups import in_groups_of
from coverbook.operators.ordered_groups import (
    OrderedGroups,
    running_first,
    lead_struct,
    running_last,
    place,
    previous,
)

GRACE_DAYS = 5

# The values of renewed_flag.
LAPSED, RENEWED, OPEN = 0, 1, 2

VEHICLE_HOLDER_KEY = (CORRECTED_CHASSIS, CORRECTED_NAME)
POLICY_ORDER = (START, END, POLICY_NO, ROW_ID)
FLAG = "renewed_flag"
INITIAL_POLICY_NO = "initial_policy_no"


def has_vehicle_and_holder() -> Column:
    """Return whether vehicle and holder are both non-null, as required to link policies."""
    return isnotnull(CORRECTED_CHASSIS) & isnotnull(CORRECTED_NAME)


def filter_by_vehicle_holders(policies: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the policies whose vehicle-holder key also appears in `lookup`."""
    group_key = when(has_vehicle_and_holder(), struct(*VEHICLE_HOLDER_KEY))
    return in_groups_of(policies, lookup, group_key, spread_by=[ROW_ID])


def group_by_vehicle_holder(
    book: DataFrame, order: Sequence[ColumnLike] = POLICY_ORDER
) -> OrderedGroups:
    """Group policies by vehicle and holder, in chronological order by default."""
    return OrderedGroups.of(
        book, VEHICLE_HOLDER_KEY, order, where=has_vehicle_and_holder()
    )


def with_next_policy(
    book: DataFrame, of_next: Sequence[str] = (), apart_by: Sequence[str] = ()
) -> DataFrame:
    """Add `next` (a struct of the next policy's start and `of_next`), `gap_days` and `renewed`.

    `apart_by` lists extra partition columns; rows that differ in them are never linked.
    """
    groups = OrderedGroups.of(
        book,
        (*VEHICLE_HOLDER_KEY, *apart_by),
        POLICY_ORDER,
        where=has_vehicle_and_holder(),
    )
    return _with_renewal_outcome(groups.scan(next=lead_struct(START, *of_next)).rows())


def with_renewal_chains(
    groups: OrderedGroups, of_first: Sequence[str] = (), of_previous: Sequence[str] = ()
) -> DataFrame:
    """Add the `with_next_policy` columns and each policy's position in its renewal chain.

    `previous` is a struct of the preceding policy, and `renews` is true if this policy renews it.
    `first` is a struct of the chain's first policy. `place` is the 1-based position within the
    vehicle-holder group, and `term_no` the 1-based position within the chain. `first_renewed_no`
    is the number of the group's first renewed policy.
    """
    renews = _is_within_grace_period(elapsed_days(col("previous")[END], START))
    linked = groups.scan(
        previous=previous(END, POLICY_NO, *of_previous),
        next=lead_struct(START),
        place=place(),
    ).scan(
        first=running_last(when(~renews, struct("place", POLICY_NO, *of_first))),
        first_renewed_no=running_first(when(renews, col("previous")[POLICY_NO])),
    )
    term_no = col("place") - col("first.place") + 1
    return _with_renewal_outcome(linked.rows()).withColumns(
        {"renews": renews, "term_no": term_no}
    )


def is_open(as_of: datetime, end: ColumnLike = END) -> Column:
    """Return whether the cover ends after `as_of`; never null."""
    return is_true(as_column(end) > timestamp_literal(as_of))


def has_expired(as_of: datetime) -> Column:
    """Return whether the cover ended on or before `as_of`; null if the end date is null."""
    return col(END) <= timestamp_literal(as_of)


def renewed_flag(as_of: datetime) -> Column:
    """Return `RENEWED` if renewed, `OPEN` if the cover ends after `as_of`, otherwise `LAPSED`."""
    return when(col("renewed"), RENEWED).when(is_open(as_of), OPEN).otherwise(LAPSED)


def renewal_columns(as_of: datetime) -> dict[str, Column]:
    """Return the warehouse's renewal column expressions for the output of `with_renewal_chains`.

    `legacy_initial_policy_no` supports older reports, in which a break didn't start a new chain.
    """
    renewed = col("renewed")
    renews = col("renews")
    return {
        FLAG: renewed_flag(as_of),
        "renewed_policy_date": when(renewed, col("next")[START]),
        "policy_renew_days_difference": when(renewed, col("gap_days")),
        "old_policy_no": when(renews, col("previous")[POLICY_NO]),
        INITIAL_POLICY_NO: col("first")[POLICY_NO],
        "legacy_initial_policy_no": coalesce(
            when(renews, col("first_renewed_no")), POLICY_NO
        ),
    }


def _with_renewal_outcome(linked: DataFrame) -> DataFrame:
    gaps = linked.withColumn("gap_days", elapsed_days(END, col("next")[START]))
    return gaps.withColumn("renewed", _is_within_grace_period(col("gap_days")))


def _is_within_grace_period(gap_days: Column) -> Column:
    return is_true((gap_days >= 0) & (gap_days <= GRACE_DAYS))
