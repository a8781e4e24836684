"""Forward as-of self-join: find the next event with the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from coverbook.functions.ordering import descending_integer_key, descending_time_key
from coverbook.operators.hot_groups import materialise_if_large
from coverbook.operators.ordered_groups import OrderedGroups, last_before


def next_event(
    df: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: Column,
    event_time: Column,
    row_id: str,
    carry: Sequence[str] = (),
    at_most: int | None = None,
) -> DataFrame:
    """Match each non-null `probe_time` to the same key's earliest `event_time` at or after it.

    Returns the probe's keys, id, `time` and `carry` columns, plus `match`: a struct of the event's
    id, `time` and `carry` columns, or null. A row never matches itself, and ties are broken by
    lowest id. If `df` is computed rather than stored, `at_most` is an upper bound on its row count.

    Probes and events are combined into one timeline and scanned in reverse, avoiding a pairwise join.
    """
    entries = array(
        struct(probe_time.alias("time"), lit(True).alias("_is_probe")),
        struct(event_time.alias("time"), lit(False).alias("_is_probe")),
    )
    timeline_df = df.select(*keys, row_id, *carry, inline(entries)).filter(
        isnotnull("time")
    )
    if at_most is not None:
        timeline_df = materialise_if_large(timeline_df, 2 * at_most)

    is_event = ~col("_is_probe")
    scanned_df = (
        OrderedGroups.of(
            timeline_df,
            keys,
            [descending_time_key("time"), "_is_probe", descending_integer_key(row_id)],
        )
        .scan(_nearest=last_before(when(is_event, struct(row_id, "time", *carry))))
        .scan(_beyond=last_before(when(is_event, struct("_nearest"))))
        .rows()
    )
    is_self_match = col("_nearest")[row_id] == col(row_id)
    match = when(is_self_match, col("_beyond._nearest")).otherwise(col("_nearest"))
    return scanned_df.filter(~is_event).select(
        *keys, row_id, "time", *carry, match.alias("match")
    )
