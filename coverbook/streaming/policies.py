"""Streaming jobs over cleansed policies. Each stream needs its own storage area."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from coverbook.columns import CHASSIS, END, FEED, NAME, POLICY_NO, ROW_ID, START
from coverbook.operators.harmonise import BASE, PR
from coverbook.operators.hot_groups import in_groups_of
from coverbook.operators.pairing import FIRST, SECOND, pair_up
from coverbook.plans.append.stacking import union_feeds
from coverbook.plans.renewal.chains import (
    VEHICLE_HOLDER_KEY,
    INITIAL_POLICY_NO,
    POLICY_ORDER,
    has_vehicle_and_holder,
    group_by_vehicle_holder,
    is_open,
    filter_by_vehicle_holders,
    with_renewal_chains,
)
from coverbook.sources.scratch import materialise, row_count, cache_row_count
from coverbook.sources.versioned import Area, Table
from coverbook.streaming.batches import process_batches

MATCHES_TABLE = "feed_matches"

_POLICY_TERM_KEY = [POLICY_NO, START, END]


def get_status_table(area: Area) -> Table:
    """Return the status table maintained by `track_renewals`."""
    return area.table("holding_status", key=VEHICLE_HOLDER_KEY)


def holding_status(policies_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return policy and renewal counts and the latest chain and status per vehicle-holder pair."""
    latest_policy = struct(
        col(ROW_ID).alias("latest_row_id"),
        col("first")[POLICY_NO].alias(INITIAL_POLICY_NO),
        when(is_open(as_of), "open").otherwise("lapsed").alias("status"),
    )
    return (
        with_renewal_chains(group_by_vehicle_holder(policies_df))
        .groupBy(*VEHICLE_HOLDER_KEY)
        .agg(
            count("*").alias("policies"),
            count_if("renews").alias("renewals"),
            F.max(when(isnull("next"), latest_policy)).alias("latest"),
        )
        .select(*VEHICLE_HOLDER_KEY, "policies", "renewals", "latest.*")
    )


def track_renewals(
    policies_df: DataFrame, area: Area, as_of: datetime, interval: str | None = None
) -> StreamingQuery:
    """Maintain the status table, recomputing each batch's vehicle-holder pairs from history."""
    status_table = get_status_table(area)
    history_table = area.table("policies_seen", lookup=VEHICLE_HOLDER_KEY)

    def upsert_status(batch_df: DataFrame, label: str) -> None:
        affected_df = batch_df
        if history_table.exists():
            history_df = filter_by_vehicle_holders(
                history_table.read(near=batch_df), batch_df
            )
            affected_df = materialise(batch_df.unionByName(history_df))
        status_table.merge(holding_status(affected_df, as_of), label)
        history_table.append(batch_df, label)

    keyed_df = policies_df.filter(has_vehicle_and_holder()).select(
        *VEHICLE_HOLDER_KEY, *POLICY_ORDER
    )
    return process_batches(keyed_df, upsert_status, area, interval)


def match_feeds(
    base_df: DataFrame, pr_df: DataFrame, area: Area, interval: str | None = None
) -> StreamingQuery:
    """Append each base/PR record pair for a policy to `MATCHES_TABLE` once both have arrived."""
    matches_table = area.table(MATCHES_TABLE)
    history_table = area.table("reports_seen", lookup=_POLICY_TERM_KEY)

    def match_batch(batch_df: DataFrame, label: str) -> None:
        records_df = cache_row_count(
            batch_df.withColumn("is_new", lit(True)), row_count(batch_df)
        )
        if history_table.exists():
            opposite_feed_df = batch_df.withColumn(
                FEED, when(col(FEED) == BASE, PR).otherwise(BASE)
            )
            history_df = in_groups_of(
                history_table.read(near=batch_df),
                opposite_feed_df,
                struct(FEED, *_POLICY_TERM_KEY),
                [ROW_ID],
            )
            records_df = materialise(
                records_df.unionByName(history_df.withColumn("is_new", lit(False)))
            )
        matches_table.append(_join_new_reports(records_df), label)
        history_table.append(batch_df, label)

    records_df = (
        union_feeds(base_df, pr_df)
        .dropna(subset=_POLICY_TERM_KEY)
        .select(FEED, ROW_ID, *_POLICY_TERM_KEY, NAME, CHASSIS)
    )
    return process_batches(records_df, match_batch, area, interval)


def _join_new_reports(records_df: DataFrame) -> DataFrame:
    """Join new base rows to all PR rows and old base rows to new PR rows, so no pair repeats."""
    is_base = col(FEED) == BASE
    is_new = col("is_new")
    pr_join_flags = when(is_new, lit([True, False])).otherwise(lit([True]))
    join_flags = when(is_base, array(is_new)).otherwise(pr_join_flags)
    exploded_df = cache_row_count(
        records_df.withColumn("base_is_new", explode(join_flags)), row_count(records_df)
    )
    payload = struct(ROW_ID, NAME, CHASSIS)
    base, pr = col(FIRST), col(SECOND)
    return pair_up(
        exploded_df, [*_POLICY_TERM_KEY, "base_is_new"], payload, is_base, ~is_base
    ).select(
        base[ROW_ID].alias("base_row_id"),
        pr[ROW_ID].alias("pr_row_id"),
        POLICY_NO,
        base[NAME].eqNullSafe(pr[NAME]).alias("same_name"),
        base[CHASSIS].eqNullSafe(pr[CHASSIS]).alias("same_chassis"),
    )
