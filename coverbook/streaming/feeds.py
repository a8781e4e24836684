"""Streaming cleansing and monitoring of the raw feeds. Each stream needs its own storage area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    isnull,
    lit,
    make_dt_interval,
    sha2,
    struct,
    to_json,
    unhex,
    weekday,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from coverbook.columns import LOADED_AT, NET_PREMIUM, REASON, START
from coverbook.functions.text import quoted
from coverbook.operators.dedupe import COPIES, collapse_copies, repeat_rows
from coverbook.plans.cleanse.routing import validate
from coverbook.plans.cleanse.rules import DUPLICATE_ROW, RAW, pr_rules
from coverbook.plans.refresh.policies import PolicyStore
from coverbook.sources.scratch import materialise
from coverbook.sources.versioned import Area
from coverbook.streaming.batches import process_batches

PASSED = "passed_rows"
DIVERTED = "diverted_rows"
WEEKLY_LOADS = "weekly_loads"
DIGEST = "row_digest"

# A policy counts as late if it arrives more than this many days after its start date.
LATE_AFTER_DAYS = 30

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def cleanse_pr(
    df: DataFrame, area: Area, interval: str | None = None
) -> StreamingQuery:
    """Upsert valid rows into the area's `PolicyStore` and quarantine invalid rows."""
    return process_batches(df, PolicyStore(area).merge_load, area, interval)


def deduplicate_stream(
    df: DataFrame, area: Area, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each row to `PASSED` and its duplicates to `DIVERTED`.

    Rows are stored with a SHA-256 content digest, so a batch reads only that column of the history.
    """
    passed_table = area.table(PASSED, lookup=[DIGEST])
    diverted_table = area.table(DIVERTED)
    row_json = to_json(struct(*map(quoted, df.columns)), _FULL_PRECISION_OPTIONS)

    def deduplicate_batch(batch_df: DataFrame, label: str) -> None:
        digest = unhex(sha2(row_json, 256))
        distinct_df = materialise(collapse_copies(batch_df).withColumn(DIGEST, digest))
        if passed_table.exists():
            seen_df = passed_table.read_matching(distinct_df, [DIGEST]).select(
                DIGEST, lit(1).alias("_seen")
            )
            distinct_df = materialise(distinct_df.join(seen_df, DIGEST, "left"))
        is_new = isnull("_seen") if "_seen" in distinct_df.columns else lit(True)
        duplicates_df = repeat_rows(distinct_df, col(COPIES) - is_new.cast("int")).drop(
            COPIES, "_seen"
        )
        diverted_table.append(
            duplicates_df.withColumn(REASON, lit(DUPLICATE_ROW)), label
        )
        passed_table.append(distinct_df.filter(is_new).drop(COPIES, "_seen"), label)

    return process_batches(df, deduplicate_batch, area, interval)


def aggregate_weekly_metrics(df: DataFrame) -> DataFrame:
    """Count received, invalid and late rows and sum valid premium per load week (from Monday)."""
    loaded_at = col(RAW)[LOADED_AT]
    is_valid = isnull(REASON)
    is_late = loaded_at - col(START) > make_dt_interval(lit(LATE_AFTER_DAYS))
    load_date = loaded_at.cast("date")
    return (
        validate(df, pr_rules(df))
        .groupBy(date_sub(load_date, weekday(load_date)).alias("week_start"))
        .agg(
            count("*").alias("received_rows"),
            count(REASON).alias("invalid_rows"),
            count_if(is_valid & is_late).alias("late_rows"),
            F.sum(when(is_valid, col(NET_PREMIUM)).otherwise(0.0)).alias(
                "valid_premium"
            ),
        )
    )


def monitor_loads(
    df: DataFrame, area: Area, interval: str | None = None
) -> StreamingQuery:
    """Maintain weekly load metrics in `WEEKLY_LOADS`.

    The state is one row per week, so it fits in the state store and needs few shuffle partitions.
    The partition count is taken from the session of `df` when the query first starts, then fixed.
    """
    metrics_table = area.table(WEEKLY_LOADS)
    return process_batches(
        aggregate_weekly_metrics(df), metrics_table.replace, area, interval, "complete"
    )
