"""Union two feeds with different schemas."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from coverbook.columns import CHASSIS, FEED, MONTH, POLICY_NO
from coverbook.functions.keys import policy_term_key
from coverbook.functions.parsing import as_text, parse_booking_month
from coverbook.operators.harmonise import BASE, PR, cast_to_common_type
from coverbook.sources.versioned import Table

logger = logging.getLogger(__name__)

FILE_SOURCE, BOOKED = "file_source", "booked"
HISTORY_NAMES = ("history_base", "history_pr")


def with_month_text(df: DataFrame) -> DataFrame:
    """Standardise the name of the booking month column, which spreadsheets call `month`."""
    return df if MONTH in df.columns else df.withColumnRenamed("month", MONTH)


def common_columns(base_df: DataFrame, pr_df: DataFrame) -> list[str]:
    """Return the columns in both feeds, in base feed order, excluding those set by the union."""
    shared_names = set(pr_df.columns) - {FEED, FILE_SOURCE, BOOKED}
    return [name for name in base_df.columns if name in shared_names]


def union_feeds(
    base_df: DataFrame, pr_df: DataFrame, names: Sequence[str] = HISTORY_NAMES
) -> DataFrame:
    """Union both feeds, returning `feed`, the common columns, `file_source` and `booked`.

    If a feed lacks these columns, `file_source` defaults to its `names` entry and `booked` to null.
    """
    feed_dfs = with_month_text(base_df), with_month_text(pr_df)
    column_pairs = {
        name: cast_to_common_type([df.schema[name] for df in feed_dfs])
        for name in common_columns(*feed_dfs)
    }

    def get_column_or_default(df: DataFrame, name: str, default: str | None) -> Column:
        if name in df.columns:
            return as_text(col(name), df.schema[name].dataType).alias(name)
        return lit(default).cast("string").alias(name)

    aligned_base_df, aligned_pr_df = (
        df.select(
            lit(label).alias(FEED),
            *(pair[index].alias(name) for name, pair in column_pairs.items()),
            get_column_or_default(df, FILE_SOURCE, names[index]),
            get_column_or_default(df, BOOKED, None),
        )
        for index, (label, df) in enumerate(zip((BASE, PR), feed_dfs))
    )
    return aligned_base_df.unionByName(aligned_pr_df)


def with_month_and_policy_key(df: DataFrame) -> DataFrame:
    """Add the booking month as yyyy-MM-dd and a composite key of policy number and term."""
    month = parse_booking_month(col(MONTH), df.schema[MONTH].dataType)
    return df.withColumns(
        {
            "formatted_month": month.cast("string"),
            "policy_key": policy_term_key(POLICY_NO),
        }
    )


def has_blank_chassis() -> Column:
    """Return whether the cleaned chassis number is an empty string. Null is not blank."""
    return col(CHASSIS).eqNullSafe("")


def write_feed_union(
    base_df: DataFrame,
    pr_df: DataFrame,
    target: Table,
    names: Sequence[str] = HISTORY_NAMES,
) -> list[str]:
    """Overwrite `target` with all rows of both feeds and return the common column names."""
    common_names = common_columns(with_month_text(base_df), with_month_text(pr_df))
    target.replace(with_month_and_policy_key(union_feeds(base_df, pr_df, names)))
    logger.info(
        "%s: the feeds have %d columns in common", target.name, len(common_names)
    )
    return common_names
