"""Profile raw columns. Values are pre-aggregated, so each distinct value is evaluated only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    length,
    octet_length,
    struct,
    when,
)

from coverbook.functions.ordering import descending_amount_key
from coverbook.functions.parsing import (
    detect_date_format,
    is_ambiguous_date,
    parse_date,
)
from coverbook.functions.text import clean_text
from coverbook.operators.frames import small_table, unpivot_columns


def text_profile(table: DataFrame) -> DataFrame:
    """Return row, null, blank, non-ASCII and distinct counts and max length per string column."""
    columns = [name for name, dtype in table.dtypes if dtype == "string"]
    value_counts = _value_counts(table, columns)
    # Add a zero-count row per column so that an empty table still produces a profile.
    zero_counts = [(name, None, 0) for name in columns]
    value = col("value")
    return (
        value_counts.union(
            small_table(table.sparkSession, zero_counts, value_counts.schema.toDDL())
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_values"),
            _count_rows_where(~value.rlike(r"\p{Alnum}")).alias("blank_values"),
            _count_rows_where(octet_length(value) > length(value)).alias(
                "non_ascii_values"
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def profile_date_formats(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, ambiguous date count and date range per column and date format."""
    value = col("value")
    return (
        _value_counts(table, columns)
        .withColumn("parsed", parse_date(value))
        .groupBy("column_name", detect_date_format(value).alias("date_format"))
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(is_ambiguous_date(value)).alias("ambiguous_rows"),
            F.min("parsed").alias("earliest"),
            F.max("parsed").alias("latest"),
        )
    )


def spellings(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find cleaned values with multiple raw spellings, along with the most frequent spelling."""
    most_frequent = F.min(struct(descending_amount_key("rows"), "value"))
    return (
        _value_counts(table, columns)
        .filter(isnotnull("value"))
        .groupBy("column_name", clean_text("value").alias("cleaned_value"))
        .agg(
            count("*").alias("spellings"),
            F.sum("rows").alias("row_count"),
            most_frequent["value"].alias("commonest_spelling"),
            F.max("rows").alias("commonest_rows"),
        )
        .filter(col("spellings") > 1)
    )


def _value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = unpivot_columns(table, columns, "value")
    return values.groupBy("column_name", "value").agg(count("*").alias("rows"))


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))
