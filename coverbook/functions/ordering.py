"""Sort key helpers. A sort order is a list of columns, each ascending with nulls last."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, bitwise_not, isnull, negative, struct

from coverbook.functions.dates import timestamp_literal
from coverbook.functions.text import ColumnLike, as_column


def ascending(sort_cols: Sequence[ColumnLike]) -> list[Column]:
    """Return ascending, nulls-last expressions for `orderBy`. Spark defaults to nulls first."""
    return [asc_nulls_last(column) for column in sort_cols]


def sort_key(sort_cols: Sequence[ColumnLike]) -> Column:
    """Combine the sort columns into a struct for comparisons, `min` and `min_by`."""
    fields = []
    for index, column in enumerate(map(as_column, sort_cols)):
        fields += [
            isnull(column).alias(f"absent_{index}"),
            column.alias(f"value_{index}"),
        ]
    return struct(*fields)


def descending_amount_key(amount: ColumnLike) -> Column:
    """Return a key that sorts amounts in descending order."""
    return negative(amount)


def descending_integer_key(number: ColumnLike) -> Column:
    """Return a key that sorts integers in descending order. Unlike negation, it can't overflow."""
    return bitwise_not(number)


def descending_time_key(timestamp: ColumnLike) -> Column:
    """Return a key that sorts timestamps in descending order."""
    return timestamp_literal(datetime(1970, 1, 1)) - as_column(timestamp)
