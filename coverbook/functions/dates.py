"""Date arithmetic on `timestamp_ntz`, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    floor,
    lit,
    make_date,
    make_dt_interval,
    month,
    pmod,
    rint,
    year,
)

from coverbook.functions.text import ColumnLike, as_column

DAYS_PER_POLICY_MONTH = 30


def timestamp_literal(value: datetime) -> Column:
    """Convert a wall-clock time to a `timestamp_ntz` literal."""
    return lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def elapsed_days(since: ColumnLike, until: ColumnLike) -> Column:
    """Return the elapsed days, rounded down: 23 hours gives 0 and -1 hour gives -1."""
    elapsed = as_column(until) - as_column(since)
    days = extract(lit("DAY"), elapsed)
    return days - (elapsed < make_dt_interval(days)).cast("int")


def duration_months(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the full 30-day periods from start to end, truncating toward zero."""
    days = extract(lit("DAY"), as_column(end) - as_column(start))
    return (days / DAYS_PER_POLICY_MONTH).cast("int")


def month_index(value: ColumnLike) -> Column:
    """Return the number of calendar months since year 0, for use in month arithmetic."""
    return year(value) * 12 + month(value) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a `month_index` value."""
    return make_date(floor(index / 12).cast("int"), pmod(index, 12) + 1, lit(1))


def calendar_months(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the signed difference in calendar months. Ignores days, unlike `months_between`."""
    return month_index(end) - month_index(start)


def whole_years(months: ColumnLike) -> Column:
    """Convert months to years, rounding half to even: 6 gives 0, and 18 and 30 both give 2."""
    return rint(as_column(months) / 12).cast("bigint")
