"""Strict parsers for raw feed values. Invalid input becomes null.

Each parser validates the format with a regex and then casts the value, so results don't depend
on the session's time zone, ANSI mode or parser policy, or on other rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    find_in_set,
    length,
    lit,
    lower,
    ltrim,
    make_date,
    pmod,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from coverbook.functions.amounts import finite_or_null
from coverbook.functions.text import ColumnLike, matches_fully, trim_ascii

# Date formats used by the feeds, in order of precedence.
DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
)

# English month abbreviations, and the start of the 100-year window for two-digit years.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
FIRST_TWO_DIGIT_YEAR = 1969

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

_YEAR = r"(?!0000)\d{4}"
_TIME = r" \d\d:\d\d:\d\d"
TIMESTAMP_PATTERN = rf"{_YEAR}-\d\d-\d\d{_TIME}"
_YEAR_FIRST = rf"{_YEAR}-\d\d-\d\d(?:{_TIME})?"
_YEAR_LAST = rf"(\d\d)([/-])(\d\d)\2({_YEAR})"
_NAMED_MONTH = rf"(?i:{'|'.join(MONTH_NAMES)})(?:[' ]\d\d|-{_YEAR})"

_TEXT = StringType()
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast a value of any type to a string.

    Spreadsheets turn identifiers into floats, so whole numbers are formatted without '.0'.
    """
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, FractionalType):
        integer_value = when(value % 1 == 0, value.try_cast("decimal(38,0)"))
        return coalesce(integer_value.cast("string"), value.cast("string"))
    return value.cast("string")


def parse_strict_double(text: Column) -> Column:
    """Parse a finite double with optional sign and exponent; no padding, separators or suffixes."""
    return when(
        matches_fully(text, DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_amount(value: Column, data_type: DataType = _TEXT) -> Column:
    """Parse a number or numeric string as a finite double, ignoring surrounding whitespace."""
    if isinstance(data_type, NumericType):
        return finite_or_null(value.cast("double"))
    return parse_strict_double(trim_ascii(as_text(value, data_type)))


def parse_policy_number(value: Column, data_type: DataType = _TEXT) -> Column:
    """Parse ASCII digits, keeping leading zeros and stripping spreadsheet apostrophe prefixes."""
    digits = ltrim(trim_ascii(as_text(value, data_type)), lit("'"))
    return when(matches_fully(digits, r"\d+"), digits)


def parse_date(value: Column, data_type: DataType = _TEXT) -> Column:
    """Convert to `timestamp_ntz`, parsing strings with the first match in `DATE_FORMATS`."""
    if isinstance(data_type, _TEMPORAL_TYPES):
        return value.cast("timestamp_ntz")
    text = trim_ascii(as_text(value, data_type))
    return when(matches_fully(text, _YEAR_FIRST), text.try_cast("timestamp_ntz")).when(
        matches_fully(text, _YEAR_LAST),
        coalesce(_parse_month_first(text), _parse_day_first(text)),
    )


def detect_date_format(value: Column) -> Column:
    """Return the first matching format in `DATE_FORMATS`, or else 'missing' or 'unparsable'."""
    with_time, year_first, month_slash, day_slash, month_dash, day_dash = DATE_FORMATS
    text = trim_ascii(value)
    has_slash = text.contains("/")
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(parse_date(value).isNull(), "unparsable")
        .when(matches_fully(text, TIMESTAMP_PATTERN), with_time)
        .when(matches_fully(text, _YEAR_FIRST), year_first)
        .when(
            _parse_month_first(text).isNotNull(),
            when(has_slash, month_slash).otherwise(month_dash),
        )
        .otherwise(when(has_slash, day_slash).otherwise(day_dash))
    )


def is_ambiguous_date(value: ColumnLike) -> Column:
    """Return true if month-first and day-first parsing give two different valid dates."""
    text = trim_ascii(value)
    return when(
        matches_fully(text, _YEAR_LAST),
        _parse_month_first(text) != _parse_day_first(text),
    )


def parse_booking_month(value: Column, data_type: DataType = _TEXT) -> Column:
    """Parse a booking month as a date.

    Year-first dates keep their day. Apr'21, Apr 21 and Apr-2021 (case-insensitive) map to the first
    of the month. Apr-21 returns null because 21 could be a day.
    """
    if isinstance(data_type, _TEMPORAL_TYPES):
        return value.cast("date")
    text = trim_ascii(as_text(value, data_type))
    month = find_in_set(lower(substring(text, 1, 3)), lit(",".join(MONTH_NAMES)))
    year_digits = substring(text, 5, 4)
    raw_year = year_digits.try_cast("int")
    year = when(length(year_digits) == 4, raw_year).otherwise(
        pmod(raw_year - FIRST_TWO_DIGIT_YEAR, 100) + FIRST_TWO_DIGIT_YEAR
    )
    return when(
        matches_fully(text, _YEAR_FIRST), text.try_cast("timestamp_ntz").cast("date")
    ).when(matches_fully(text, _NAMED_MONTH), make_date(year, month, lit(1)))


def _parse_month_first(text: Column) -> Column:
    return regexp_replace(text, _YEAR_LAST, "$4-$1-$3").try_cast("timestamp_ntz")


def _parse_day_first(text: Column) -> Column:
    return regexp_replace(text, _YEAR_LAST, "$4-$3-$1").try_cast("timestamp_ntz")
