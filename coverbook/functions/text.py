"""Helpers for cleaning free text and identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, lit, lower, regexp_replace, when

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a `Column`, returning expressions unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote and escape a string as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Reference a column by its exact name, since source headers may contain dots or backticks."""
    return col(quote_identifier(name))


def trim_ascii(text: ColumnLike) -> Column:
    """Strip surrounding ASCII whitespace; `trim` alone would leave tabs and line breaks."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches. Unlike `$`, this won't ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: ColumnLike) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return when(text != "", text)


def clean_text(text: ColumnLike) -> Column:
    """Keep only ASCII letters and digits, then lowercase. Nulls are preserved.

    Strip first, because lowercasing turns some non-ASCII letters into ASCII ones. The POSIX
    character class is ASCII-only and several times faster in Java than the equivalent ranges.
    """
    return lower(regexp_replace(text, r"\P{Alnum}", ""))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_distinct_from(left: ColumnLike, right: ColumnLike) -> Column:
    """Check null-safe inequality: two nulls are equal, and null differs from any other value."""
    return ~as_column(left).eqNullSafe(as_column(right))
