"""Composite keys for vehicles, policies and customers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from coverbook.columns import BRANCH, END, CORRECTED_NAME, REGISTRATION, START
from coverbook.functions.text import ColumnLike, as_column, is_true

# Placeholders the feeds use for a missing registration number.
UNREGISTERED = "new"
REGISTRATION_PLACEHOLDERS = ("", UNREGISTERED, "none", "nan")


def or_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def has_registration() -> Column:
    """Check whether the registration is present and not a placeholder. Never returns null."""
    return is_true(~col(REGISTRATION).isin(*REGISTRATION_PLACEHOLDERS))


def vehicle_key(chassis: ColumnLike, engine: ColumnLike) -> Column:
    """Build a `<chassis>_<engine>` key, leaving a null part empty. Null if both parts are null."""
    has_identifier = as_column(chassis).isNotNull() | as_column(engine).isNotNull()
    return when(has_identifier, concat_ws("_", or_empty(chassis), or_empty(engine)))


def policy_term_key(identifier: ColumnLike, term_first: bool = False) -> Column:
    """Build a '_'-separated key from a policy or vehicle number and the start and end dates."""
    term_dates = [col(name).cast("date").cast("string") for name in (START, END)]
    parts = (*term_dates, identifier) if term_first else (identifier, *term_dates)
    return concat_ws("_", *map(or_empty, parts))


def customer_key() -> Column:
    """Build the `<name>_<branch>` key used to assign customer ids. Null if the name is null."""
    return concat(CORRECTED_NAME, lit("_"), or_empty(BRANCH))
