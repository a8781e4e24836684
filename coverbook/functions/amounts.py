"""Premium calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from coverbook.columns import PREMIUM
from coverbook.functions.text import ColumnLike, as_column, is_true

# Goods and services tax on motor premiums.
GST_RATE = 0.18


def finite_or_null(amount: ColumnLike) -> Column:
    """Return the amount, or null if it is infinite or NaN (which Spark sorts above infinity)."""
    amount = as_column(amount)
    return when(F.abs(amount) < float("inf"), amount)


def is_payable(amount: ColumnLike) -> Column:
    """Check whether the amount is finite and positive. Never returns null."""
    return is_true(finite_or_null(amount) > 0)


def finite_sum(amount: ColumnLike) -> Column:
    """Sum the finite amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(amount)), lit(0.0))


def tax_columns(net_premium: ColumnLike) -> dict[str, Column]:
    """`gst` and `total_premium_payable` for a premium before tax, unrounded."""
    net_premium = as_column(net_premium)
    gst = net_premium * GST_RATE
    return {"gst": gst, PREMIUM: net_premium + gst}
