"""Build feature vectors from categorical rating factors.

Uses feature hashing instead of a fitted vocabulary, so null and unseen levels need no special
handling.
"""

from collections.abc import Collection

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, concat_ws, count, lit, rint

from coverbook.functions.amounts import finite_or_null
from coverbook.functions.text import ColumnLike
from coverbook.sources.scratch import materialise

FEATURES = "features"
LABEL = "label"
WEIGHT = "weight"
NUM_FEATURES = 8192


def band(value: ColumnLike, width: float) -> Column:
    """Return the value's bin index for bins of the given width, or null if it isn't finite."""
    return rint(finite_or_null(value) / width).try_cast("int")


def with_features(df: DataFrame, terms: Collection[str]) -> DataFrame:
    """Add `FEATURES` with one hashed indicator per term: a factor, or an interaction as 'a:b'."""

    def encode_term(term: str) -> Column:
        parts = (
            coalesce(col(name).cast("string"), lit("?")) for name in term.split(":")
        )
        return concat_ws("=", lit(term), *parts)

    hashing_tf = HashingTF(
        inputCol="_levels", outputCol=FEATURES, numFeatures=NUM_FEATURES
    )
    with_levels = df.withColumn("_levels", array(*map(encode_term, terms)))
    return hashing_tf.transform(with_levels).drop("_levels")


def aggregate_rating_cells(
    df: DataFrame, factors: Collection[str], label: Column
) -> DataFrame:
    """Aggregate to one row per combination of levels, with mean `LABEL` and row count as `WEIGHT`.

    A weighted fit on the cells is equivalent to a fit on the policies, with far fewer rows to
    cache and iterate over.
    """
    cells = df.groupBy(*factors).agg(avg(label).alias(LABEL), count("*").alias(WEIGHT))
    return materialise(cells)
