"""Entry points that train and apply the models on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans.models.premium import predict_premiums
from coverbook.plans.models.propensity import predict_renewal_probabilities
from coverbook.plans.models.segments import segment_customers
from coverbook.plans.stage import AS_OF
from coverbook.sources.inputs import read_policy_book

# Models train on data before this date and score data on or after it.
CUTOFF = datetime(2024, 1, 1)


def renewal_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict renewal probabilities for expiries from `cutoff` onwards, training on earlier ones."""
    return predict_renewal_probabilities(read_policy_book(spark, data_dir), cutoff)


def premium_estimate(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict premiums for policies starting on or after `cutoff`, and flag likely entry errors."""
    return predict_premiums(read_policy_book(spark, data_dir), cutoff)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign each customer to one of five segments."""
    return segment_customers(read_policy_book(spark, data_dir), as_of)
