"""Segment customers by policy count, mean premium, tenure and recency."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, datediff, isnotnull, lit, log

from coverbook.columns import PREMIUM, START
from coverbook.functions.amounts import is_payable
from coverbook.functions.dates import timestamp_literal
from coverbook.plans.customers.reports import CUSTOMER_KEY_COLUMNS, customer_policies
from coverbook.plans.models.features import FEATURES
from coverbook.sources.scratch import materialise

NUM_SEGMENTS = 5


def segment_customers(
    book: DataFrame, as_of: datetime, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return one row per customer with their k-means `segment`.

    Policy count and premium are log-transformed so that a few fleets don't each form a segment.
    """
    customers = materialise(
        customer_policies(book)
        .filter(isnotnull(START) & is_payable(PREMIUM))
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            count("*").alias("policies"),
            avg(PREMIUM).alias("mean_premium"),
            datediff(timestamp_literal(as_of), F.min(START)).alias("days_since_first"),
            datediff(timestamp_literal(as_of), F.max(START)).alias("days_since_last"),
        )
    )
    feature_array = array(
        log("policies"), log("mean_premium"), "days_since_first", "days_since_last"
    )
    # K-means fails if there are fewer distinct points than segments.
    num_segments = (
        customers.select(feature_array).distinct().limit(num_segments).count()
    )
    if num_segments < 2:
        return customers.withColumn("segment", lit(0))

    features_df = customers.withColumn("point", array_to_vector(feature_array))
    scaler = StandardScaler(inputCol="point", outputCol=FEATURES, withMean=True)
    standardised = scaler.fit(features_df).transform(features_df)
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=0
    )
    segmented = kmeans.fit(standardised).transform(standardised)
    return segmented.select(*customers.columns, "segment")
