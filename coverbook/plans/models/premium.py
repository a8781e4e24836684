"""Predict the expected premium for a vehicle and cover, and flag likely data entry errors."""

import logging
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit, log, log1p

from coverbook.columns import CHANNEL, END, MODEL, PREMIUM, PRODUCT, ROW_ID, START
from coverbook.functions.amounts import is_payable
from coverbook.functions.dates import calendar_months, timestamp_literal
from coverbook.plans.models.features import (
    WEIGHT,
    band,
    aggregate_rating_cells,
    with_features,
)

logger = logging.getLogger(__name__)

# A misplaced decimal point is a 10x error; flag premiums that are off by over half that factor.
OUTLIER_FACTOR = 5

_COVER_FACTORS = (PRODUCT, "manufacturer", "state", CHANNEL, "term_length")
_VEHICLE_FACTORS = (MODEL, "value", "age", "bonus")

# Clamp log predictions to this magnitude so that exp() stays finite and positive.
_LOG_LIMIT = 700.0


def predict_premiums(book: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict premiums for policies starting on or after `cutoff`, training on the earlier ones.

    The model is a ridge regression on log premium, so rating factors are multiplicative, as in an
    insurer's tariff. Vehicle factors are fitted per product, since liability cover doesn't depend
    on the vehicle's value.
    """
    bands = {
        "value": band(log("vehicle_idv"), 0.25),
        "age": band("vehicle_age", 3),
        "bonus": band("previous_year_ncb_percentage", 5),
        "term_length": band(log1p(calendar_months(START, END)), 0.5),
    }
    policies = book.filter(is_payable(PREMIUM)).withColumns(bands)
    train_df = policies.filter(col(START) < timestamp_literal(cutoff))
    scoring_df = policies.filter(col(START) >= timestamp_literal(cutoff))
    cells = aggregate_rating_cells(
        train_df, [*_COVER_FACTORS, *_VEHICLE_FACTORS], log(PREMIUM)
    )
    if cells.isEmpty():
        logger.warning(
            "no premium before %s to learn from; every policy is priced at 1", cutoff
        )
        scored = scoring_df.withColumn("prediction", lit(0.0))
    else:
        terms = [
            *_COVER_FACTORS,
            *(f"{PRODUCT}:{factor}" for factor in _VEHICLE_FACTORS),
        ]
        regression = LinearRegression(
            weightCol=WEIGHT, regParam=0.01, maxIter=50, tol=1e-3
        )
        scored = regression.fit(with_features(cells, terms)).transform(
            with_features(scoring_df, terms)
        )

    clamped = greatest(least("prediction", lit(_LOG_LIMIT)), lit(-_LOG_LIMIT))
    premium = col(PREMIUM)
    expected = col("expected_premium")
    is_outlier = (premium > expected * OUTLIER_FACTOR) | (
        premium < expected / OUTLIER_FACTOR
    )
    estimates = scored.select(ROW_ID, PREMIUM, exp(clamped).alias("expected_premium"))
    return estimates.withColumn("is_outlier", is_outlier)
