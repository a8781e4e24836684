"""Renewal propensity model."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, least, lit, log, log1p

from coverbook.columns import CHANNEL, END, PREMIUM, PRODUCT, ROW_ID, START
from coverbook.functions.dates import calendar_months, timestamp_literal
from coverbook.plans.models.features import (
    WEIGHT,
    band,
    aggregate_rating_cells,
    with_features,
)
from coverbook.plans.renewal.chains import (
    has_vehicle_and_holder,
    group_by_vehicle_holder,
    with_renewal_chains,
)
from coverbook.sources.scratch import materialise

logger = logging.getLogger(__name__)

LOYAL_TERMS = 5

_PROBABILITY_COLUMN = "renewal_probability"


def predict_renewal_probabilities(book: DataFrame, cutoff: datetime) -> DataFrame:
    """Score policies ending on or after `cutoff` with a logistic regression trained on earlier ones.

    To avoid data leakage, features use only the policy and its predecessors, never later policies.
    """
    factors = {
        "channel": col(CHANNEL),
        "product": col(PRODUCT),
        "business_type": col("business_type"),
        "state": col("state"),
        "traceable": has_vehicle_and_holder(),
        "terms_so_far": least("term_no", lit(LOYAL_TERMS)),
        "lapsed_before": col("place") > col("term_no"),
        "term_length": band(log1p(calendar_months(START, END)), 0.5),
        "vehicle_age": band("vehicle_age", 2),
        "bonus": band("previous_year_ncb_percentage", 5),
        "premium": band(log(PREMIUM), 0.5),
        "premium_change": band(log(PREMIUM) - log(col("previous")[PREMIUM]), 0.25),
    }
    policies = materialise(
        with_renewal_chains(group_by_vehicle_holder(book), of_previous=[PREMIUM])
        .filter(isnotnull(END))
        .select(
            ROW_ID,
            "renewed",
            (col(END) < timestamp_literal(cutoff)).alias("is_past"),
            *(expr.alias(name) for name, expr in factors.items()),
        )
    )
    train_df = policies.filter("is_past")
    scoring_df = policies.filter("NOT is_past")
    cells = aggregate_rating_cells(
        train_df, [*factors, "renewed"], col("renewed").cast("int")
    )
    if cells.isEmpty():
        logger.warning(
            "no expiry before %s to learn from; every renewal is rated 0.5", cutoff
        )
        return scoring_df.select(ROW_ID, "renewed", lit(0.5).alias(_PROBABILITY_COLUMN))

    regression = LogisticRegression(
        weightCol=WEIGHT, regParam=0.01, maxIter=50, tol=1e-4
    )
    model = regression.fit(with_features(cells, factors))
    probability = vector_to_array(col("probability"))[1].alias(_PROBABILITY_COLUMN)
    return model.transform(with_features(scoring_df, factors)).select(
        ROW_ID, "renewed", probability
    )
