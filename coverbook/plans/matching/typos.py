"""Detect likely typos in chassis numbers and customer names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from coverbook.columns import CHASSIS, CORRECTED_NAME, NAME
from coverbook.operators.hot_groups import salted_join
from coverbook.operators.near_pairs import single_edit_pairs, similar_pairs
from coverbook.operators.pairing import FIRST, SECOND
from coverbook.plans.customers.reports import CUSTOMER_KEY_COLUMNS, customer_policies
from coverbook.sources.scratch import materialise

# Shorter chassis numbers are incomplete, and are one edit away from many others by chance.
MIN_CHASSIS_LENGTH = 10
NEAR_DUPLICATE_THRESHOLD = 90


def find_chassis_typos(policies: DataFrame) -> DataFrame:
    """Find chassis numbers one edit apart, with their row counts and whether they share a name."""
    chassis_name_counts = materialise(
        policies.filter(length(CHASSIS) >= MIN_CHASSIS_LENGTH)
        .groupBy(CHASSIS, NAME)
        .agg(count("*").alias("rows"))
    )
    chassis_counts = chassis_name_counts.groupBy(CHASSIS).agg(F.sum("rows"))
    pairs = materialise(single_edit_pairs(chassis_counts, CHASSIS))

    names = chassis_name_counts.filter(col(NAME) != "").drop("rows")
    named_pairs = salted_join(
        names,
        pairs.toDF(CHASSIS, SECOND),
        [CHASSIS],
        "inner",
        [NAME],
        chassis_name_counts,
    )
    shared_name_pairs = (
        named_pairs.join(names.toDF(SECOND, NAME), [SECOND, NAME], "left_semi")
        .select(col(CHASSIS).alias(FIRST), SECOND, lit(True).alias("shares_name"))
        .distinct()
    )
    return (
        pairs.join(chassis_counts.toDF(FIRST, "rows_a"), FIRST)
        .join(chassis_counts.toDF(SECOND, "rows_b"), SECOND)
        .join(shared_name_pairs, [FIRST, SECOND], "left")
        .fillna(False, "shares_name")
        .select(FIRST, SECOND, "rows_a", "rows_b", "shares_name")
        .withColumnsRenamed({FIRST: "chassis_a", SECOND: "chassis_b"})
    )


def near_duplicates(
    book: DataFrame, threshold: int = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find pairs of customers in the same branch with near-duplicate names."""
    customers = (
        customer_policies(book)
        .filter(col(CORRECTED_NAME) != "")
        .select(*CUSTOMER_KEY_COLUMNS)
        .distinct()
    )
    pairs = similar_pairs(customers, CORRECTED_NAME, "branch", threshold)
    return pairs.withColumnsRenamed({FIRST: "name_a", SECOND: "name_b"})
