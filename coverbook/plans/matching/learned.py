"""Probabilistic customer matching, using weights learnt from the feeds instead of fixed thresholds.

Likely matches are linked, and each connected component forms a cluster. Transitive links can chain
different customers together, so every record must also be similar to its cluster's canonical (most
frequent) name. Records that fail this check are removed and reclustered separately.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, struct

from coverbook.columns import FEED, NAME, ROW_ID
from coverbook.functions.ordering import descending_amount_key
from coverbook.operators.components import COMPONENT, NODE, OTHER, connected_components
from coverbook.operators.frames import small_table, union_all
from coverbook.operators.hot_groups import salted_join
from coverbook.plans.append.steps import ROW_KEY_COLUMNS
from coverbook.plans.matching import agreement
from coverbook.plans.matching.agreement import FIELDS
from coverbook.plans.matching.comparisons import (
    RECORD_NO,
    compare_records,
    prepare_match_records,
    deduplicate_records,
    name_similarity_level,
)
from coverbook.sources.scratch import materialise

# Favour precision: a false positive merges two customers, while other edges usually cover a miss.
MATCH_PROBABILITY_THRESHOLD = 0.9


def match_customers(
    policies: DataFrame, threshold: float = MATCH_PROBABILITY_THRESHOLD
) -> DataFrame:
    """Resolve each policy to a customer, with their first row key, canonical name and policy count.

    Two records are linked if their match probability is at least `threshold`. Policies without a
    name get null customer columns.
    """
    policies = prepare_match_records(policies)
    records = deduplicate_records(policies)
    comparisons = compare_records(records)
    match_patterns = _learn(comparisons).filter(col("match_probability") >= threshold)
    edges = comparisons.filter(~col("by_chance")).join(
        broadcast(match_patterns), list(FIELDS), "semi"
    )
    min_name_level = match_patterns.agg(F.min("name")).first()[0] or 0

    customers = union_all(
        _iter_verified_clusters(records.drop("record"), edges, min_name_level)
    ).select(
        RECORD_NO,
        col("first_row")[FEED].alias("customer_feed"),
        col("first_row")[ROW_ID].alias("customer_row_id"),
        col("main")[NAME].alias("customer_name"),
        "customer_policies",
    )
    customer_lookup = (
        records.select("record", RECORD_NO).join(customers, RECORD_NO).drop(RECORD_NO)
    )
    return salted_join(
        policies, customer_lookup, ["record"], "left", spread_by=ROW_KEY_COLUMNS
    ).drop("record")


def estimate_match_weights(policies: DataFrame) -> DataFrame:
    """Return the pair count and estimated `match_probability` for each agreement pattern.

    The name level is its similarity from 0 to 10, discounting common n-grams. Other fields are 2 if
    equal, 1 if close, 0 if different and -1 if missing from either record.
    """
    return _learn(compare_records(deduplicate_records(prepare_match_records(policies))))


def _iter_verified_clusters(
    records: DataFrame, edges: DataFrame, min_name_level: int
) -> Iterator[DataFrame]:
    """Yield the records similar to their cluster's canonical name, with cluster totals.

    Each iteration resolves every current canonical name; the remaining records are reclustered.
    """
    while True:
        clustered = records.join(connected_components(edges), NODE, "left")
        clustered = materialise(
            clustered.withColumn(COMPONENT, coalesce(COMPONENT, NODE))
        )
        name_counts = clustered.groupBy(COMPONENT, NAME, "stock").agg(
            F.sum("policies").alias("rows")
        )
        most_frequent = F.min(
            struct(descending_amount_key("rows"), NAME, "stock")
        ).alias("main")
        canonical_names = name_counts.groupBy(COMPONENT).agg(most_frequent)
        checked = materialise(
            salted_join(
                clustered, canonical_names, [COMPONENT], "inner", [NODE]
            ).withColumn(
                "belongs",
                name_similarity_level(struct(NAME, "stock"), col("main"))
                >= min_name_level,
            )
        )
        members = checked.filter("belongs")
        aggregations = F.min(NODE).alias("first_row"), F.sum("policies").alias(
            "customer_policies"
        )
        cluster_totals = members.groupBy(COMPONENT).agg(*aggregations)
        yield salted_join(
            members, cluster_totals, [COMPONENT], "inner", [NODE], like=clustered
        )

        records = checked.filter(~col("belongs")).select(records.columns)
        if records.isEmpty():
            return
        for side, other_side in ((NODE, OTHER), (OTHER, NODE)):
            remaining_nodes = records.select(col(NODE).alias(side))
            edges = materialise(
                salted_join(edges, remaining_nodes, [side], "left_semi", [other_side])
            )


def _learn(comparisons: DataFrame) -> DataFrame:
    """Fit the model to per-pattern counts, collecting at most `agreement.NUM_PATTERNS` rows."""
    is_random = col("by_chance")
    pattern_counts = comparisons.groupBy(*FIELDS).agg(
        count_if(~is_random), count_if(is_random)
    )
    matrix = np.array(sorted(pattern_counts.collect()), dtype=np.int64).reshape(
        -1, len(FIELDS) + 2
    )
    patterns = matrix[:, :-2]
    candidate_counts = matrix[:, -2]
    random_counts = matrix[:, -1]
    probabilities = agreement.estimate_match_probability(
        patterns, candidate_counts, random_counts
    )
    rows = [
        (*pattern, pair_count, probability)
        for pattern, pair_count, probability in zip(
            patterns, candidate_counts, probabilities
        )
        if pair_count
    ]
    levels_ddl = ", ".join(f"{field} int" for field in FIELDS)
    schema = f"{levels_ddl}, pairs bigint, match_probability double"
    return small_table(comparisons.sparkSession, rows, schema)
