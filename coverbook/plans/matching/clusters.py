"""Cluster vehicles and customers that are transitively connected by shared identifiers.

Nodes that share an identifier are each linked to the minimum node, avoiding one edge per pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    length,
    lit,
    struct,
)

from coverbook.columns import (
    CHASSIS,
    CUSTOMER_KEY,
    ENGINE,
    FEED,
    CORRECTED_NAME,
    NAME,
    REGISTRATION,
    ROW_ID,
    START,
    CORRECTED_CHASSIS,
)
from coverbook.functions.keys import customer_key
from coverbook.operators.components import NODE, OTHER, with_component_totals
from coverbook.operators.frames import unpivot_columns
from coverbook.operators.hot_groups import salted_join, materialise_if_large
from coverbook.plans.append.steps import ROW_KEY_COLUMNS
from coverbook.plans.customers.identity import count_policies
from coverbook.sources.scratch import row_count

VEHICLE_IDENTIFIERS = (REGISTRATION, CHASSIS, ENGINE)

# Shorter identifiers are incomplete, and those shared by more names are placeholders.
MIN_IDENTIFIER_LENGTH = 8
MAX_NAMES_PER_IDENTIFIER = 10
MIN_VEHICLE_KEY_LENGTH = 10


def cluster_vehicles(policies: DataFrame) -> DataFrame:
    """Cluster rows by valid vehicle identifiers, using the minimum row key as the cluster id."""
    nodes = policies.withColumn(NODE, struct(*ROW_KEY_COLUMNS))
    join_keys = ["column_name", "number"]
    identifiers = unpivot_columns(
        nodes, VEHICLE_IDENTIFIERS, "number", [NODE, NAME]
    ).filter(length("number") >= MIN_IDENTIFIER_LENGTH)
    min_nodes = (
        identifiers.groupBy(*join_keys)
        .agg(F.min(NODE).alias(OTHER), count_distinct(NAME).alias("names"))
        .filter(col("names") <= MAX_NAMES_PER_IDENTIFIER)
    )
    edges = salted_join(identifiers, min_nodes, join_keys, "inner", spread_by=[NODE])
    aggregations = {"first": F.min(NODE), "cluster_rows": count("*")}
    return with_component_totals(nodes.select(NODE), edges, aggregations).select(
        f"{NODE}.*",
        col("first")[FEED].alias("cluster_feed"),
        col("first")[ROW_ID].alias("cluster_row_id"),
        "cluster_rows",
    )


def cluster_customers(book: DataFrame) -> DataFrame:
    """Cluster customers into families, linked by a shared vehicle with the same name or start date.

    The final table propagates identities by one hop only; this computes the transitive closure.
    """
    link_columns = [CORRECTED_CHASSIS, "same_name", "same_start"]
    null_name = lit(None).cast("string")
    null_start = lit(None).cast("timestamp_ntz")
    match_keys = array(
        struct(col(CORRECTED_NAME).alias("same_name"), null_start.alias("same_start")),
        struct(null_name.alias("same_name"), col(START).alias("same_start")),
    )
    members = (
        book.filter(
            isnotnull(CORRECTED_NAME)
            & (length(CORRECTED_CHASSIS) >= MIN_VEHICLE_KEY_LENGTH)
        )
        .select(
            ROW_ID, customer_key().alias(NODE), CORRECTED_CHASSIS, inline(match_keys)
        )
        .dropna(how="all", subset=link_columns[1:])
        .select(ROW_ID, NODE, struct(*link_columns).alias("link"))
    )
    shared_keys = (
        members.groupBy("link")
        .agg(F.min(NODE).alias(OTHER), F.max(NODE).alias("last"))
        .filter(col(OTHER) != col("last"))
    )
    shared_keys = materialise_if_large(shared_keys, row_count(members))
    edges = salted_join(members, shared_keys, ["link"], "inner", spread_by=[ROW_ID])
    aggregations = {
        "master_id_base": F.min(NODE),
        "family_customers": count("*"),
        "family_policies": F.sum("policies"),
    }
    customers = count_policies(book).withColumnRenamed(CUSTOMER_KEY, NODE)
    families = with_component_totals(customers, edges, aggregations)
    return families.select(col(NODE).alias(CUSTOMER_KEY), *aggregations)
