"""Entry points that run the matching jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans.append.stacking import union_feeds
from coverbook.plans.matching import clusters, learned, typos
from coverbook.sources.inputs import read_policy_book, read_history


def vehicle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster policies into vehicles by shared registration, chassis and engine numbers."""
    return clusters.cluster_vehicles(_read_feed_union(spark, data_dir))


def customer_identity_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one master id to all customers that are transitively connected through vehicles."""
    return clusters.cluster_customers(read_policy_book(spark, data_dir))


def chassis_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of chassis numbers that are one edit apart, regardless of policyholder."""
    return typos.find_chassis_typos(_read_feed_union(spark, data_dir))


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers in the same branch with near-duplicate names, even if they share no vehicle."""
    return typos.near_duplicates(read_policy_book(spark, data_dir))


def learned_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each policy to a customer, using match weights learnt from both feeds."""
    return learned.match_customers(_read_feed_union(spark, data_dir))


def customer_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that two records are the same customer, per agreement pattern."""
    return learned.estimate_match_weights(_read_feed_union(spark, data_dir))


def _read_feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(*read_history(spark, data_dir))
