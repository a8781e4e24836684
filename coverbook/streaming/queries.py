"""Queries that run each streaming job to completion over a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from coverbook.columns import ISSUED, NET_PREMIUM, PREMIUM, START
from coverbook.plans.cleanse.rules import PR_KEY
from coverbook.plans.refresh.policies import PolicyStore
from coverbook.plans.stage import AS_OF, create_scratch_area
from coverbook.sources.inputs import DECLARED_SCHEMAS, input_path
from coverbook.streaming import feeds, policies
from coverbook.streaming.batches import read_parquet_stream

_WEEK_PARTITIONS = 4


def stream_pr_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the PR stream and return the latest version of each valid policy, including tax."""
    area = create_scratch_area(spark)
    feeds.cleanse_pr(
        _read_input_stream(spark, data_dir, "stage_pr"), area
    ).awaitTermination()
    return (
        PolicyStore(area)
        .policies.read()
        .select(*PR_KEY, ISSUED, NET_PREMIUM, "gst", PREMIUM)
    )


def stream_base_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the base stream and return each distinct row with its duplicate count."""
    area = create_scratch_area(spark)
    feeds.deduplicate_stream(
        _read_input_stream(spark, data_dir, "stage_base"), area
    ).awaitTermination()
    duplicate_counts_df = (
        area.table(feeds.DIVERTED).read().groupBy(feeds.DIGEST).count()
    )
    joined_df = (
        area.table(feeds.PASSED).read().join(duplicate_counts_df, feeds.DIGEST, "left")
    )
    duplicate_count = coalesce("count", lit(0)).alias("diverted_copies")
    output_columns = ["policy_number", "insured_name", "chassis_number", START, PREMIUM]
    return joined_df.select(*output_columns, duplicate_count)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the PR stream and return weekly metrics on volume, invalid rows and late rows."""
    area = create_scratch_area(spark)
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", _WEEK_PARTITIONS)
    feeds.monitor_loads(
        _read_input_stream(stream_session, data_dir, "stage_pr"), area
    ).awaitTermination()
    return area.table(feeds.WEEKLY_LOADS).read()


def stream_renewal_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream the policy book and return renewals and current status per vehicle-holder pair."""
    area = create_scratch_area(spark)
    policies.track_renewals(
        _read_input_stream(spark, data_dir, "policy_book"), area, as_of
    ).awaitTermination()
    return policies.get_status_table(area).read()


def stream_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policies present in both feeds, each matched when its second record arrives."""
    area = create_scratch_area(spark)
    base_df, pr_df = (
        _read_input_stream(spark, data_dir, name)
        for name in ("history_base", "history_pr")
    )
    policies.match_feeds(base_df, pr_df, area).awaitTermination()
    return area.table(policies.MATCHES_TABLE).read()


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(
        spark, input_path(data_dir, name), DECLARED_SCHEMAS[name]
    )
