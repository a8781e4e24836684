"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns. Every stage accepts nulls, empty texts,
duplicate rows, extra columns and empty tables, and handles them as its operator documents.
Stages that send text to Python limit the session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from coverbook.llm.classifier import filter_by_prediction
from coverbook.llm.mixing import MixTarget, sample_documents
from coverbook.llm.near_duplicates import drop_near_duplicates
from coverbook.llm.pii import mask_pii
from coverbook.llm.queries import packing_manifest, toxicity_model
from coverbook.session import limit_arrow_batch_size
from coverbook.sources.inputs import read_input
from coverbook.sources.scratch import materialise

# Mixing runs after deduplication, so downsample large sources instead of upsampling small ones.
# 75% of all tokens are retained, however small a source is.
MIX_TARGET = MixTarget(max_epochs=1.0, budget=0.75, grow=True)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled data in `sf_dir`."""
    limit_arrow_batch_size(spark)
    return filter_by_prediction(docs, toxicity_model(spark, sf_dir), label=0)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per cluster and all documents with no words."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    limit_arrow_batch_size(spark)
    masked_df = mask_pii(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the largest mix possible at the smoothed source weights, without replacement."""
    return sample_documents(docs, MIX_TARGET)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return a manifest of each chunk's position in a sequence."""
    limit_arrow_batch_size(spark)
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("pii", mask_personal_data),
    ("mixing", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result to shared storage."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
