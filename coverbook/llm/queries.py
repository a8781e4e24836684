"""Queries that run the corpus operators on a directory of tables, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    left,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from coverbook.llm.classifier import (
    QUALITY,
    TOXICITY,
    Classifier,
    fit_classifier,
    with_scores,
)
from coverbook.llm.embedding_duplicates import with_embedding_groups
from coverbook.llm.fingerprints import as_hex, fingerprint, estimate_similarity
from coverbook.llm.html_extraction import example_pages, fit_block_tree, with_main_text
from coverbook.llm.mixing import MIX_COLUMNS, mix_sources
from coverbook.llm.near_duplicates import with_duplicate_groups
from coverbook.llm.packing import tokenise_and_split, pack_pieces
from coverbook.llm.pii import BASE_KINDS, with_pii_spans
from coverbook.llm.repeated_passages import remove_repeats
from coverbook.llm.successors import with_successor
from coverbook.operators.frames import ensure_min_partitions
from coverbook.sources.inputs import read_input

TOKENIZER_FILE = "word_bpe_49k.json"

# The index of the fold held out from training, and the total number of folds.
TOXICITY_FOLD = 0, 5
QUALITY_FOLD = 1, 3


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = ensure_min_partitions(read_input(spark, sf_dir, "pages"), "page_id")
    pages = with_main_text(pages, fit_block_tree(example_pages(spark)))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the documents from training."""
    return _score_documents(
        spark, sf_dir, toxicity_model(spark, sf_dir), _in_fold(*TOXICITY_FOLD)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for text quality, holding out a third of the documents from training."""
    return _score_documents(
        spark, sf_dir, quality_model(spark, sf_dir), _in_fold(*QUALITY_FOLD)
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return with_pii_spans(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint each document and estimate its similarity to an edited copy and the next document.

    The edit replaces the second half of the text with an equally long prefix of the next document.
    """
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    columns = {"text": coalesce("text", lit("")), "own": fingerprint("text")}
    length = F.length("text")
    half_length = floor(length / 2).cast("int")
    edited_text = concat(
        left("text", length - half_length), left("next_text", half_length)
    )
    return (
        with_successor(docs, "doc_id", columns)
        .withColumn("edited_text", edited_text)
        .withColumn("edited", fingerprint("edited_text"))
        .select(
            "doc_id",
            length.cast("long").alias("n_chars"),
            sha2("edited_text", 256).alias("edited_sha256"),
            as_hex("own").alias("fingerprint"),
            as_hex("edited").alias("edited_fingerprint"),
            estimate_similarity("own", "edited").alias("near_edited"),
            estimate_similarity("own", "next_own").alias("near_next"),
        )
    )


def temperature_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample a mix the size of the corpus, upweighting small sources."""
    mixed = mix_sources(read_input(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "source", *MIX_COLUMNS)


def embedding_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings with the same label by cosine similarity, and flag the ones to keep."""
    grouped = with_embedding_groups(read_input(spark, sf_dir, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the bytes removed from each document as repeated passages, and a digest of the rest."""
    docs = _read_documents(spark, sf_dir).select("doc_id", "text")
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeats(docs).select(
        "doc_id",
        (octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    grouped = with_duplicate_groups(_read_documents(spark, sf_dir))
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    return packing_manifest(_read_documents(spark, sf_dir))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack the documents, replacing each piece's token ids with a checksum.

    `tokenizer_dir` contains `TOKENIZER_FILE` and defaults to the TOKENIZER_DIR environment variable.
    """
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenise_and_split(docs, os.path.join(directory, TOKENIZER_FILE))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> Classifier:
    """Fit the toxicity classifier, excluding the held-out fold."""
    labels = read_input(spark, sf_dir, "labels").filter(~_in_fold(*TOXICITY_FOLD))
    return fit_classifier(
        read_input(spark, sf_dir, "documents"), labels, "toxic", TOXICITY
    )


def quality_model(spark: SparkSession, sf_dir: str) -> Classifier:
    """Fit the quality classifier, excluding the held-out fold."""
    labels = read_input(spark, sf_dir, "labels").filter(~_in_fold(*QUALITY_FOLD))
    return fit_classifier(
        read_input(spark, sf_dir, "documents"), labels, "quality", QUALITY
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_partitions(read_input(spark, sf_dir, "documents"), "doc_id")


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _score_documents(
    spark: SparkSession, sf_dir: str, model: Classifier, is_held_out: Column
) -> DataFrame:
    scored = with_scores(_read_documents(spark, sf_dir), model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
