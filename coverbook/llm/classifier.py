"""fastText-style text classification with averaged subword embeddings (Joulin et al., 2017).

The embeddings and softmax layer are trained jointly with stochastic gradient descent in NumPy, on
a bounded sample of labelled texts. An unseen spelling shares most of its n-grams, and therefore
most of its vectors, with a known one.

Plain averaging dilutes sparse signals, such as one insult in fifty words. Spark therefore first
counts every subword by label. Only the most discriminative get a non-zero embedding, and each is
trained with a step size based on its feature score rather than its frequency.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from logging import getLogger

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    sqrt,
)

from coverbook.llm.frames import bounded_sample
from coverbook.llm.subwords import BUCKETS, END_OF_TEXT, NO_SUBWORD, Subwords
from coverbook.sources.scratch import materialise, scratch_scope

# Toxicity depends on words regardless of case; quality on capitalisation, symbols and repetition.
TOXICITY = Subwords(shortest=3, longest=6, fold_case=True)
QUALITY = Subwords(shortest=3, longest=4, fold_case=False, ditto=True)

# Each counting task emits a row for every bucket it saw, so keep the number of tasks low.
_COUNTING_TASKS = 8


@dataclass(frozen=True)
class TrainingConfig:
    """`max_rows` limits the labelled sample size, and `vocabulary` the number of embeddings.

    Training holds a `max_rows` by `vocabulary` matrix in memory, regardless of text length.
    """

    max_rows: int = 16_000
    vocabulary: int = 1024
    dimension: int = 8
    steps: int = 4_000
    batch_rows: int = 32
    rate: float = 2.0
    decay: float = 1e-5


@dataclass(frozen=True)
class Classifier:
    """A fitted model with one row of `embeddings` per bucket and a two-class softmax layer."""

    subwords: Subwords
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text.

        The output layer is linear, so each embedding is projected first and only the resulting
        log-odds are averaged over a text's subwords.
        """
        bucket_log_odds = np.zeros(BUCKETS, np.float32)
        bucket_log_odds[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        totals = np.full(len(texts), bucket_log_odds[END_OF_TEXT], float)
        counts = np.ones(len(texts))
        for row_indices, offsets, buckets in self.subwords.blocks(texts):
            for sums, values in (
                (totals, bucket_log_odds[buckets]),
                (counts, buckets != NO_SUBWORD),
            ):
                np.add.at(
                    sums,
                    row_indices,
                    np.add.reduceat(values, offsets[:-1], 1, float).sum(axis=0),
                )
        log_odds = totals / counts + self.bias[1] - self.bias[0]
        return np.exp(-np.logaddexp(0, -log_odds))


def with_scores(
    docs: DataFrame, model: Classifier, text_col: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, otherwise 0).

    Null or empty text is scored on the end-of-text token alone. Rows are scored independently,
    so there is no shuffle and duplicate rows are preserved.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    scored_df = docs.withColumn("score", score(col(text_col).cast("string")))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_prediction(
    docs: DataFrame, model: Classifier, label: int, text_col: str = "text"
) -> DataFrame:
    """Return the rows for which `with_scores` predicts `label`, without modifying them."""

    @arrow_udf("boolean")
    def matches_label(texts: pa.Array) -> pa.Array:
        return pa.array((model.scores(texts) >= 0.5) == label)

    return docs.filter(matches_label(col(text_col).cast("string")))


@scratch_scope()
def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    subwords: Subwords,
    training=TrainingConfig(),
) -> Classifier:
    """Train a model to predict the `label` column of `labels` from `text`, joined on `doc_id`.

    Labels other than 0 and 1 are ignored, and (text, label) pairs are deduplicated. If either class
    is missing, a warning is logged and the model returns a constant score: 1/4 if no example has
    label 1, otherwise 3/4.
    """
    labels_df = labels.select("doc_id", col(label).cast("int").alias("label"))
    labels_df = labels_df.filter(col("label").isin(0, 1))
    labels_df = labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels_df = broadcast(bounded_sample(labels_df, training.max_rows))
    texts_df = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    sample_df = materialise(
        texts_df.join(sampled_labels_df, "doc_id").select("text", "label").distinct()
    )
    if sample_df.count() > training.max_rows:
        # The join fanned out because several texts share a doc_id.
        sample_df = materialise(bounded_sample(sample_df, training.max_rows))

    observed_labels = {
        row.label for row in sample_df.select("label").distinct().collect()
    }
    if observed_labels != {0, 1}:
        getLogger(__name__).warning(
            "%s lacks examples of a label, so all texts score alike", label
        )
        bias = np.log([1, 3] if 1 in observed_labels else [3, 1])
        return Classifier(
            subwords, np.array([], int), np.zeros((0, 1)), np.zeros((1, 2)), bias
        )

    buckets, feature_scores = _select_subword_features(
        sample_df, subwords, training.vocabulary
    )
    frequencies, targets = _subword_frequencies(sample_df, subwords, buckets)
    return Classifier(
        subwords,
        buckets,
        *_run_gradient_descent(frequencies, targets, feature_scores, training),
    )


def _select_subword_features(
    sample_df: DataFrame, subwords: Subwords, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `END_OF_TEXT` and the most discriminative buckets, with their feature scores.

    The score is the likelihood-ratio statistic times the absolute log ratio of the per-class rates,
    discounted for subwords whose occurrences are concentrated in a few texts.
    """

    def count_subwords(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, BUCKETS), np.int64)
        for batch in batches:
            for label, (doc_buckets, counts) in zip(
                batch["label"].tolist(), subwords.bags(batch["text"])
            ):
                sums[label, doc_buckets] += counts
                sums[2, doc_buckets] += counts**2
        seen_buckets = np.flatnonzero(sums[2])
        yield pa.record_batch(
            [seen_buckets, *sums[:, seen_buckets]],
            ["bucket", "in_0", "in_1", "squares"],
        )

    counts_df = materialise(
        sample_df.coalesce(_COUNTING_TASKS)
        .mapInArrow(count_subwords, "bucket long, in_0 long, in_1 long, squares long")
        .groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in ("in_0", "in_1", "squares")))
    )
    totals = [
        (total or 0) + 1
        for total in counts_df.agg(F.sum("in_0"), F.sum("in_1")).first()
    ]
    class_stats = [
        (col(f"in_{label}"), total / sum(totals)) for label, total in enumerate(totals)
    ]
    bucket_total = col("in_0") + col("in_1")
    statistic = sum(
        n * log(greatest(n, lit(1)) / (bucket_total * prior))
        for n, prior in class_stats
    )
    rate_0, rate_1 = (n / prior + 2 for n, prior in class_stats)
    feature_score = (
        statistic * F.abs(log(rate_1 / rate_0)) * sqrt(bucket_total / col("squares"))
    )
    scored_df = counts_df.filter(col("bucket") != END_OF_TEXT).select(
        "bucket", feature_score.alias("value")
    )
    top_features = scored_df.orderBy(desc("value"), "bucket").take(max_features)
    scores = [row.value for row in top_features]
    buckets = [END_OF_TEXT, *(row.bucket for row in top_features)]
    return np.array(buckets), np.array([max([1, *scores]), *scores])


def _subword_frequencies(
    sample_df: DataFrame, subwords: Subwords, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of relative bucket frequencies, one row per example, and the labels."""

    @arrow_udf("binary")
    def compute_frequencies(texts: pa.Array) -> pa.Array:
        bucket_to_column = np.full(BUCKETS, len(buckets), np.int32)
        bucket_to_column[buckets] = np.arange(len(buckets))
        rows = []
        for doc_buckets, counts in subwords.bags(texts):
            row = np.bincount(bucket_to_column[doc_buckets], counts, len(buckets) + 1)
            row[bucket_to_column[END_OF_TEXT]] += 1
            rows.append((row[:-1] / row.sum()).astype(np.float32).tobytes())
        return pa.array(rows, pa.binary())

    # Sort rows by content so the model doesn't depend on how the input was partitioned.
    rows = sorted(sample_df.select(compute_frequencies("text"), "label").collect())
    matrix = np.stack([np.frombuffer(row[0], np.float32) for row in rows])
    return matrix, np.array([row.label for row in rows])


def _run_gradient_descent(
    frequencies: np.ndarray,
    labels: np.ndarray,
    feature_scores: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy with mini-batch SGD and return the embeddings, weights and bias.

    Training uses centred and rescaled frequencies, and both transforms are folded into the returned
    parameters. The minority class is oversampled, though not enough to fully balance the classes.
    """
    max_class_mean = np.max(
        [
            frequencies.mean(axis=0, where=(labels == label)[:, None])
            for label in (0, 1)
        ],
        axis=0,
    )
    scale = feature_scores / np.linalg.norm(feature_scores) / max_class_mean
    mean = frequencies.mean(axis=0)
    rng = np.random.default_rng(0)
    embeddings = np.zeros((len(scale), training.dimension))
    weights = rng.normal(0, 0.3, (training.dimension, 2))
    bias = np.zeros(2)

    sampling_probs = np.bincount(labels)[labels] ** -0.5
    sampling_probs /= sampling_probs.sum()
    batches = rng.choice(
        len(labels), (training.steps, training.batch_rows), p=sampling_probs
    )
    for step, row_indices in enumerate(batches):
        inputs = (frequencies[row_indices] - mean) * scale
        doc_embeddings = inputs @ embeddings
        logits = doc_embeddings @ weights + bias
        softmax = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        error = (softmax - np.eye(2)[labels[row_indices]]) / len(row_indices)
        gradients = (
            inputs.T @ (error @ weights.T),
            doc_embeddings.T @ error,
            error.sum(axis=0),
        )
        learning_rate = training.rate * (1 - step / training.steps)
        for param, gradient in zip((embeddings, weights, bias), gradients):
            param -= learning_rate * (
                gradient / max(1, np.linalg.norm(gradient)) + training.decay * param
            )

    embeddings *= scale[:, None]
    return embeddings, weights, bias - mean @ embeddings @ weights
