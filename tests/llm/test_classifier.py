"""Tests for the subword classifier. All insults are made-up words."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coverbook.llm import queries
from coverbook.llm.classifier import (
    QUALITY,
    TOXICITY,
    TrainingConfig,
    fit_classifier,
    filter_by_prediction,
    with_scores,
)
from coverbook.llm.frames import bounded_sample
from coverbook.llm.subwords import DITTO, END_OF_TEXT
from coverbook.operators.frames import small_table
from coverbook.sources.inputs import read_input
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)

INSULTS = ["bumpkwump", "gawpfudge", "muckchump"]
MISSPELT_INSULTS = ["bumpkwummp", "GAWPFUDG", "muckchumpz!"]


def make_toxic_text(seed: int, insults: list[str]) -> str:
    return " ".join([prose(seed, 60), *random.Random(seed).choices(insults, k=2)])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, make_toxic_text(n, INSULTS) if n % 5 == 0 else prose(n, 60))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, "x"), (3, None), rows[0]])
    )
    return docs_df, small_table(spark, labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_classifier(*labelled, "toxic", TOXICITY)


def test_bags_count_words_and_character_ngrams():
    texts = ["Abcab  abcab\tx", "", None, "né " * 40_000]
    for text, (_, counts) in zip(texts, TOXICITY.bags(pa.array(texts)), strict=True):
        word_counts = Counter(f" {word} " for word in (text or "").lower().split())
        expected = Counter({(word,): count for word, count in word_counts.items()})
        for word, count in word_counts.items():
            for n in range(3, 7):
                for start in range(len(word) - n + 1):
                    expected[word[start : start + n]] += count
        assert sorted(counts) == sorted(expected.values())


def test_repeated_word_marker_does_not_cross_documents():
    bags = [dict(zip(*bag)) for bag in QUALITY.bags(pa.array(["so so so", "so what"]))]
    assert [bag.get(DITTO) for bag in bags] == [2, None]


def test_detects_unseen_misspellings(model):
    assert (
        model.scores(
            pa.array([make_toxic_text(n, MISSPELT_INSULTS) for n in range(500, 540)])
        )
        > 0.5
    ).all()
    assert (model.scores(pa.array([prose(n, 60) for n in range(500, 540)])) < 0.5).all()


def test_score_matches_softmax_on_mean_embedding(model):
    texts = pa.array([prose(700, 150) + " muckchump"])
    ((buckets, counts),) = model.subwords.bags(texts)
    vectors = dict(zip(model.buckets, model.embeddings))
    embedding_sum = vectors[END_OF_TEXT] + sum(
        n * vectors.get(b, 0) for b, n in zip(buckets, counts)
    )
    exp_logits = np.exp(embedding_sum / (counts.sum() + 1) @ model.weights + model.bias)
    assert model.scores(texts)[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    texts = [*EDGE_CASE_TEXTS, make_toxic_text(1, INSULTS) * 1_000, "a" * 300_000]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2])
    )
    scored_rows = with_scores(docs_df, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert [row.predicted for row in scored_rows] == (
        [0] * len(EDGE_CASE_TEXTS) + [1, 0]
    ) * 2
    assert_columns_preserved(scored_rows, "score")
    filtered_rows = filter_by_prediction(docs_df, model, 0).collect()
    assert [row.text for row in filtered_rows] == [
        row.text for row in scored_rows if not row.predicted
    ]
    assert_columns_preserved(filtered_rows)
    assert with_scores(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(("known", "score"), [("false", 0.25), ("toxic = 1", 0.75)])
def test_scores_are_constant_when_a_class_is_missing(labelled, caplog, known, score):
    docs_df, labels_df = labelled
    constant_model = fit_classifier(
        docs_df, labels_df.filter(known), "toxic", TOXICITY, TrainingConfig(max_rows=20)
    )
    assert constant_model.scores(pa.array(["muckchump", None])) == pytest.approx(score)
    assert "lacks examples" in caplog.text


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5_000, 1, num_partitions), 50).collect()
        for num_partitions in (1, 7)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, data_root, query, label):
    input_dir = str(data_root / "sf0.1")
    labels_df = read_input(spark, input_dir, "labels")
    held_out_df = query(spark, input_dir).filter("held_out").join(labels_df, "doc_id")
    positive_rates = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.9
