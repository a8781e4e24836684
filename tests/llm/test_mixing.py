"""Tests for temperature mixing: source weights, token budget and sampling order."""

import math
from collections import Counter, defaultdict

import pytest

from coverbook.llm.mixing import MixTarget, sample_documents, mix_sources
from coverbook.llm.queries import temperature_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

SOURCES = ["web"] * 900 + ["books"] * 90 + [None] * 10
ROWS = [(n, "word " * (n % 17), source) for n, source in enumerate(SOURCES)]
TOKENS_BY_SOURCE = {
    s: sum(len(text.split()) + 1 for _, text, source in ROWS if source == s)
    for s in set(SOURCES)
}
TOTAL_TOKENS = sum(TOKENS_BY_SOURCE.values())


def entropy(weights) -> float:
    return -sum(weight * math.log(weight) for weight in weights)


def collect_samples_by_source(spark, target: MixTarget) -> dict:
    """Return each source's samples in order, asserting that they fill its quota without gaps."""
    samples = defaultdict(list)
    for row in (
        mix_sources(documents(spark, ROWS), target).orderBy("position").collect()
    ):
        samples[row.source].append(row)
    for source, rows in samples.items():
        tokens_used = 0
        doc_counts = Counter(row.doc_id for row in rows)
        for row in rows:
            assert (row.position, row.epoch) == (
                tokens_used / row.quota,
                tokens_used // TOKENS_BY_SOURCE[source],
            )
            tokens_used += row.n_tokens
        assert (
            0 <= rows[0].quota - tokens_used < 17
            and max(doc_counts.values()) - min(doc_counts.values()) <= 1
        )
    return samples


def test_exponent_achieves_target_entropy(spark):
    samples = collect_samples_by_source(
        spark, MixTarget(flattening=0.5, max_epochs=100, budget=2)
    )
    scaled_sizes = {
        source: size ** samples[source][0].exponent
        for source, size in TOKENS_BY_SOURCE.items()
    }
    weights = {source: rows[0].weight for source, rows in samples.items()}
    assert weights == pytest.approx(
        {s: size / sum(scaled_sizes.values()) for s, size in scaled_sizes.items()}
    )
    baseline_entropy = entropy(
        size / TOTAL_TOKENS for size in TOKENS_BY_SOURCE.values()
    )
    assert entropy(weights.values()) == pytest.approx(
        (baseline_entropy + math.log(3)) / 2, abs=1e-5
    )
    assert sum(rows[0].quota for rows in samples.values()) == pytest.approx(
        2 * TOTAL_TOKENS, abs=2
    )

    first_epoch, second_epoch = (
        [r.block for r in samples["books"] if r.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_max_epochs_limits_flattening(spark):
    samples = collect_samples_by_source(spark, MixTarget(flattening=1, max_epochs=3))
    assert (
        0 < samples[None][0].exponent < 1
        and samples[None][0].quota == 3 * TOKENS_BY_SOURCE[None]
    )


def test_budget_grows_to_limit_of_smallest_source(spark):
    samples = collect_samples_by_source(
        spark, MixTarget(flattening=1, max_epochs=1, budget=0.01, grow=True)
    )
    assert {rows[0].quota for rows in samples.values()} == {TOKENS_BY_SOURCE[None]}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, ROWS)
    target = MixTarget(budget=0.5)
    runs = (docs, 0), (docs.repartition(5), 0), (docs, 1)
    baseline, repartitioned, reseeded = (
        Counter(sample_documents(df, target, seed).collect()) for df, seed in runs
    )
    assert baseline == repartitioned != reseeded


def test_single_source_edge_case_rows_are_each_sampled_once(spark):
    rows = [(None, text, None) for text in [*EDGE_CASE_TEXTS * 2, "long " * 200_000]]
    mixed = mix_sources(with_conflicting_columns(documents(spark, rows))).collect()
    assert Counter(row.text for row in mixed) == Counter(text for _, text, _ in rows)
    assert_columns_preserved(mixed, "block")
    assert mix_sources(documents(spark, [])).collect() == []


def test_duplicate_rows_are_distributed_across_blocks(spark, tiny_slices):
    mixed = mix_sources(documents(spark, [(7, "same text")] * 900)).collect()
    assert sorted(row.position for row in mixed) == [3 * n / 2_700 for n in range(900)]
    assert max(Counter(row.block for row in mixed).values()) < 60


@pytest.mark.parametrize(
    "settings", [{"flattening": 2}, {"max_epochs": 0}, {"budget": 5}]
)
def test_rejects_invalid_targets(settings):
    with pytest.raises(ValueError):
        MixTarget(**settings)


def test_temperature_mix_runs_without_python_udfs(spark, sample_dir):
    mixed = temperature_mix(spark, sample_dir)
    assert sum(
        {row.source: row.weight for row in mixed.collect()}.values()
    ) == pytest.approx(1)
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()
