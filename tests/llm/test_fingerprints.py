"""Tests for document fingerprints and the successor ordering used to compare them."""

import hashlib

import pytest
from pyspark.sql.functions import col, lit

from coverbook.llm.fingerprints import (
    as_hex,
    delete,
    fingerprint,
    from_hex,
    add_paragraphs,
    estimate_similarity,
)
from coverbook.llm.queries import document_fingerprints
from coverbook.llm.successors import with_successor
from coverbook.operators.frames import small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

LINES = [f"line {n}" for n in range(200)]


def of(*lines: str):
    return fingerprint(lit("\n".join(lines)))


def test_fingerprints_are_sums_over_a_multiset_of_paragraphs(spark):
    invariants = [
        of("a", "b", "a") == of("b", "", "a", "a"),
        of("a", "b", "a") != of("a", "b"),
        of("a", "a") != of(),
        of("a b") != of("a", "b"),
        of() == fingerprint(lit(None)),
        add_paragraphs(of("a"), lit("c\nb")) == of("a", "b", "c"),
        delete(of("a", "b", "a"), lit("a")) == of("a", "b"),
        delete(of(*["a"] * 5_000, "b"), lit("a\n" * 5_000)) == of("b"),
        from_hex(as_hex(of("a", "b"))) == of("a", "b"),
    ]
    assert list(spark.range(1).select(*invariants).first()) == [True] * len(invariants)


def test_similarity_approximates_paragraph_overlap(spark):
    similarities = [
        estimate_similarity(of(*LINES[:100]), of(*LINES[n : n + 100]))
        for n in (0, 20, 50, 100)
    ]
    self_similarity, *estimates = spark.range(1).select(*similarities).first()
    assert self_similarity == 1 and estimates == pytest.approx([0.8, 0.5, 0], abs=0.2)
    assert spark.range(1).select(
        estimate_similarity(of(), of()), estimate_similarity(of(), of("a"))
    ).first() == (1, 0)


@pytest.mark.parametrize(
    "keys", [[], [5], [None], [None, None, 3, 3, 3, -(2**63), *range(0, 900, 3)]]
)
def test_successor_follows_global_order_across_partitions(spark, keys):
    rows = [(key, position) for position, key in enumerate(keys)]
    sorted_rows = sorted(row for row in rows if row[0] is not None)
    expected = {position: position for _, position in rows}
    expected |= {
        current[1]: successor[1]
        for current, successor in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    }
    df = small_table(spark, rows, "key long, place long").repartition(3)
    result_rows = with_successor(df, "key", {"value": col("place")}).collect()
    assert sorted((row.value, row.next_value) for row in result_rows) == sorted(
        expected.items()
    )


def test_fingerprints_original_and_edited_documents(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, 200) for n in range(30)),
        prose(29, 200),
        prose(0, 50_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(7 * n, text) for n, text in enumerate(texts)])
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = document_fingerprints(spark, str(tmp_path))
    rows = result_df.orderBy("doc_id").collect()

    texts = [text or "" for text in texts]
    for row, original, next_text in zip(
        rows, texts, texts[1:] + texts[:1], strict=True
    ):
        edited_text = (
            original[: len(original) - len(original) // 2]
            + next_text[: len(original) // 2]
        )
        digest = hashlib.sha256(edited_text.encode()).hexdigest()
        assert (row.n_chars, row.edited_sha256) == (len(original), digest)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert rows[-3].fingerprint == rows[-2].fingerprint and rows[-3].near_next == 1
    assert all(
        row.near_edited > row.near_next for row in rows[len(EDGE_CASE_TEXTS) : -3]
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
