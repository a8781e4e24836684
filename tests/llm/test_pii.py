"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverbook.llm.pii import BASE_KINDS, find_spans, mask, mask_pii, with_pii_spans
from coverbook.llm.queries import personal_data_spans
from coverbook.sources.inputs import read_input
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

CARD = "4111 1111 1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ (_é0a",
    "1.2",
    "255",
    "256",
    "x.y",
    "@b.c",
    CARD,
    "+12345",
    "67890",
    " order ",
]


def find_reference_spans(text: str) -> list[tuple]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in BASE_KINDS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("😀 a.b@mail.example.com, 10.0.0.256 10.0.0.1", "😀 [EMAIL], 10.0.0.256 [IP]"),
        (f"{CARD} or 4111 1111 1111 1112", "[CARD] or 4111 1111 1111 1112"),
        ("to GB82 WEST 1234 5698 7654 32.", "to [IBAN]."),
        ("to GB83 WEST 1234 5698 7654 32.", None),
        ("BE68 5390 0754 7034 EUR 20", "[IBAN] EUR 20"),
        ("BE68 5390 0754 7034 GB82WEST12345698765432", "[IBAN] [IBAN]"),
        ("from 2001:db8::8a2e:370:7334.", "from [IPV6]."),
        ("at 12:30:45 in a1::b2 on 00:1a:2b:3c:4d:5e", None),
        ("key 0a:1b:2c:3d:4e:5f:6a:7b:8c:9d", None),
        ("SSN: 123-45-6789", "SSN: [SSN]"),
        ("item 123-45-6789", None),
        ("call 020 7946 0123", "call [TEL]"),
        ("about 020 7946 0123", None),
        ("4222222222222", "[PAN]"),
        ("order 4222222222222", None),
        ("+1 (202) 555-0100 4111111111111111", "[TEL] [PAN]"),
        ("+12025550100@example.com", "[EMAIL]"),
    ],
)
def test_masking_uses_checksums_and_context(text, masked):
    assert mask(text, find_spans(text)) == (masked or text)


def test_context_adjusts_score_without_dropping_base_span():
    scores = [
        find_spans(f"{word} {CARD}")[0].score for word in ("invoice", "see", "Visa")
    ]
    assert scores == [0.55, 0.8, 1.0]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "@", "a@", "+1(", "@a.b ", "1:", "AB12 "]
)
def test_scans_repetitive_input_in_linear_time(unit):
    assert find_spans(unit * 60_000 + " x@example.com")[-1].kind == "email"


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "x " * 500_000 + CARD, CARD, CARD]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    annotated = with_pii_spans(docs).collect()
    masked = mask_pii(docs).collect()
    starts = [[span.start for span in row.pii_spans] for row in annotated]
    assert starts == [[]] * len(EDGE_CASE_TEXTS) + [[1_000_000], [0], [0]]
    assert [row.text for row in masked] == [
        text and text.replace(CARD, "[CARD]") for text in texts
    ]
    assert_columns_preserved(annotated + masked)
    assert (
        with_pii_spans(docs.limit(0)).collect()
        == mask_pii(docs.limit(0)).collect()
        == []
    )


def test_sample_documents_match_reference(spark, sample_dir):
    expected = {}
    for doc in read_input(spark, sample_dir, "documents").collect():
        spans = find_reference_spans(doc.text or "")
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected[doc.doc_id] = (
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )
    assert {
        r[0]: r[1:6] for r in personal_data_spans(spark, sample_dir).collect()
    } == expected
