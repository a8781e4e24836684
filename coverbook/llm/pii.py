"""Detection and masking of personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS, CONTEXT_PENALTY = 0.35, 0.25

# Context words that suggest a number is not PII.
_NON_PII_WORDS = frozenset(
    "invoice isbn order part serial sku tracking version".split()
)
_CARD_WORDS = frozenset(
    "amex card carte credit debit karte mastercard tarjeta visa".split()
)
_HOST_WORDS = frozenset("address host ip server".split())
_PHONE_WORDS = frozenset(
    "call fax mobile phone tel telefon telephone teléfono téléphone".split()
)

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(
    r"\b[A-Z]{2}[0-9]{2}(?=((?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)"
)
_DIGIT_OR_AT = re.compile("[0-9@]")


class Span(NamedTuple):
    """A PII match, with zero-based code point offsets and an exclusive `end`."""

    kind: str
    start: int
    end: int
    score: float


class Recogniser(NamedTuple):
    """A detector for one kind of PII. `score` is a valid span's score before context adjustments."""

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str, shortest: int = 14) -> bool:
    digits = _extract_digits(text)
    return shortest <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    """Return whether `text` is an IPv6 address with at least three groups.

    Shorter addresses, such as '::1', identify no one and are easily confused with source code.
    """
    try:
        IPv6Address(text)
    except AddressValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _regex_finder(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each '@', as a forward search is quadratic on long words."""
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield every candidate IBAN span, longest first, as a trailing 'EUR' looks like another group."""
    for match in _IBAN.finditer(text):
        groups_start, end = match.span(1)
        while end > groups_start:
            yield match.start(), end
            end = text.rfind(" ", groups_start, end)


# Base recognisers score at least MIN_SCORE in any context, and their spans may overlap.
BASE_RECOGNISERS = (
    Recogniser(
        "email", _find_emails, bool, 0.9, frozenset({"contact", "email", "mail"})
    ),
    Recogniser(
        "ip",
        _regex_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip,
        0.75,
        _HOST_WORDS,
    ),
    Recogniser(
        "card", _regex_finder("[0-9](?:[ -]?[0-9])++"), _is_card, 0.8, _CARD_WORDS
    ),
    Recogniser(
        "phone", _regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone, 0.8, _PHONE_WORDS
    ),
)

# Extra recognisers skip spans fully covered by earlier matches. 'pan' and 'tel' catch card and phone
# numbers that the base patterns miss because of adjacent digits or a missing country code.
EXTRA_RECOGNISERS = (
    Recogniser(
        "iban",
        _find_ibans,
        passes_mod_97,
        0.8,
        frozenset({"account", "bank", "compte", "cuenta", "iban", "konto"}),
    ),
    Recogniser(
        "ipv6",
        _regex_finder(r"\b[0-9A-Fa-f]{1,4}+(?:::?\w++)++"),
        _is_ipv6,
        0.7,
        _HOST_WORDS,
    ),
    Recogniser(
        "ssn",
        _regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.3,
        frozenset({"security", "social", "ssn"}),
    ),
    Recogniser(
        "pan",
        _regex_finder(
            r"\b[3-6](?:[0-9]{12,18}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
        ),
        lambda text: _is_card(text, shortest=13),
        0.5,
        _CARD_WORDS,
    ),
    Recogniser(
        "tel",
        _regex_finder(r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b"),
        _is_phone,
        0.6,
        _PHONE_WORDS,
    ),
    Recogniser(
        "tel",
        _regex_finder(r"\b[0-9](?:[ ./-]?[0-9]){9,14}+\b"),
        _is_phone,
        0.2,
        _PHONE_WORDS,
    ),
)

BASE_KINDS = tuple(recogniser.kind for recogniser in BASE_RECOGNISERS)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans scoring at least `min_score`, ordered by start and then by recogniser."""
    if not _DIGIT_OR_AT.search(text):
        return []
    spans, covered = [], bytearray(len(text))
    for recogniser in (*BASE_RECOGNISERS, *EXTRA_RECOGNISERS):
        for start, end in recogniser.propose(text):
            is_eligible = recogniser.kind in BASE_KINDS or not all(covered[start:end])
            if is_eligible and recogniser.confirm(text[start:end]):
                score = _score_in_context(recogniser, text, start, end)
                if score >= min_score:
                    spans.append(Span(recogniser.kind, start, end, score))
                    covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _score_in_context(recogniser: Recogniser, text: str, start: int, end: int) -> float:
    before = text[max(0, start - CONTEXT_CHARACTERS) : start]
    context_words = set(
        re.findall(
            r"[^\W\d_]+", f"{before} {text[end:end + CONTEXT_CHARACTERS]}".lower()
        )
    )
    bonus = CONTEXT_BONUS * bool(context_words & recogniser.context)
    penalty = CONTEXT_PENALTY * bool(context_words & _NON_PII_WORDS)
    return round(min(1.0, recogniser.score + bonus - penalty), 2)


def mask(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder for its kind, e.g. [EMAIL], merging overlapping spans."""
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def with_pii_spans(
    docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a `pii_spans` array with the results of `find_spans`, empty for null or empty text.

    Rows are processed independently, so there is no shuffle and duplicate rows are preserved.
    """
    fields = zip(Span._fields, (pa.string(), pa.int32(), pa.int32(), pa.float64()))
    spans_type = pa.list_(pa.struct(list(fields)))

    @arrow_udf(SPANS_TYPE)
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(value.as_py() or "", min_score) for value in texts], spans_type
        )

    return docs.withColumn("pii_spans", detect_pii(col(text).cast("string")))


def mask_pii(
    docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace PII in the `text` column with placeholders. Nulls and texts without PII are unchanged."""

    def mask_or_none(value: str) -> str | None:
        spans = find_spans(value, min_score)
        return mask(value, spans) if spans else None

    @arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [mask_or_none(value.as_py() or "") for value in texts], pa.string()
        )

    original = col(text).cast("string")
    return docs.withColumn(text, coalesce(mask_batch(original), original))
