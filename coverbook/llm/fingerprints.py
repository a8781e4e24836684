"""Incremental document fingerprints based on a homomorphic multiset hash.

Every paragraph (non-empty line) is hashed to a vector of `LANES` integers, and a fingerprint is the
sum of these vectors modulo 2^16 (after Bellare and Micciancio, 1997). Paragraph order therefore
doesn't matter, and a fingerprint can be updated after an edit without rehashing the whole text.

The integers are small, odd and centred on zero, so sums rarely overflow and the angle between two
fingerprints estimates their paragraph overlap. The hash resists accidental collisions but is not
cryptographically secure. All functions here are Spark expressions; no Python runs on the executors.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftright,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from coverbook.functions.text import ColumnLike, as_column

LANES = 128
MODULUS = 1 << 16

# A paragraph's vector is unpacked from several 64-bit hashes, four bits per lane.
_HASHES = LANES * 4 // 64


def fingerprint(text: ColumnLike) -> Column:
    """Return an array of `LANES` sums, all zero if the text is null or has no paragraphs."""
    lines = split(coalesce(as_column(text).cast("string"), lit("")), "\n")
    hashes = transform(
        array_remove(lines, ""),
        lambda paragraph: array(
            *(xxhash64(lit(seed), paragraph) for seed in range(_HASHES))
        ),
    )

    def add_paragraph(sums: Column, paragraph_hashes: Column) -> Column:
        def add_lane(total: Column, lane: Column) -> Column:
            # Shift amounts are taken modulo 64, which gives the lane's bit offset within its hash.
            bits = call_function(
                "shiftright", paragraph_hashes[shiftright(lane, 4)], lane * 4
            )
            return total + bits.bitwiseAND(15) * 2 - 15

        return transform(sums, add_lane)

    zeros = array_repeat(lit(0).cast("long"), LANES)
    return transform(aggregate(hashes, zeros, add_paragraph), _wrap_lane)


def add_paragraphs(digest: ColumnLike, paragraphs: ColumnLike) -> Column:
    """Update the fingerprint `digest` to reflect adding `paragraphs` to its document."""
    return zip_with(
        digest, fingerprint(paragraphs), lambda total, added: _wrap_lane(total + added)
    )


def delete(digest: ColumnLike, paragraphs: ColumnLike) -> Column:
    """Update the fingerprint `digest` to reflect removing `paragraphs` from its document."""
    return zip_with(
        digest,
        fingerprint(paragraphs),
        lambda total, removed: _wrap_lane(total - removed),
    )


def estimate_similarity(first: ColumnLike, second: ColumnLike) -> Column:
    """Estimate the cosine similarity (0 to 1) of two documents' paragraph counts, to about 0.09.

    Equal fingerprints score exactly 1, and an empty text's fingerprint scores 0 against any other.
    A paragraph repeated over 2,000 times overflows its lanes, which makes the estimate unreliable.
    """

    def dot(left: ColumnLike, right: ColumnLike) -> Column:
        products = zip_with(left, right, lambda a, b: _to_signed(a) * _to_signed(b))
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    cosine = try_divide(
        dot(first, second), sqrt(dot(first, first) * dot(second, second))
    )
    clamped = least(greatest(cosine, lit(0.0)), lit(1.0))
    return when(as_column(first) == as_column(second), 1.0).otherwise(clamped)


def as_hex(digest: ColumnLike) -> Column:
    """Encode a fingerprint as a string with four lower-case hexadecimal digits per lane."""
    return lower(
        array_join(transform(digest, lambda lane: lpad(F.hex(lane), 4, "0")), "")
    )


def from_hex(text: ColumnLike) -> Column:
    """Decode a fingerprint encoded by `as_hex`."""
    lanes = regexp_extract_all(text, lit(".{4}"), 0)
    return transform(lanes, lambda digits: conv(digits, 16, 10).cast("int"))


def _wrap_lane(total: Column) -> Column:
    return total.bitwiseAND(MODULUS - 1).cast("int")


def _to_signed(lane: Column) -> Column:
    return lane.bitwiseXOR(MODULUS // 2) - MODULUS // 2
