"""Find near-duplicate strings without comparing all pairs.

Each string gets blocking signatures that similar strings share and unrelated strings rarely do.
Only strings with a common signature are compared, and cheap filters inside the join prune most
false positives.
"""

import random
import string
from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_xor,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    reverse,
    row_number,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from coverbook.functions.similarity import similarity
from coverbook.functions.text import matches_fully
from coverbook.operators.frames import repartition_for_compute, small_table, union_all
from coverbook.operators.hot_groups import salted_join
from coverbook.operators.pairing import FIRST, SECOND, pair_up
from coverbook.session import get_shuffle_partitions
from coverbook.sources.scratch import materialise

# Letters by descending frequency in names, then digits. Round-robin assignment balances classes.
_ALPHABET = "aeinrolstmkudhgpvbjycwfzxq" + string.digits
_CLASSES = [_ALPHABET[start::8] for start in range(8)]

# Dropping this many classes leaves only half the alphabet; halving achieves that with fewer sets.
_HALVED_EDITS = 4
# Each additional edit doubles the number of signatures per string.
MAX_COVERED_EDITS = 9

# Sorting this many signatures takes about 100 MB per task.
SIGNATURES_PER_TASK = 2_000_000

_HANDLE, _TEXT_NO = "_handle", "_text_no"
_DIGEST_LENGTH = 64


def single_edit_pairs(df: DataFrame, text: str) -> DataFrame:
    """Return all pairs of strings that are exactly one edit apart, with `FIRST` < `SECOND`.

    An edit is an insertion, deletion, substitution or adjacent transposition. In each case,
    deleting at most one character from each string yields a common variant. The number of strings
    per deletion variant is bounded by their length and the alphabet, not by the table size.
    """
    value = col(text)
    positions = explode(sequence(lit(1), F.length(value) + 1)).alias("place")
    deletion_variant = overlay(value, lit(""), "place", lit(1))
    signatures_df = (
        repartition_for_compute(df.select(value), text)
        .select(value, positions)
        .select(xxhash64(deletion_variant), "*")
    )

    first = col(FIRST)
    second = col(SECOND)
    position = col("place")
    transposed = overlay(
        first, reverse(substring(first, position, lit(2))), position, lit(2)
    )
    return (
        signatures_df.toDF("cut", FIRST, "place")
        .join(signatures_df.toDF("cut", SECOND, "_"), "cut")
        .filter(
            (first < second)
            & ((transposed == second) | (levenshtein(first, second, 1) == 1))
        )
        .select(FIRST, SECOND)
        .distinct()
    )


def similar_pairs(df: DataFrame, text: str, within: str, threshold: int) -> DataFrame:
    """Return each group's string pairs `FIRST` < `SECOND` with `similarity` >= `threshold`.

    Similarity is based on the longest common subsequence, so the number of allowed insertions and
    deletions grows with string length.

    There are no false negatives at any length, because d edits can't change all of a string's
    signatures. Up to `MAX_COVERED_EDITS`, they involve at most d letters of the alphabet, and
    dropping those makes the strings equal. Beyond that, each edit only changes the few q-grams
    that overlap it, so the strings still share one of their rarest q-grams.
    """
    # Maximum edits per 200 characters of combined length for the score to reach the threshold.
    tolerance = 2 * (100 - threshold) + 1

    def get_max_edits(combined_length: Column) -> Column:
        return floor(combined_length * tolerance / 200).cast("int")

    id_columns = {_HANDLE: _handle(col(text)), _TEXT_NO: monotonically_increasing_id()}
    df = materialise(df.withColumns(id_columns))
    length = F.length(text)
    min_match_length = ceil(length * (200 - tolerance) / (200 + tolerance))
    max_match_length = floor(length * (200 + tolerance) / (200 - tolerance))
    edit_bounds_df = df.withColumns(
        {
            "length": length,
            "least_edits": get_max_edits(length + min_match_length),
            "most_edits": get_max_edits(length + max_match_length),
        }
    )
    shared_df = _shared_signatures(edit_bounds_df, text, within, tolerance / 200).join(
        edit_bounds_df, _TEXT_NO
    )
    signatures_df = materialise(
        shared_df.select(within, "signature", _HANDLE, "length")
    )

    first, second = col(FIRST), col(SECOND)
    max_edits = get_max_edits(first["length"] + second["length"])
    within_edit_limit = (
        call_function("levenshtein", first[_HANDLE], second[_HANDLE], max_edits) >= 0
    )
    candidates_df = (
        pair_up(signatures_df, ["signature", within], struct(_HANDLE, "length"))
        .filter(
            (first < second) & (F.abs(first["length"] - second["length"]) <= max_edits)
        )
        .filter(
            (greatest(first["length"], second["length"]) >= _DIGEST_LENGTH)
            | within_edit_limit
        )
        .select(within, first[_HANDLE].alias(FIRST), second[_HANDLE].alias(SECOND))
        .distinct()
    )
    digest_lookup_df = df.filter(col(_HANDLE) != col(text)).select(
        within, _HANDLE, text
    )
    for side in (FIRST, SECOND):
        candidates_df = candidates_df.join(
            digest_lookup_df.toDF(within, side, "_whole"), [within, side], "left"
        )
        candidates_df = candidates_df.withColumn(side, coalesce("_whole", side)).drop(
            "_whole"
        )
    return (
        candidates_df.select(within, least(first, second), greatest(first, second))
        .toDF(within, FIRST, SECOND)
        .withColumn("similarity", similarity(first, second))
        .filter(col("similarity") >= threshold)
    )


def _handle(text: Column) -> Column:
    """Return a compact ID for signature rows: the string if short, else its SHA-256 digest."""
    return when(F.length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def _shared_signatures(
    df: DataFrame, text: str, within: str, max_edit_ratio: float
) -> DataFrame:
    """Return `_TEXT_NO` with one `signature` per set of strings that share any signature.

    Nearly all signatures belong to a single string, so they are never materialised. They are
    shuffled once, as two numeric columns, into enough partitions to sort in memory. Similar strings
    share many signatures, which are deduplicated by replacing each with a hash of its string IDs.
    """
    spark = df.sparkSession
    min_partitions = _cover_signatures(df, text).count() // SIGNATURES_PER_TASK + 1
    num_partitions = max(
        min_partitions,
        get_shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
    )
    repartitioned_df = df.repartition(num_partitions, text)
    signature_dfs = _cover_signatures(repartitioned_df, text), _rare_qgrams(
        repartitioned_df, text, within, max_edit_ratio
    )
    group_signature = xxhash64(within, "signature").alias("signature")
    signature_window = Window.partitionBy("signature")
    return (
        union_all(
            signature_df.select(group_signature, _TEXT_NO)
            for signature_df in signature_dfs
        )
        .repartition(num_partitions, "signature")
        .select(
            _TEXT_NO,
            count("*").over(signature_window).alias("holders"),
            bit_xor(xxhash64(_TEXT_NO)).over(signature_window).alias("of_holders"),
        )
        .filter(col("holders") > 1)
        .select(_TEXT_NO, col("of_holders").alias("signature"))
        .distinct()
    )


@cache
def letter_covers() -> tuple[tuple[int, str], ...]:
    """Build the letter sets to drop per edit count d, so that some set covers any d letters.

    For small d, the sets are unions of d classes. From `_HALVED_EDITS` on, the sets for d extend
    those for smaller d and retain the XOR combinations of d + 1 alphabet halves (Pagh, 2016). Any
    d letters are excluded by some combination, and since each retains about half of a string,
    unrelated strings rarely collide.
    """
    covers = [
        (num_edits, "".join(classes))
        for num_edits in range(1, _HALVED_EDITS)
        for classes in combinations(_CLASSES, num_edits)
    ]
    rng, half_size, xor_sets = random.Random(0), len(_ALPHABET) // 2, [set()]
    frequent_letters = set(_ALPHABET[: 2 * len(_ALPHABET) // 3])
    for num_edits in range(MAX_COVERED_EDITS + 1):
        halves = (set(rng.sample(_ALPHABET, half_size)) for _ in range(64))
        candidates = ([retained ^ half for retained in xor_sets] for half in halves)
        new_sets = max(
            candidates,
            key=lambda candidate: min(
                len(retained & frequent_letters) for retained in candidate
            ),
        )
        xor_sets += new_sets
        drop_sets = (
            "".join(sorted(set(_ALPHABET) - retained)) for retained in new_sets
        )
        covers += [(max(num_edits, _HALVED_EDITS), letters) for letters in drop_sets]
    return tuple(covers)


def _cover_signatures(df: DataFrame, text: str) -> DataFrame:
    """Hash each string with each cover's letters removed, for every edit count a match may have."""
    covers_df = small_table(
        df.sparkSession, letter_covers(), "edits int, dropped string"
    )
    min_edits = least("least_edits", lit(_HALVED_EDITS))
    remaining_text = call_function("translate", col("folded"), col("dropped"), lit(""))
    return (
        df.filter(col("least_edits") <= MAX_COVERED_EDITS)
        .withColumn("folded", _fold_into_alphabet(col(text)))
        .withColumn("edits", explode(sequence(min_edits, "most_edits")))
        .join(broadcast(covers_df), "edits")
        .select(*df.columns, xxhash64("dropped", remaining_text).alias("signature"))
    )


def _rare_qgrams(
    df: DataFrame, text: str, within: str, max_edit_ratio: float
) -> DataFrame:
    """Select each long string's rarest q-grams, one more than the allowed edits can affect.

    This is a prefix filter on q-grams (Xiao, Wang and Lin, 2008). A word that many names share,
    such as a legal form, ranks last and so generates no candidate pairs.
    """

    def get_affected_ratio(q: int) -> float:
        """Bound the fraction of q-grams affected: q per deletion and q - 1 per insertion."""
        return max(
            q * 2 * max_edit_ratio / (1 + max_edit_ratio),
            (q - 1) * 2 * max_edit_ratio / (1 - max_edit_ratio),
        )

    q = next((q for q in (3, 2) if get_affected_ratio(q) < 0.75), 1)
    padding = lit(" " * (q - 1))
    starts = sequence(lit(1), col("length") + q - 1)
    qgram_hashes = transform(
        starts, lambda start: xxhash64(substring("padded", start, q))
    )
    qgrams_df = materialise(
        df.filter(col("most_edits") > MAX_COVERED_EDITS)
        .withColumn("padded", concat(padding, text, padding))
        .withColumn("signature", explode(array_distinct(qgram_hashes)))
        .select(within, _TEXT_NO, "length", "signature")
    )
    join_keys = [within, "signature"]
    frequencies_df = salted_join(
        qgrams_df, qgrams_df.groupBy(*join_keys).count(), join_keys, "inner", [_TEXT_NO]
    )
    frequency_window = Window.partitionBy(_TEXT_NO).orderBy("count", "signature")
    frequency_rank = row_number().over(frequency_window) - 1
    max_affected = col("length") * get_affected_ratio(q) + 1e-9
    return frequencies_df.withColumn("rarer", frequency_rank).filter(
        col("rarer") <= max_affected
    )


def _fold_into_alphabet(text: Column) -> Column:
    """Map characters outside `_ALPHABET` into it, so that every character belongs to a class."""
    alphabet = lit(_ALPHABET)

    def fold_character(character: Column) -> Column:
        replacement = substring(alphabet, F.ascii(character) % len(_ALPHABET) + 1, 1)
        return when(alphabet.contains(character), character).otherwise(replacement)

    folded = array_join(transform(split(text, ""), fold_character), "")
    return when(matches_fully(text, f"[{_ALPHABET}]*"), text).otherwise(folded)
