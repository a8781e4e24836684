"""Blocking and pairwise comparison for record linkage.

Policies that match on all five fields are deduplicated into one record. Two records are compared if
they share a vehicle identifier, or have identical or similar names in the same branch. Within a
block, each name has one representative record, so a fleet costs one comparison per record.

Agreement is weighted by rarity. Identifiers shared by many names are placeholders and are not used
to pair different names. Substrings shared by many names, such as a legal suffix, are discounted
from name similarity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lag,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from coverbook.columns import BRANCH, CHASSIS, ENGINE, NAME, REGISTRATION
from coverbook.functions.similarity import similarity
from coverbook.functions.text import null_if_empty
from coverbook.operators.components import NODE, OTHER
from coverbook.operators.frames import union_all
from coverbook.operators.hot_groups import salted_join
from coverbook.operators.near_pairs import similar_pairs
from coverbook.operators.pairing import FIRST, SECOND, pair_up
from coverbook.plans.append.steps import ROW_KEY_COLUMNS
from coverbook.plans.matching import agreement
from coverbook.plans.matching.agreement import FIELDS
from coverbook.plans.matching.clusters import MIN_IDENTIFIER_LENGTH, VEHICLE_IDENTIFIERS
from coverbook.plans.matching.typos import NEAR_DUPLICATE_THRESHOLD
from coverbook.sources.scratch import materialise, row_count, cache_row_count

# Upper bound on the distinct name spellings for a real vehicle, across all of its owners.
MAX_NAMES_PER_VEHICLE = 25

# An n-gram of this length is common (`stock`) if it occurs in at least this count and share of names.
STOCK_LENGTH = 6
STOCK_NAMES = 8
STOCK_SHARE = 0.002

RECORD_NO = "record_no"

_COLUMN_BY_FIELD = dict(zip(FIELDS, (NAME, REGISTRATION, CHASSIS, ENGINE, BRANCH)))
_BLOCKING_KEY = ["field", "block"]
_RANDOM_BLOCK_SIZE = 64
_MAX_EDIT_DISTANCE = 2


def prepare_match_records(policies: DataFrame) -> DataFrame:
    """Select each policy's row key, name and a `record` struct of the fields to match on."""
    identifiers = (
        when(length(c) >= MIN_IDENTIFIER_LENGTH, col(c)).alias(c)
        for c in VEHICLE_IDENTIFIERS
    )
    record = struct(NAME, *identifiers, null_if_empty(BRANCH).alias(BRANCH))
    return cache_row_count(
        policies.select(*ROW_KEY_COLUMNS, NAME, record.alias("record")),
        row_count(policies),
    )


def deduplicate_records(policies: DataFrame) -> DataFrame:
    """Deduplicate the output of `prepare_match_records`, dropping records without a name.

    Adds `NODE`, the `policies` count and `stock`, the hashes of the name's common n-grams.
    `RECORD_NO` is a surrogate key that increases with `NODE`, used where the fields aren't needed.
    """
    records = materialise(
        policies.filter(col(NAME) != "")
        .groupBy("record")
        .agg(F.min(struct(*ROW_KEY_COLUMNS)).alias(NODE), count("*").alias("policies"))
        .orderBy(NODE, "record")
        .withColumns(
            {NAME: col("record")[NAME], RECORD_NO: monotonically_increasing_id()}
        )
    )
    names = materialise(records.select(NAME).distinct())
    positions = sequence(lit(1), greatest(length(NAME) - STOCK_LENGTH + 1, lit(1)))
    ngram_hashes = transform(
        positions, lambda pos: F.hash(substring(NAME, pos, STOCK_LENGTH))
    )
    name_ngrams = names.withColumn("stretch", explode(array_distinct(ngram_hashes)))
    min_count = max(STOCK_NAMES, STOCK_SHARE * names.count())
    # Safe to broadcast: the row count is bounded by the mean name length divided by `STOCK_SHARE`.
    common_ngrams = materialise(
        name_ngrams.groupBy("stretch").count().filter(col("count") >= min_count)
    )
    common_ngrams_by_name = (
        name_ngrams.join(broadcast(common_ngrams), "stretch", "left_semi")
        .groupBy(NAME)
        .agg(collect_list("stretch").alias("stock"))
    )
    return materialise(
        salted_join(records, common_ngrams_by_name, [NAME], "left", [NODE])
    )


def name_similarity_level(left: Column, right: Column) -> Column:
    """Score two structs' name similarity from 0 to 10, discounting shared common n-grams (`stock`)."""
    total_length = length(left[NAME]) + length(right[NAME])
    shared_ngram_count = zeroifnull(
        array_size(array_intersect(left["stock"], right["stock"]))
    )
    scaled_distance = (100 - similarity(left[NAME], right[NAME])) * total_length
    effective_length = greatest(total_length - 2 * shared_ngram_count, lit(1))
    return greatest(
        floor((100 - scaled_distance / effective_length) / 10), lit(0)
    ).cast("int")


def compare_records(records: DataFrame) -> DataFrame:
    """Return `NODE`, `OTHER` and an agreement level per field for each compared pair.

    Pairs flagged `by_chance` are randomly sampled as a baseline for non-matches.
    """
    members = records.select(
        RECORD_NO, struct(NODE, "record.*", "stock").alias("member")
    )
    candidates = candidate_ids = materialise(generate_candidate_pairs(records))
    for side, other_side in ((FIRST, SECOND), (SECOND, FIRST)):
        side_members = members.toDF(side, f"{side}_member")
        candidates = salted_join(
            candidates, side_members, [side], "inner", [other_side], like=candidate_ids
        )
    candidates = candidates.select(f"{FIRST}_member", f"{SECOND}_member").toDF(
        FIRST, SECOND
    )

    first, second = col(FIRST), col(SECOND)
    pairs = union_all(
        [
            candidates.filter(first[NODE] < second[NODE]).withColumn(
                "by_chance", lit(False)
            ),
            _sample_random_pairs(members, row_count(records)).withColumn(
                "by_chance", lit(True)
            ),
        ]
    )
    levels = {
        field: _agreement_level(first[name], second[name])
        for field, name in _COLUMN_BY_FIELD.items()
    }
    levels["name"] = name_similarity_level(first, second)
    endpoints = first[NODE].alias(NODE), second[NODE].alias(OTHER)
    return materialise(
        pairs.select(*endpoints, "by_chance", *(v.alias(f) for f, v in levels.items()))
    )


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Return the distinct `RECORD_NO` pairs to compare, with `FIRST` < `SECOND`."""
    blocks = [
        struct(lit(index).alias("field"), col("record")[name].alias("block"))
        for index, name in enumerate((BRANCH, *VEHICLE_IDENTIFIERS))
    ]
    is_branch = col("field") == 0
    blocked = records.select(RECORD_NO, NAME, inline(array(*blocks))).dropna(
        subset="block"
    )
    blocked = cache_row_count(blocked, len(blocks) * row_count(records))
    keys = [*_BLOCKING_KEY, NAME]
    representatives = materialise(
        blocked.groupBy(*keys).agg(
            F.min(RECORD_NO).alias("leader"), count("*").alias("records")
        )
    )
    repeated_names = representatives.filter(col("records") > 1)
    same_name_pairs = salted_join(blocked, repeated_names, keys, "inner", [RECORD_NO])

    vehicle_reps = representatives.filter(~is_branch).drop("records")
    name_counts = vehicle_reps.groupBy(*_BLOCKING_KEY).count()
    valid_blocks = name_counts.filter(col("count").between(2, MAX_NAMES_PER_VEHICLE))
    valid_reps = salted_join(
        vehicle_reps,
        valid_blocks,
        _BLOCKING_KEY,
        "left_semi",
        [NAME],
        like=representatives,
    )
    vehicle_pairs = pair_up(
        materialise(valid_reps.drop(NAME)), _BLOCKING_KEY, col("leader")
    )

    branch_reps = representatives.filter(is_branch).select("block", NAME, "leader")
    fuzzy_pairs = similar_pairs(
        branch_reps.drop("leader"), NAME, "block", NEAR_DUPLICATE_THRESHOLD
    )
    for side in (FIRST, SECOND):
        fuzzy_pairs = fuzzy_pairs.join(
            branch_reps.toDF("block", side, "leader"), ["block", side]
        )
        fuzzy_pairs = fuzzy_pairs.withColumn(side, col("leader")).drop("leader")

    pair_dfs = [
        same_name_pairs.withColumnsRenamed({"leader": FIRST, RECORD_NO: SECOND}),
        vehicle_pairs,
        fuzzy_pairs,
    ]
    pairs = union_all(df.select(FIRST, SECOND) for df in pair_dfs)
    return pairs.filter(col(FIRST) < col(SECOND)).distinct()


def _sample_random_pairs(members: DataFrame, num_records: int) -> DataFrame:
    node_hash = xxhash64(f"member.{NODE}")
    block = pmod(node_hash, num_records // _RANDOM_BLOCK_SIZE + 1)
    previous = lag("member").over(Window.partitionBy(block).orderBy(node_hash))
    return members.select(previous.alias(FIRST), col("member").alias(SECOND)).dropna()


def _agreement_level(left: Column, right: Column) -> Column:
    is_substring = left.contains(right) | right.contains(left)
    return (
        when(left.isNull() | right.isNull(), agreement.MISSING)
        .when(left == right, agreement.EQUAL)
        .when(
            is_substring | (levenshtein(left, right, _MAX_EDIT_DISTANCE) >= 0),
            agreement.CLOSE,
        )
        .otherwise(agreement.DIFFERENT)
    )
