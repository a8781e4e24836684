"""Test the operators on skewed data against standard windows, joins and brute-force results."""

import random
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    product,
    row_number,
    struct,
)

from coverbook.functions.ordering import ascending
from coverbook.operators import ordered_groups as ordered
from coverbook.operators import near_pairs
from coverbook.operators.components import connected_components
from coverbook.operators.dedupe import COPIES, collapse_copies, repeat_rows
from coverbook.operators.frames import small_table
from coverbook.operators.hot_groups import find_hot_groups, salted_join
from coverbook.operators.median import median_with_totals
from coverbook.operators.near_pairs import (
    MAX_COVERED_EDITS,
    letter_covers,
    similar_pairs,
)
from coverbook.operators.ordered_groups import OrderedGroups
from coverbook.operators.pairing import pair_up
from coverbook.operators.pairing import pair_up
from tests import brute_force
from tests.compare import as_tuples, assert_same_rows
from tests.stored import written_tables

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = [
        (
            rng.choice(["hot", None, f"cold{rng.randrange(150)}"]),
            rng.choice([None, 5, 5, rng.randrange(20)]),
            row_id,
            rng.randrange(100) if rng.random() < 0.03 else None,
        )
        for row_id in range(1500)
    ]
    return small_table(spark, rows, "key string, time int, id int, value int")


def test_sliced_scans_match_window_functions(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["time", "id"])
    factor = 1 + col("id") % 3 / 100
    scanned = groups.scan(
        before=ordered.previous("id", "value"),
        after=ordered.lead_struct("id"),
        first=ordered.running_first("value"),
        last=ordered.running_last("value"),
        last_before=ordered.last_before("value"),
        least=ordered.min_before("value"),
        product=ordered.running_product(factor),
        place=ordered.place(),
    ).scan(total=ordered.running_total("place"))

    window = Window.partitionBy("key").orderBy(*ascending(["time", "id"]))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "before": lag(struct("id", "value")).over(window),
            "after": lead(struct("id")).over(window),
            "first": first("value", ignorenulls=True).over(window),
            "last": last("value", ignorenulls=True).over(window),
            "last_before": last("value", ignorenulls=True).over(preceding_window),
            "least": F.min("value").over(preceding_window),
            "product": product(factor).over(window),
            "place": row_number().over(window),
        }
    ).withColumn("total", F.sum("place").over(window))
    assert groups.is_sliced
    assert_same_rows(scanned.rows().select(expected_df.columns), expected_df)


def test_hot_group_is_split_into_small_slices(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["time", "id"])
    max_slice_size = (
        groups.frame.groupBy(*groups.partition).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < skewed.filter("key = 'hot'").count() / 5


def test_uniform_keys_have_no_hot_groups(skewed):
    assert find_hot_groups(skewed, ["id"], lit(0)) is None


def test_rows_failing_predicate_form_singleton_groups(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["id"], where=isnotnull("key"))
    row_numbers_df = (
        groups.scan(place=ordered.place()).rows().filter("key IS NULL").select("place")
    )
    assert set(as_tuples(row_numbers_df)) == {(1,)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_rows = [("hot", 1), ("hot", 2), ("cold3", 3), (None, 4), ("absent", 5)]
    right_df = small_table(spark, right_rows, "key string, partner int")
    joined_df = salted_join(skewed, right_df, ["key"], how, ["id"])
    assert_same_rows(joined_df, skewed.join(right_df, "key", how))


def test_tiled_pairing_emits_each_pair_once(skewed):
    df = skewed.filter("id < 300")
    is_left = col("id") % 3 == 0
    pairs_df = pair_up(df, ["key"], col("id"), is_left, ~is_left, tile_side=7)
    left_df, right_df = (
        df.filter(side).select("key", "id") for side in (is_left, ~is_left)
    )
    assert_same_rows(pairs_df, left_df.join(right_df.toDF("key", "other"), "key"))


def test_repeat_rows_restores_collapsed_duplicates(skewed):
    df = skewed.select("key", "time")
    assert_same_rows(repeat_rows(collapse_copies(df), col(COPIES)).drop(COPIES), df)


def test_median_is_exact(skewed):
    df = skewed.select("key", (col("id") * col("id") % 401 / 4).alias("x"))
    values_by_key = {}
    for key, x in df.collect():
        values_by_key.setdefault(key, []).append(x)
    medians_df = median_with_totals(
        df, ["key"], "x", {"rows": count("*")}, at_most=1500
    )
    assert_same_rows(
        medians_df, [(key, len(xs), median(xs)) for key, xs in values_by_key.items()]
    )


def make_drifting_texts(rng: random.Random, mutation_rate: float) -> list[str]:
    """Generate gradually mutating strings so that one cluster leader spans several slices."""
    texts, chars = [], list("abcdefghij")
    for _ in range(600):
        if rng.random() < mutation_rate:
            chars[rng.randrange(10)] = rng.choice("klmnopqrst")
        texts.append("".join(chars))
    return texts


LEADER_SCENARIOS = {
    "one leader throughout": lambda rng: [
        f"abcdefghi{rng.randrange(99)}" for _ in range(600)
    ],
    "frequent breaks": lambda rng: rng.choices(
        ["abcd", "abce", "abxe", "zz", "", None], k=600
    ),
    "slow drift": lambda rng: make_drifting_texts(rng, 0.05),
    "fast drift": lambda rng: make_drifting_texts(rng, 0.5),
}


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(800, 1200)),
        (2000, 2001),
    ]
    actual = connected_components(
        small_table(spark, edges, "node bigint, other bigint")
    ).collect()
    nodes_by_component = {}
    for node, component in actual:
        nodes_by_component.setdefault(component, set()).add(node)
    expected = [set(range(300)), set(range(800, 1200)), {2000, 2001}]
    assert sorted(nodes_by_component.values(), key=min) == expected
    assert len(actual) == 702


@pytest.mark.parametrize("threshold", [90, 80])
def test_similar_pairs_match_brute_force_across_lengths(spark, threshold):
    rng = random.Random(11)
    alphabet = "abcdefghijklmnopqrstuvwxyzéЖ𝒳"
    texts = set()
    for length in [*range(3, 45), 47, 50, 53, 70, 120]:
        text = "".join(rng.choices(alphabet, k=length))
        texts.add(
            "".join({4: f"{c}3", 9: ""}.get(i % 10, c) for i, c in enumerate(text))
        )
        for _ in range(2 + length // 5):
            texts.add(text)
            index = rng.randrange(len(text))
            inserted = rng.choice(["", rng.choice(alphabet)])
            text = text[:index] + inserted + text[index + rng.randrange(2) :]
    all_pairs = combinations(sorted(texts), 2)
    scored_pairs = ((a, b, brute_force.subsequence_score(a, b)) for a, b in all_pairs)
    expected = {pair for pair in scored_pairs if pair[2] >= threshold}

    df = small_table(
        spark, [("g", text) for text in texts], "group string, text string"
    )
    assert_same_rows(
        similar_pairs(df, "text", "group", threshold).drop("group"), expected
    )


@pytest.mark.parametrize("edits", range(1, MAX_COVERED_EDITS + 1))
def test_edited_characters_are_subset_of_some_cover(edits):
    covers = [
        set(letters)
        for cover_edits, letters in letter_covers()
        if min(edits, 4) <= cover_edits <= edits
    ]
    rng = random.Random(edits)
    for _ in range(500):
        edited_chars = set(rng.sample("abcdefghijklmnopqrstuvwxyz0123456789", edits))
        assert any(edited_chars <= cover for cover in covers)


def test_shared_company_suffix_does_not_inflate_candidate_pairs(spark, monkeypatch):
    candidate_counts = []

    def pair_up_spy(signatures_df, keys, member):
        candidate_counts.append(
            pair_up(signatures_df, keys, member).filter("first < second").count()
        )
        return pair_up(signatures_df.limit(0), keys, member)

    monkeypatch.setattr(near_pairs, "pair_up", pair_up_spy)
    rng = random.Random(1)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    names = [
        ("g", "".join(rng.choices(alphabet, k=24)) + "privatelimited")
        for _ in range(2_000)
    ]
    similar_pairs(
        small_table(spark, names, "group string, text string"), "text", "group", 90
    )
    assert candidate_counts[0] < len(names)


def test_singleton_signatures_are_not_materialised(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14)) for _ in range(100)
    ]
    texts.append(texts[0] + "a")
    df = small_table(
        spark, [("g", text) for text in texts], "group string, text string"
    )
    with written_tables() as tables:
        pairs = as_tuples(similar_pairs(df, "text", "group", 90))
    assert pairs == [("g", texts[0], texts[-1], 97)]
    assert max(map(len, tables)) == len(texts)
