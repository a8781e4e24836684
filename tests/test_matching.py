"""Test clusters and fuzzy pairs against brute force, and learned matching against ground truth."""

import random
import string
from collections import Counter
from itertools import combinations
from coverbook.operators.frames import small_table
from coverbook.plans.matching import queries
from coverbook.plans.matching.learned import match_customers
from tests import brute_force as loops
from tests.brute_force import NAME
from tests.compare import as_tuples, assert_same_rows, read_rows
from tests.stored import written_tables

CHASSIS = "cleaned_chassis_no"


def test_vehicle_clusters(spark, data_dir):
    rows = loops.history(data_dir)
    rows_by_identifier = {}
    for row in rows:
        for column in ("cleaned_veh_reg_no", CHASSIS, "cleaned_engine_no"):
            if len(row[column] or "") >= 8:
                rows_by_identifier.setdefault((column, row[column]), []).append(row)
    valid_groups = [
        group
        for group in rows_by_identifier.values()
        if len({r[NAME] for r in group} - {None}) <= 10
    ]
    clusters = loops.connected_components(
        loops.select_columns(rows, "feed", "row_id"),
        (loops.select_columns(group, "feed", "row_id") for group in valid_groups),
    )
    expected = [
        (*row, *min(cluster), len(cluster)) for row, cluster in clusters.items()
    ]
    assert_same_rows(queries.vehicle_clusters(spark, data_dir), expected)


def test_customer_identity_closure(spark, data_dir):
    policy_counts = Counter()
    customers_by_match_key = {}
    for row in read_rows(data_dir, "policy_book"):
        name = row["corrected_name"]
        chassis = row["corrected_chassis_no"]
        if name is not None:
            customer = f"{name}_{row['cleaned_new_branch_name'] or ''}"
            policy_counts[customer] += 1
            for match_value in {name, row["policy_start_date"]} - {None}:
                if len(chassis or "") >= 10:
                    customers_by_match_key.setdefault(
                        (chassis, match_value), set()
                    ).add(customer)
    expected = [
        (
            customer,
            min(component),
            len(component),
            sum(policy_counts[member] for member in component),
        )
        for customer, component in loops.connected_components(
            policy_counts, customers_by_match_key.values()
        ).items()
    ]
    assert_same_rows(queries.customer_identity_closure(spark, data_dir), expected)


def is_within_one_edit(a: str, b: str) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] in (b, b[1:]) or a == b[1:] or a[1::-1] + a[2:] == b


def test_chassis_typo_pairs(spark, data_dir):
    names = {}
    for row in loops.history(data_dir):
        if len(row[CHASSIS] or "") >= 10:
            names.setdefault(row[CHASSIS], []).append(row[NAME])
    expected = [
        (a, b, len(names[a]), len(names[b]), any(set(names[a]) & set(names[b])))
        for a, b in combinations(sorted(names), 2)
        if is_within_one_edit(a, b)
    ]
    assert expected
    assert_same_rows(queries.chassis_typo_pairs(spark, data_dir), expected)


def make_labelled_policies(rng: random.Random) -> tuple[list[tuple], list[int]]:
    """Generate policies with typos, resold vehicles and companies, plus their true customer IDs."""
    syllables = [a + b for a in "bdghklmnprstv" for b in ("a", "el", "i", "or")]

    def make_identifier(length: int) -> str:
        return "".join(rng.choices(string.ascii_lowercase + string.digits, k=length))

    def add_typo(text: str, probability: float) -> str:
        index = rng.randrange(len(text))
        edited_tail = (
            rng.choice(["", rng.choice("aeixyz")])
            + text[index + rng.choice([1, 1, 2]) :]
        )
        return text[:index] + edited_tail if rng.random() < probability else text

    suffixes = ["logisticsprivatelimited"] * 60 + [""] * 440
    names = ("".join(rng.choices(syllables, k=5)) + suffix for suffix in suffixes)
    customers = [(name, f"b{rng.randrange(12)}") for name in names]
    rows, true_ids = [], []
    for _ in range(800):
        registration = make_identifier(10)
        chassis = make_identifier(17)
        engine = make_identifier(11)
        owner = 0 if rng.random() < 0.1 else rng.randrange(len(customers))
        for year in range(rng.randint(1, 6)):
            owner = rng.randrange(len(customers)) if rng.random() < 0.08 else owner
            name, branch = customers[owner]
            branch = f"b{rng.randrange(12)}" if rng.random() < 0.04 else branch
            vehicle_ids = (
                registration if year else "new",
                add_typo(chassis, 0.1),
                add_typo(engine, 0.1),
            )
            rows.append(("base", len(rows), add_typo(name, 0.2), *vehicle_ids, branch))
            true_ids.append(owner)
    return rows, true_ids


def test_learned_matching_recovers_true_customers(spark):
    rows, true_ids = make_labelled_policies(random.Random(4))
    # Consecutive names differ by one character, but the first and last have none in common.
    chained_names = [
        "ABCDEFGHIJKLMNOP"[:step] + "abcdefghijklmnop"[step:] for step in range(17)
    ]
    chain_rows = [
        ("pr", 2 + n, name, None, None, None, "b0")
        for n, name in enumerate(chained_names)
    ]
    unnamed_rows = [
        ("pr", 0, None, *rows[0][3:]),
        ("pr", 1, "", None, None, None, None),
    ]
    schema = (
        f"feed string, row_id bigint, {NAME} string, cleaned_veh_reg_no string, {CHASSIS} string,"
        "cleaned_engine_no string, cleaned_new_branch_name string"
    )
    matched = sorted(
        match_customers(
            small_table(spark, rows + unnamed_rows + chain_rows, schema)
        ).collect()
    )
    predicted_ids = [row.customer_row_id for row in matched]
    *unnamed_ids, chain_start_id = predicted_ids[len(rows) : len(rows) + 3]
    assert unnamed_ids == [None, None] and chain_start_id != predicted_ids[-1]
    predicted_ids = predicted_ids[: len(rows)]

    def bcubed_score(labels: list, groups: list) -> float:
        """Return the fraction of each row's group that shares its label, averaged over all rows."""
        overlaps = Counter(zip(labels, groups))
        sizes = Counter(groups)
        return sum(n * n / sizes[group] for (_, group), n in overlaps.items()) / len(
            rows
        )

    name_branch_keys = [(row[2], row[6]) for row in rows]
    assert bcubed_score(true_ids, groups=predicted_ids) > 0.98
    assert (
        bcubed_score(predicted_ids, groups=true_ids)
        > 0.95
        > 0.75
        > bcubed_score(name_branch_keys, groups=true_ids)
    )


def test_learned_matching_preserves_all_policies(spark, data_dir):
    matched = queries.learned_customer_matching(spark, data_dir).collect()
    all_policies = loops.select_columns(loops.history(data_dir), "feed", "row_id", NAME)
    assert_same_rows([row[:3] for row in matched], all_policies)
    rows_by_customer = {}
    for row in matched:
        assert (row.customer_name is None) == (not row[NAME])
        rows_by_customer.setdefault(row[3:], []).append(row)
    for (feed, row_id, name, policy_count), members in rows_by_customer.items():
        if name is not None:
            assert (feed, row_id) == min(members)[:2] and policy_count == len(members)
            name_counts = Counter(member[NAME] for member in members)
            assert name_counts[name] == max(name_counts.values())


def test_resold_vehicle_has_low_match_probability(spark, sample_dir):
    weights = as_tuples(queries.customer_match_weights(spark, sample_dir))
    match_probs = {row[:5]: row[-1] for row in weights}
    assert match_probs[9, 2, 2, 2, 2] > 0.9 and match_probs[10, 0, 0, 0, 2] > 0.9
    assert match_probs[3, 2, 2, 2, 0] < 0.1
    assert all(prob < 0.1 for pattern, prob in match_probs.items() if pattern[0] <= 4)


def count_record_tables(query, spark, data_dir: str) -> int:
    """Count the tables written by a query that contain record attribute columns."""
    with written_tables() as tables:
        query(spark, data_dir)
    return sum(CHASSIS in str(table.schema.types) for table in tables)


def test_candidate_generation_does_not_materialise_record_attributes(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert count_record_tables(queries.customer_match_weights, spark, data_dir) == 2


def test_cluster_verification_does_not_materialise_record_attributes(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert count_record_tables(queries.learned_customer_matching, spark, data_dir) == 2
