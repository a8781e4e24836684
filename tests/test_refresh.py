"""Test that incremental jobs match a full rebuild despite interruptions and retries."""

from datetime import datetime

import pytest
from pyspark.sql.functions import pmod, struct, xxhash64

from coverbook.operators import hot_groups
from coverbook.plans.append.steps import DeduplicateByPolicyTerm
from coverbook.plans.refresh import queries
from coverbook.plans.refresh.appended import AppendStore
from coverbook.plans.refresh.register import CustomerRegister
from coverbook.plans.refresh.renewals import RenewalStore
from coverbook.plans.stage import AS_OF
from coverbook.sources.inputs import read_policy_book, read_history
from coverbook.sources.scratch import materialise
from coverbook.sources.versioned import BUCKET_BYTES_SETTING
from coverbook.sql_checks import load_sql_statements
from tests import brute_force as loops
from tests.brute_force import APPEND_COLUMNS
from tests.compare import as_tuples, assert_same_rows, run_sql

SINCE = datetime(2024, 1, 1)
SQL = load_sql_statements()


@pytest.fixture
def tiny_buckets(setting):
    """Lower the bucket size so that small tables use the partitioned layout of large ones."""
    setting(BUCKET_BYTES_SETTING, "4000")


def expected_append_rows_by_id(history_rows: list[dict]) -> dict:
    return {
        row[:2]: row
        for row in loops.select_columns(loops.append(history_rows)[0], *APPEND_COLUMNS)
    }


def test_append_refresh(spark, data_dir):
    rows = loops.history(data_dir)
    old = expected_append_rows_by_id(
        [r for r in rows if (r.get("policy_issue_date") or datetime.min) < SINCE]
    )
    new = expected_append_rows_by_id(rows)
    expected = [
        (
            *key,
            "inserted" if key not in old else "updated" if key in new else "deleted",
            *row[-2:],
        )
        for key, row in (old | new).items()
        if old.get(key) != new.get(key)
    ]
    assert len({row[2] for row in expected}) == 3
    assert_same_rows(queries.append_refresh(spark, data_dir), expected)


def test_incremental_loads_match_full_append(
    spark, awkward_dir, area, stop_before, setting
):
    setting(BUCKET_BYTES_SETTING, "30000")
    feeds = read_history(spark, awkward_dir)
    store = AppendStore(area)

    def get_batch(index: int):
        return [feed_df.filter(pmod("row_id", 3) == index) for feed_df in feeds]

    store.rebuild(*get_batch(0))
    store.add(*get_batch(1), "second")
    with stop_before("append_ledger"):
        store.add(*get_batch(2), "third")
    store.add(*get_batch(2), "third")
    store.add(*get_batch(2), "third again")
    expected = expected_append_rows_by_id(loops.history(awkward_dir)).values()
    assert_same_rows(store.appended.read().select(*APPEND_COLUMNS), expected)
    assert store.changes.read().filter("load = 'third again'").isEmpty()

    store.ledger.compact()
    ledger_df = store.ledger.read()
    step = DeduplicateByPolicyTerm()
    lookup_df = materialise(
        ledger_df.filter(step.members()).orderBy(*step.keys).limit(1)
    )
    members_df = store.stored_members(step, lookup_df)
    assert not members_df.isEmpty() and set(ledger_df.inputFiles()) - set(
        members_df.inputFiles()
    )


@pytest.mark.usefixtures("tiny_buckets")
def test_interrupted_renewal_merge_preserves_previous_state(
    spark, awkward_dir, area, stop_before
):
    policies_df = read_policy_book(spark, awkward_dir)
    store = RenewalStore(area, AS_OF)
    batch_df = policies_df.filter("row_id % 2 = 0")
    store.rebuild(policies_df.filter("row_id % 2 != 0"))
    old_state = as_tuples(store.renewals.read())
    with stop_before("renewals"):
        store.add(batch_df, "even")
    assert_same_rows(store.renewals.read(), old_state)

    for label in ("even", "even", "even again"):
        store.add(batch_df, label)
    columns = ["row_id", "renewed_flag", "initial_policy_no"]
    expected = run_sql(SQL["renewal_chains"], awkward_dir).select(columns)
    assert_same_rows(store.renewals.read().select(columns), expected)
    assert (
        store.changes.read().filter("change_type = 'inserted'").count()
        == batch_df.count()
    )


def test_customer_ids_are_stable_across_loads(spark, awkward_dir, area, stop_before):
    policies_df = read_policy_book(spark, awkward_dir)
    register = CustomerRegister(area)
    with stop_before("customer_register", label="2024"):
        register.enter(policies_df)
    assigned_ids = {row[:2] for row in as_tuples(register.table.read())}
    for _ in range(2):
        CustomerRegister(area).enter(policies_df)
    assert assigned_ids and assigned_ids < {
        row[:2] for row in as_tuples(register.table.read())
    }
    assert_same_rows(
        register.table.read(), run_sql(SQL["stable_customer_ids"], awkward_dir)
    )


def test_late_arriving_rows_for_loaded_year_are_registered(spark, awkward_dir, area):
    policies_df = read_policy_book(spark, awkward_dir)
    register = CustomerRegister(area)
    register.enter(policies_df.filter("row_id % 9 = 0"))
    assigned_ids = {row[:2] for row in as_tuples(register.table.read())}
    register.enter(policies_df)
    final_rows = as_tuples(register.table.read())
    assert assigned_ids < {row[:2] for row in final_rows}
    assert sorted(int(row[1]) - 1_000_001 for row in final_rows) == list(
        range(len(final_rows))
    )
    expected = run_sql(SQL["stable_customer_ids"], awkward_dir).drop_columns(
        "customer_id"
    )
    assert_same_rows(register.table.read().drop("customer_id"), expected)


@pytest.mark.usefixtures("tiny_slices")
def test_large_load_prunes_unaffected_groups_before_shuffle(spark, monkeypatch):
    join_input_counts = []
    original_join = hot_groups.salted_join

    def salted_join_spy(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(hot_groups, "salted_join", salted_join_spy)
    stored_df = spark.range(20_000)
    batch_df = spark.range(0, 20_000, 100)
    assert_same_rows(
        hot_groups.in_groups_of(stored_df, batch_df, struct("id"), ["id"]), batch_df
    )
    assert join_input_counts[0] < 1_000


@pytest.mark.usefixtures("tiny_buckets")
def test_materialised_view_of_large_table_is_written_once(spark, area):
    source, view = (area.table(name, key=["id"]) for name in ("source", "view"))
    source.replace(spark.range(2_000).withColumn("value", xxhash64("id")))
    view.replace_from(source, lambda df: df.filter("id % 2 = 0"))
    assert len(view.labels()) == 1
    assert_same_rows(view.read(), source.read().filter("id % 2 = 0"))
    matched_df = view.read_matching(spark.range(6, 7), ["id"])
    assert matched_df.count() == 1 and len(matched_df.inputFiles()) < len(
        view.read().inputFiles()
    )
