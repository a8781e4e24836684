"""Tests for the append job and its steps against brute-force reference implementations."""

from collections import Counter
from datetime import datetime
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import lit
from coverbook.operators.frames import small_table
from coverbook.plans.append import queries
from coverbook.plans.append.stacking import union_feeds
from tests import brute_force as loops
from tests.brute_force import KEY, NAME, select_columns
from tests.compare import assert_same_rows

RUN_TIME = datetime(2025, 2, 3)
CHASSIS_COLUMNS = ("feed", "row_id", KEY, "corrected_chassis_no", "chassis_similarity")


@pytest.fixture
def keyed(data_dir):
    return loops.with_vehicle_key(loops.history(data_dir))


def test_correct_names(spark, data_dir, keyed):
    columns = ("feed", "row_id", KEY, "corrected_name", "name_similarity")
    expected = select_columns(loops.correct_names(keyed), *columns)
    assert_same_rows(queries.correct_names(spark, data_dir), expected)


def test_correct_chassis(spark, data_dir, keyed):
    expected = select_columns(loops.correct_chassis(keyed, NAME), *CHASSIS_COLUMNS)
    assert_same_rows(queries.correct_chassis(spark, data_dir), expected)


def test_correct_chassis_neighbours(spark, data_dir, keyed):
    rows = loops.in_order(
        (r for r in keyed if r[KEY]), KEY, NAME, *loops.TERM_COLUMNS, "feed", "row_id"
    )
    runs = [list(run) for name, run in groupby(rows, key=lambda row: row[NAME]) if name]
    expected = [
        (
            row["feed"],
            row["row_id"],
            row[KEY],
            leader,
            loops.subsequence_score(leader, row[KEY]),
        )
        for run in runs
        for row, leader in zip(run, loops.assign_leaders([row[KEY] for row in run], 80))
        if leader != row[KEY]
    ]
    assert expected
    assert_same_rows(queries.correct_chassis_neighbours(spark, data_dir), expected)


def test_name_similarity_scores(spark, data_dir, keyed):
    name_changes = Counter(
        (previous_name, current_name)
        for policies in loops.vehicles(keyed)
        for previous_name, current_name in pairwise(row[NAME] for row in policies)
        if previous_name and current_name and previous_name != current_name
    )
    scorers = (loops.subsequence_score, loops.block_score, loops.edit_score)
    expected = [
        (*pair, n, *(score(*pair) for score in scorers))
        for pair, n in name_changes.items()
    ]
    assert_same_rows(queries.name_similarity_scores(spark, data_dir), expected)


def test_name_threshold_sweep(spark, data_dir, keyed):
    expected = []
    for threshold in (50, 60, 70, 80, 90):
        rows = loops.correct_names([row for row in keyed if row[KEY]], threshold)
        changed_keys = [row[KEY] for row in rows if row["corrected_name"] != row[NAME]]
        vehicle_name_pairs = {
            pair
            for pair in select_columns(rows, KEY, "corrected_name")
            if None not in pair
        }
        expected.append(
            (
                threshold,
                len(changed_keys),
                len(set(changed_keys)),
                len(vehicle_name_pairs),
            )
        )
    assert_same_rows(queries.name_threshold_sweep(spark, data_dir), expected)


def test_union_feeds_reconciles_types_without_duplicating_columns(spark):
    base_df = small_table(
        spark, [(12.0, "Apr 21", 1)], "code double, month string, only_here int"
    )
    pr_df = small_table(spark, [("May 21", "x")], "month_text string, code string")
    union_df = union_feeds(
        base_df, pr_df.withColumn("booked", lit(True)), names=("b", "p")
    )
    assert union_df.columns == ["feed", "code", "month_text", "file_source", "booked"]
    expected = [("base", "12", "Apr 21", "b", None), ("pr", "x", "May 21", "p", "true")]
    assert_same_rows(union_df, expected)
