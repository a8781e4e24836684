"""Tests for versioned tables, scratch storage and file formats. All file contents are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnotnull, raise_error

from coverbook.errors import SharedFolderError, TableNotFoundError
from coverbook.operators.frames import small_table
from coverbook.sources import scratch, versioned
from coverbook.sources.csv_files import FILE_PATH, MALFORMED, read_csv, write_csv
from coverbook.sources.inputs import read_input, read_table
from coverbook.sources.versioned import Table
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *values: small_table(spark, values, "key string, value int")


def test_table_without_committed_version_does_not_exist(area, rows):
    table = area.table("t")
    table.draft(rows(("a", 1)))
    assert not table.exists() and area.table_names() == []
    with pytest.raises(TableNotFoundError):
        table.read()


def test_failed_write_preserves_previous_version(spark, area, rows):
    table = area.table("t")
    table.replace(rows(("a", 1)), "first")
    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().withColumn("value", raise_error("lost").cast("int")), "second"
        )
    reopened = Table(spark, table.path)
    assert reopened.is_from("first")
    reopened.replace(reopened.read().withColumn("value", col("value") + 1), "second")
    assert_same_rows(table.read(), [("a", 2)])


def test_append_and_merge_are_idempotent_per_label(area, rows):
    append_table = area.table("appended")
    merge_table = area.table("merged", key=["key"])
    for label, value in [("one", 1), ("two", 2), ("two", 3), ("one", 4)]:
        append_table.append(rows(("a", value)), label)
        merge_table.merge(rows(("a", value)), label)
    assert_same_rows(append_table.read(), [("a", 1), ("a", 2)])
    assert_same_rows(merge_table.read(), [("a", 2)])


def test_merge_upserts_deletes_and_compacts(area, rows, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PENDING", 3)
    table = area.table("t", key=["key"])
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), (None, 1), ("d", 1)))
    table.merge(rows(("a", 3), (None, 2)), deleted=rows(("b", 0)))
    table.merge(rows(("c", 1), ("c", 2)), deleted=rows(("a", 0)))
    assert_same_rows(table.read(), [(None, 2), ("c", 1), ("c", 2), ("d", 1)])
    assert_same_rows(
        table.read_matching(rows(("x", 1)), ["value"]), [("c", 1), ("d", 1)]
    )

    table.merge(rows(("b", 5)))
    assert len(table.current_folders()) == 1
    assert_same_rows(table.read(), [(None, 2), ("b", 5), ("c", 1), ("c", 2), ("d", 1)])


def test_special_table_names_cannot_escape_area_directory(area, rows):
    names = ["../up", "..", "_hidden", "a b.c", "[x]*{y}", "100%", "c:d", "Ünï"]
    for value, name in enumerate(names):
        area.table(name).replace(rows((name, value)), label=name)
    assert area.table_names() == sorted(names)
    for value, name in enumerate(names):
        assert Path(area.table(name).path).resolve().parent == Path(area.path).resolve()
        assert_same_rows(area.table(name).read(), [(name, value)])
        assert area.table(name).is_from(name)


def test_scratch_scope_removes_only_its_own_directories(spark, rows):
    unscoped_df = scratch.materialise(rows(("a", 1)))
    with scratch.scratch_scope():
        scoped_dir = Path(scratch.create_scratch_dir(spark))
        assert scoped_dir.is_dir() and scoped_dir.parent == Path(
            scratch.get_shared_dir(spark)
        )
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 1


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SharedFolderError):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={scratch.SHARED_DIR_CONF_KEY: "/shared"}, sparkContext=context
    )
    assert scratch.get_shared_dir(configured_session) == "/shared"


def test_csv_round_trip_is_lossless(spark, data_dir, tmp_path):
    feed_df = read_input(spark, data_dir, "stage_pr")
    write_csv(feed_df, str(tmp_path / "out"))
    parsed_df = scratch.materialise(
        read_csv(spark, str(tmp_path / "out"), feed_df.schema)
    )
    assert parsed_df.filter(isnotnull(MALFORMED)).isEmpty()
    assert_same_rows(parsed_df.drop(MALFORMED, FILE_PATH), feed_df)
