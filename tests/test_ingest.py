"""Tests for ingest job output and recovery. All file contents are synthetic."""

from datetime import datetime
from pathlib import Path

from pyspark.sql.types import StructType

from coverbook.plans.ingest import queries
from coverbook.plans.ingest.csv_drop import compute_control_totals, ingest_csv_folder
from tests.compare import as_tuples, assert_same_rows
from tests.workbooks import create_drop_folder

SAMPLE_DATETIME = datetime(2021, 3, 4)


def test_malformed_csv_records_are_quarantined(area, tmp_path):
    files = {
        "one/a.csv": b'name,age\r\n"two\nlines",1\r\n"",\r\nshort\r\n',
        "one/b.csv": b"name,age\nx,old\nx,1,extra\n",
        "two/a.csv": b"name,age\n",
        "stray.csv": b"name,age\nx,1\n",
    }
    schema = StructType.fromDDL("name string, age int")
    quarantine = area.table("log")
    for _ in range(2):
        tables = ingest_csv_folder(
            create_drop_folder(tmp_path, files), schema, area, quarantine
        )
    assert list(tables) == ["one", "two"] and tables["two"].read().isEmpty()
    assert_same_rows(tables["one"].read(), [("two\nlines", 1), ("", None)])
    quarantined = [
        (table, Path(file).name, text)
        for table, file, text in as_tuples(quarantine.read())
    ]
    expected = [
        ("one", "a.csv", "short"),
        ("one", "b.csv", "x,old"),
        ("one", "b.csv", "x,1,extra"),
    ]
    assert_same_rows(quarantined, expected)


def test_control_totals_match_expected_values(area, tmp_path):
    records = ["1,Ann,2021-03-04T00:00:00", ",Bob,", '"",Zoë X,', "x"]
    lines = ["policy_no,insured_name,loaded_at", *records]
    schema = StructType.fromDDL(
        "policy_no string, insured_name string, loaded_at timestamp_ntz"
    )
    folder = create_drop_folder(tmp_path, {"pr/a.csv": "\n".join(lines).encode()})
    quarantine = area.table("log")
    totals_df = compute_control_totals(
        ingest_csv_folder(folder, schema, area, quarantine), quarantine
    )
    assert_same_rows(totals_df, [("pr", 3, 1, 1, 1, 11, SAMPLE_DATETIME)])
