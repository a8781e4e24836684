"""End-to-end CLI tests, from Excel files to SQL views. All policies are synthetic."""

from datetime import date, datetime

from coverbook.cli import main
from coverbook.sources.inputs import read_table
from tests.compare import assert_same_rows
from tests.workbooks import create_drop_folder, build_workbook

VEHICLE_HEADERS = [
    "Reg No",
    "Chassis Number",
    "Engine Number",
    "Model Name",
    "Location",
    "Month",
]
TERM_HEADERS = ["Insured Name", "Policy Start Date", "Policy End Date"]
BASE_SHEET = [
    ["Policy No.", "Total Premium Payable", *TERM_HEADERS, *VEHICLE_HEADERS],
    [101, 5900, "Marlowe Tindra", datetime(2023, 4, 1), datetime(2024, 3, 31)]
    + ["AB-01-X-1", "CH1234567890", "EN555", "Alto", "East", "Apr'23"],
    [None, 0],
]
PR_SHEET = [
    [
        "Policy Number",
        "Net Premium",
        "Policy Issue Date",
        *TERM_HEADERS,
        *VEHICLE_HEADERS,
    ],
    ["'202", 5000, datetime(2024, 3, 30), "MARLOW TINDRA", "04/01/2024", "31/03/2025"]
    + ["AB 01 X 1", "CH12345", "EN555", "Alto K10", "East", datetime(2024, 4, 1)],
]
OUTPUT_COLUMNS = (
    "policy_no, corrected_name, corrected_chassis_no, renewed_flag, formatted_month"
)
EXPECTED = [
    ("101", "marlowetindra", "ch1234567890_en555", 1, "2023-04-01"),
    ("202", "marlowetindra", "ch1234567890_en555", 2, "2024-04-01"),
]


def test_builds_final_table_from_workbooks(spark, tmp_path):
    def run(command: str) -> int:
        return main([arg.replace("~", str(tmp_path)) for arg in command.split()])

    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "feeds.xlsx").write_bytes(
        build_workbook({"Base": BASE_SHEET, "PR": PR_SHEET})
    )
    assert run("ingest-xlsx ~/drop ~/stage") == 0

    feeds = "~/stage/feeds_base ~/stage/feeds_pr"
    assert run(f"warehouse {feeds} ~/at_once --as-of 2025-01-01 --database motor") == 0
    assert_same_rows(
        spark.sql(f"SELECT {OUTPUT_COLUMNS} FROM motor.final_policies"), EXPECTED
    )
    assert spark.table("motor_log.removed_base").count() == 1

    for feed in ("base", "pr"):
        assert (
            run(f"cleanse --feed {feed} ~/stage/feeds_{feed} ~/{feed} ~/{feed}_log")
            == 0
        )
    assert run("merge ~/base ~/pr ~/by_steps --only append") == 0
    assert (
        run("renewals ~/by_steps/tables/appended_policies ~/final --as-of 2025-01-01")
        == 0
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/final").select(OUTPUT_COLUMNS.split(", ")),
        EXPECTED,
    )

    assert run("cleanse --feed pr ~/stage/feeds_base ~/refused ~/refused_log") == 1


def test_builds_views_and_history_from_drop_folder(spark, tmp_path):
    files = {
        "base.xlsx": build_workbook({"S": BASE_SHEET}),
        "pr.xlsx": build_workbook({"S": PR_SHEET}),
    }
    drop_folder = create_drop_folder(tmp_path, files)
    as_of = ["--as-of", "2025-01-01"]
    assert (
        main(
            [
                "workbooks",
                drop_folder,
                str(tmp_path / "out"),
                "--database",
                "dropped",
                *as_of,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.sql(f"SELECT {OUTPUT_COLUMNS} FROM dropped.final_policies"), EXPECTED
    )

    spark.sql(
        "CREATE VIEW dropped.book AS SELECT * EXCEPT (row_id), bigint(policy_no) AS row_id, "
        "policy_start_date + INTERVAL 40 DAYS AS loaded_at FROM dropped.final_policies"
    )
    assert main(["history", "dropped.book", str(tmp_path / "history"), *as_of]) == 0
    first_seen_on = date(2023, 6, 1)
    expired_on = date(2024, 4, 1)
    renewal_seen_on = date(2024, 6, 1)
    intervals = [
        (first_seen_on, expired_on, 2),
        (expired_on, renewal_seen_on, 0),
        (renewal_seen_on, None, 1),
    ]
    expected = [
        *((101, *interval) for interval in intervals),
        (202, renewal_seen_on, None, 2),
    ]
    assert_same_rows(read_table(spark, f"{tmp_path}/history"), expected)


def test_query_writes_result_to_target_table(spark, awkward_dir, tmp_path):
    assert (
        main(
            ["query", "renewal_summary", awkward_dir, "--target", str(tmp_path / "out")]
        )
        == 0
    )
    assert "branch_share" in read_table(spark, str(tmp_path / "out")).columns
