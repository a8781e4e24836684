"""Test the reports against hand-calculated results for six synthetic policies.

Ann renews twice and changes branch. Bob lapses and returns with another vehicle. Cy insures Bob's
first vehicle ten days before Bob's cover ends.
"""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from coverbook.sources.inputs import POLICY_BOOK_SCHEMA
from tests import awkward_tables
from tests.compare import assert_same_rows

day = datetime.fromisoformat

COLUMNS = (
    """row_id policy_no corrected_name corrected_chassis_no cleaned_new_branch_name
    new_vertical policy_start_date policy_end_date total_premium_payable""".split()
)
BOOK = [
    (
        1,
        "P1",
        "ann",
        "v1",
        "east",
        "agent",
        day("2022-02-01"),
        day("2023-01-31"),
        100.0,
    ),
    (2, "P2", "ann", "v1", "east", "web", day("2023-02-01"), day("2024-01-31"), 120.0),
    (3, "P3", "ann", "v1", "west", "web", day("2024-02-03"), day("2025-02-02"), 90.0),
    (
        4,
        "P4",
        "bob",
        "v2",
        "east",
        "agent",
        day("2020-05-01"),
        day("2021-04-30"),
        200.0,
    ),
    (
        5,
        "P5",
        "bob",
        "v3",
        "east",
        "agent",
        day("2023-05-10"),
        day("2024-05-09"),
        300.0,
    ),
    (6, "P6", "cy", "v2", "east", "web", day("2021-04-20"), day("2022-04-19"), 50.0),
]
EXPECTED = {
    "renewal_summary": [
        ("east", 0, 3, 550.0, 0.6),
        ("east", 1, 2, 220.0, 0.4),
        ("west", 2, 1, 90.0, 1.0),
    ],
    "renewal_chain_summary": [
        (1, "P1", "P3", day("2022-02-01"), day("2025-02-02"), 3, 310.0, True),
        (4, "P4", "P4", day("2020-05-01"), day("2021-04-30"), 1, 200.0, False),
        (5, "P5", "P5", day("2023-05-10"), day("2024-05-09"), 1, 300.0, False),
        (6, "P6", "P6", day("2021-04-20"), day("2022-04-19"), 1, 50.0, False),
    ],
    "renewals_due": [(3, "west", "P3", 32, 2, 1)],
    "lapse_winback": [(4, 5, 740, False), (5, None, None, None), (6, None, None, None)],
    "renewal_premium_change": [
        (2023, "car", 1, 1, 100.0, 120.0, 1.2),
        (2024, "car", 1, 0, 120.0, 90.0, 0.75),
    ],
    "renewal_channel_moves": [("agent", "web", 1, 0, 1.0), ("web", "web", 1, 1, 1.0)],
    "chain_survival": [
        ("car", 1, 1, 0, 3, 0.25),
        ("car", 2, 1, 0, 0, 0.25),
        ("car", 3, 0, 1, 0, 0.25),
    ],
    "vehicle_owner_history": [
        ("v1", 1, "ann", None, day("2022-02-01"), None, 3),
        ("v2", 1, "bob", None, day("2020-05-01"), day("2021-04-20"), 1),
        ("v2", 2, "cy", "bob", day("2021-04-20"), None, 1),
        ("v3", 1, "bob", None, day("2023-05-10"), None, 1),
    ],
    "overlapping_cover": [(6, "v2", 4, 10, False)],
    "new_customer_mix": [
        ("east", 2020, 1, 0, 0, 1, 200.0, 200.0),
        ("east", 2021, 1, 0, 0, 1, 50.0, 50.0),
        ("east", 2022, 1, 0, 0, 1, 100.0, 100.0),
        ("east", 2023, 0, 1, 1, 2, 420.0, 0.0),
        ("west", 2024, 1, 0, 0, 1, 90.0, 90.0),
    ],
    "top_customers_by_branch": [
        ("east", 1, "bob", 2, 500.0, 500 / 770, 500 / 770),
        ("east", 2, "ann", 2, 220.0, 220 / 770, 720 / 770),
        ("east", 3, "cy", 1, 50.0, 50 / 770, 1.0),
        ("west", 1, "ann", 1, 90.0, 1.0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def book_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("by_hand")
    rows = [{"product_name_2": "car", **dict(zip(COLUMNS, row))} for row in BOOK]
    pq.write_table(
        awkward_tables.table(rows, POLICY_BOOK_SCHEMA), folder / "policy_book.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(result_of, book_dir, name):
    assert_same_rows(result_of(name, book_dir), EXPECTED[name])
