"""Small edge-case input tables with many nulls, ties, malformed values and skewed keys.

All values are synthetic, and many are deliberately corrupt.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coverbook.sources.inputs import DECLARED_SCHEMAS
from tests.workbooks import build_workbook

NUM_ROWS = 420

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_NAMES = [
    "marlowetindra",
    "oskarvellune",
    "ishaporrin",
    "ab",
    "a",
    "a0",
    "zoë𝒳",
    "zoë\uffff",
    "",
]
_FLEET_NAME = "northgatefleetltd"
_AMOUNTS = [
    None,
    0.0,
    -5.0,
    float("nan"),
    float("inf"),
    100.0,
    100.004,
    250.5,
    1200.25,
    99999.0,
]
_INVALID_AMOUNTS = [
    "",
    "nan",
    "inf",
    "1,200",
    "12d",
    "1e999",
    "0x1A",
    "-3",
    "0",
    ".",
    "１２",
    "1 2",
]
_EDGE_CASE_AMOUNTS = ["+7.", ".5", "1E3", "\t250.50\n", "0012"]
_INVALID_DATES = [
    *(
        "",
        "2021-02-30",
        "2021-2-3",
        "13/13/2021",
        "01/02-2021",
        "2021-01-01T00:00:00",
        "44197",
    ),
    *(
        "2021-01-01 24:00:00",
        "2021-01-01 23:59:60",
        "0000-01-01",
        "\xa02021-01-01",
        "today",
    ),
]
_DATE_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%m-%d-%Y",
    "%d-%m-%Y",
]
_MONTHS = [
    *(
        "Apr'21",
        " apr 21 ",
        "DEC-2020",
        "Jan'69",
        "Feb 68",
        "2021-04-17",
        "2021-05-02 10:00:00",
    ),
    *("Apr-21", "April 21", "Abc 21", "2021-13-01", "04/01/2021", "", None),
]


def table(rows: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Missing columns are null."""
    fields = [column.split() for column in schema.split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def write_all_tables(output_dir: Path, seed: int) -> None:
    generator = _RandomDataGenerator(seed)
    base_rows = [generator.cleansed(row_id) for row_id in generator.ids()]
    tables = {
        "stage_base": generator.with_copies(
            [generator.staged() for _ in range(NUM_ROWS)]
        ),
        "stage_pr": generator.with_copies(
            [generator.staged() for _ in range(NUM_ROWS)]
        ),
        "history_base": base_rows,
        "history_pr": [
            generator.cleansed_pr(row_id, base_rows) for row_id in generator.ids()
        ],
        "policy_book": [generator.booked(row_id) for row_id in generator.ids()],
    }
    for name, rows in tables.items():
        pq.write_table(
            table(rows, DECLARED_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    for name, arrow_table in generator.workbook_tables().items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")


class _RandomDataGenerator(random.Random):
    def ids(self) -> list[int]:
        return self.sample(range(-50, 3 * NUM_ROWS), NUM_ROWS)

    def mostly(self, default, *alternatives, chance: float = 0.12):
        return (
            self.choice(alternatives or [None]) if self.random() < chance else default
        )

    def typo(self, text: str, chance: float = 0.3) -> str:
        while text and self.random() < chance:
            pos = self.randrange(len(text))
            char = self.choice("abn019")
            edits = [text[pos + 1 :], char + text[pos:], char + text[pos + 1 :]]
            text = text[:pos] + self.choice(
                [*edits, text[pos : pos + 2][::-1] + text[pos + 2 :]]
            )
        return text

    def name(self) -> str | None:
        return self.mostly(
            self.typo(self.mostly(_FLEET_NAME, *_NAMES, chance=0.45), 0.25)
        )

    def term(self) -> tuple[datetime, datetime]:
        month_day = self.mostly((1, 1), (11, 4), (2, 13), (7, 1), chance=0.3)
        start = datetime(self.randint(2018, 2025), *month_day)
        end = start.replace(year=start.year + 1) - timedelta(
            self.choice([0, 1, 1, 5, 6])
        )
        hour = timedelta(hours=1)
        second = timedelta(seconds=1)
        edge_case_ends = [
            start,
            start - hour,
            end + hour,
            end - second,
            start + timedelta(330),
        ]
        edge_case_ends += [
            start + timedelta(330) - second,
            start + timedelta(185),
            datetime(2099, 12, 31),
        ]
        return self.mostly(start, start + hour), self.mostly(
            end, *edge_case_ends, chance=0.25
        )

    def arrival(self) -> datetime:
        boundaries = [
            datetime(2024, 1, 1),
            datetime(2024, 10, 1),
            datetime(2024, 1, 31),
        ]
        return self.mostly(
            datetime(2022, 6, 1) + timedelta(self.uniform(0, 1000)), *boundaries
        )

    def written(self, date: datetime) -> str | None:
        text = date.strftime(self.mostly(_DATE_FORMATS[0], *_DATE_FORMATS, chance=0.4))
        return self.mostly(
            self.mostly(text, f" {text}\r\n"), None, *_INVALID_DATES, chance=0.08
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=40) + [rows[0]] * 60 + [rows[1]] * 60
        return self.sample(rows, len(rows))

    def staged(self) -> dict:
        """Generate a raw row with the columns of both staging feeds."""
        is_hot_key = self.random() < 0.35
        start, end = (
            (datetime(2021, 3, 1), datetime(2022, 3, 1)) if is_hot_key else self.term()
        )
        policy_no = "007" if is_hot_key else str(self.randrange(25))
        policy_no = self.mostly(
            policy_no,
            None,
            "",
            f"''{policy_no}\t",
            f"' {policy_no}",
            "٣",
            f"{policy_no}.0",
        )
        premium = self.mostly(self.choice(["100", "250.5"]), *_EDGE_CASE_AMOUNTS)
        premium = self.mostly(premium, None, *_INVALID_AMOUNTS)
        chassis, engine = (
            self.mostly(self.typo(text), None, " / ") for text in ("CH-12", "EN 7")
        )
        registration = self.mostly(self.typo("AB-01"))
        model = self.mostly("Alto K10", None, "ALTO")
        edge_case_names = [None, "", ' Ann "Q", Lee ', "Two\nLines", "a\r\nb\rc"]
        edge_case_names += ["İ\N{KELVIN SIGN} \\", '"', "#1\\n"]
        return {
            **dict.fromkeys(["policy_number", "policy_no"], policy_no),
            **dict.fromkeys(["total_premium_payable", "net_premium"], premium),
            **dict.fromkeys(["chassis_number", "chassis_no"], chassis),
            **dict.fromkeys(["enginenumber", "engine_number"], engine),
            **dict.fromkeys(["reg_no", "veh_reg_no"], registration),
            **dict.fromkeys(["model_name", "model"], model),
            "insured_name": self.mostly(self.name(), *edge_case_names, chance=0.3),
            "new_branch_name__2": self.choice([None, "", "East", "EAST ", "West"]),
            "office_name": self.choice([None, "East", "Hub"]),
            "age": self.choice([None, 1.0, float("nan")]),
            "nop": self.mostly(1.0, None, 0.0, 2.0, float("nan")),
            "policy_issue_date": self.written(start - timedelta(self.randrange(3))),
            "policy_start_date": self.written(start),
            "policy_end_date": self.written(end),
            "month_text": self.choice(_MONTHS),
            "loaded_at": self.arrival(),
        }

    def cleansed(self, row_id: int) -> dict:
        vehicle_id = self.mostly(self.randrange(60), 0, chance=0.3)
        serial = f"{vehicle_id**5 * 7919 % 10**6:06d}"
        start, end = self.mostly(self.term(), (datetime(2020, 1, 1),) * 2, chance=0.4)
        placeholders = [None, "", "new", "none", "nan", "appliedfor"]
        return {
            "row_id": row_id,
            "policy_no": self.mostly(
                self.mostly(str(self.randrange(40)), "7", chance=0.5), None, ""
            ),
            "cleaned_insured_name": self.name(),
            "cleaned_veh_reg_no": self.mostly(f"ab{serial}", *placeholders, chance=0.3),
            "cleaned_chassis_no": self.mostly(
                self.typo(f"mach{serial}x", 0.2), None, "", "na"
            ),
            "cleaned_engine_no": self.mostly(
                self.typo(f"en{serial[::-1]}", 0.1), None, ""
            ),
            "cleaned_model": self.choice([None, "", "alto", "altok10", "altolxi"]),
            "cleaned_new_branch_name": self.mostly(
                "east", None, "", "west", chance=0.4
            ),
            "policy_start_date": self.mostly(start),
            "policy_end_date": self.mostly(end),
            "month_text": self.choice(_MONTHS),
            "total_premium_payable": self.choice(_AMOUNTS),
            "file_source": self.mostly("base_21"),
            "booked": self.mostly("Yes"),
        }

    def cleansed_pr(self, row_id: int, base_rows: list[dict]) -> dict:
        row = self.mostly(self.cleansed(row_id), *base_rows, chance=0.3) | {
            "row_id": row_id
        }
        start, end = self.term()
        return row | {
            "policy_no": row["policy_no"] or "3",
            "policy_start_date": row["policy_start_date"] or start,
            "policy_end_date": row["policy_end_date"] or end,
            "policy_issue_date": self.mostly(self.arrival()),
            "total_premium_payable": self.choice(_AMOUNTS[1:]),
            "net_premium": self.choice(_AMOUNTS[1:]),
        }

    def booked(self, row_id: int) -> dict:
        vehicle_key = f"chassis{self.randrange(25)}_engine"
        name = self.name()
        if self.random() < 0.3:
            vehicle_key, name = "chassis0_engine", _FLEET_NAME
        start, end = self.term()
        return self.cleansed(row_id) | {
            "policy_no": self.mostly(str(self.randrange(200)), chance=0.25),
            "corrected_chassis_no": self.mostly(vehicle_key, None, "", "na_na"),
            "corrected_name": name,
            "policy_start_date": self.mostly(
                self.mostly(start, datetime(2022, 1, 1), chance=0.2)
            ),
            "policy_end_date": self.mostly(end, chance=0.06),
            "state": self.mostly("North", None, "South", chance=0.5),
            "new_vertical": self.choice([None, "Agency", "Dealer"]),
            "business_type": self.choice([None, "Renewal", "Roll Over"]),
            "product_name_2": self.mostly("Package", None, "Liability", chance=0.3),
            "total_premium_payable": self.mostly(
                self.randrange(1, 30) * 50.0, *_AMOUNTS
            ),
            "vehicle_age": self.choice(_AMOUNTS),
            "vehicle_idv": self.choice(_AMOUNTS),
            "previous_year_ncb_percentage": self.choice(_AMOUNTS),
            "loaded_at": self.arrival(),
        }

    def workbook_tables(self) -> dict[str, pa.Table]:
        term_headers = ["Policy Start Date", "Policy End Date"]
        base_headers = [
            "Policy No.",
            "Policy Number",
            "Total Premium (Payable)",
            *term_headers,
            "Office Name",
        ]
        pr_headers = [
            "Policy Number",
            "Net Premium",
            "Policy Issue Date",
            *term_headers,
            "Office Name",
            "Location",
        ]
        typed_headers = [
            "whole",
            "gappy",
            "huge",
            "flag",
            "gappy flag",
            "when",
            "never",
        ]
        layouts = [
            (
                "a.xlsx",
                "One",
                "base",
                [*base_headers, "Location", "Insured Name", "insured name"],
            ),
            (
                "a.xlsx",
                "No Premium",
                "base",
                ["Policy Number", *term_headers, "Chassis No"],
            ),
            ("a.xlsx", "b c", "pr", [*pr_headers, "NOP"]),
            ("a_b.xlsx", "C", "pr", [*pr_headers, "NOP"]),
            ("a_b.xlsx", "../[x]*: 100%", "pr", pr_headers),
            ("bad.xlsb", "Refused", "pr", pr_headers[:2]),
            ("bad.xlsb", "No Headers", "base", []),
            ("bad.xlsb", "Too Wide", "base", base_headers),
            ("bad.xlsb", "After", "base", base_headers),
            (
                "odd.v1.xlsx",
                "Names",
                None,
                ["a", "A", "a_1", None, "()", "", " x.`y`\t", "É  z"],
            ),
            ("odd.v1.xlsx", "Types", None, typed_headers),
            ("odd.v1.xlsx", "No Rows", "base", base_headers),
            ("odd.v1.xlsx", "No Rules", "base", ["Remarks"]),
            ("UPPER.XLSX", "One", "base", base_headers),
            ("sub/a.xlsx", "One", "other", base_headers),
        ]
        sheets, rows = [], []
        for sheet_id, (file_name, sheet_name, feed, headers) in enumerate(layouts):
            metadata = {"file_name": file_name, "sheet_name": sheet_name, "feed": feed}
            sheets.append(
                {
                    "sheet_id": sheet_id,
                    "sheet_no": sheet_id,
                    "headers": headers,
                    **metadata,
                }
            )
            for row_no in range(2, 2 if sheet_name == "No Rows" else 42):
                cells = (
                    self.typed_cells()
                    if headers is typed_headers
                    else self.cells(headers)
                )
                cells += (
                    ["stray"]
                    * 9
                    * (sheet_name in ("Too Wide", "No Headers") and row_no == 9)
                )
                cells = rows[-1]["cells"] if row_no % 10 == 5 else cells
                rows.append({"sheet_id": sheet_id, "row_no": row_no, "cells": cells})

        valid_xlsx = build_workbook(
            {"Main": [["No", "When"], [1, datetime(2021, 3, 4)], ["x", None, True]]}
        )
        files = {
            "good.xlsx": valid_xlsx,
            "cut.xlsx": valid_xlsx[:200],
            "empty.xlsx": b"",
            "sub/a.xlsx": valid_xlsx,
        }
        return {
            "workbook_sheets": table(
                sheets,
                "sheet_id bigint, file_name string, sheet_no int, sheet_name string, feed string,"
                "headers array<string>",
            ),
            "sheet_rows": table(
                rows, "sheet_id bigint, row_no bigint, cells array<string>"
            ),
            "workbook_files": pa.table(
                {"file_name": list(files), "file_bytes": [*files.values()]}
            ),
            "office_files": pa.table({"file_name": ["base.xlsb"], "file_bytes": [b""]}),
        }

    def cells(self, headers: list[str | None]) -> list[str | None]:
        row = self.staged() | {"nop": self.choice(["1", "1.0", " 1", "0", "one", ""])}
        row["policy_no."] = self.choice([None, "", "3"])
        row["total_premium_(payable)"] = row["net_premium"]
        column_names = [(header or "").lower().replace(" ", "_") for header in headers]
        cells = [
            row.get(name, self.choice([None, "", "East", "x"])) for name in column_names
        ]
        return self.mostly(cells, cells[:-1], [])

    def typed_cells(self) -> list[str | None]:
        options = [
            ["+1", "-9223372036854775808", "007"],
            ["1", "", "2"],
            ["1", "9223372036854775808"],
            ["TRUE", "FALSE"],
            ["TRUE", None],
            ["2018-11-04 00:00:00", ""],
        ]
        return [self.choice(values) for values in options]
