"""Example-based tests for the column functions. All identifiers are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from coverbook.functions import dates, keys, parsing, text
from coverbook.operators.frames import small_table
from tests.compare import as_tuples


@pytest.fixture
def check(spark):
    def assert_cases(column_func, cases, schema="value string"):
        cases = list(cases.items()) if isinstance(cases, dict) else cases
        inputs = [case if isinstance(case, tuple) else (case,) for case, _ in cases]
        df = small_table(spark, inputs, schema)
        results = as_tuples(df.select(column_func(*map(col, df.columns))))
        assert [(case, result) for (case, _), (result,) in zip(cases, results)] == cases

    return assert_cases


def test_clean_text_keeps_only_ascii_letters_and_digits(check):
    cases = {" MH-12 ab/3\t": "mh12ab3", "Zoé İ\N{KELVIN SIGN}": "zo", "a_٣": "a"}
    cases |= {" / ": "", "": "", None: None}
    check(text.clean_text, cases)


def test_parse_policy_number_strips_leading_apostrophes_and_requires_ascii_digits(
    check,
):
    valid = {"0123": "0123", " ''12\t": "12"}
    invalid = dict.fromkeys(
        ["' 12", "12.0", "P-1", "٣", "12\n3", "'", "", "\xa012", None]
    )
    check(parsing.parse_policy_number, valid | invalid)


def test_as_text_formats_whole_floats_as_integers(check):
    cases = {123.0: "123", 2.1201933030821e13: "21201933030821", 1.5: "1.5", None: None}
    check(lambda value: parsing.as_text(value, DoubleType()), cases, "value double")


def test_parse_amount_accepts_only_finite_decimals(check):
    valid = {"1e3": 1000.0, " 12 ": 12.0, "+.5": 0.5, "7.": 7.0, "-5": -5.0}
    invalid = dict.fromkeys(
        ["1,200", "1d", "1f", "nan", "inf", "1e999", "0x1A", ".", "", None]
    )
    check(parsing.parse_amount, valid | invalid)


def test_parse_date_uses_first_matching_format(check):
    valid = {
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
        " 2020-02-29\n": datetime(2020, 2, 29),
        "03/04/2021": datetime(2021, 3, 4),
        "13/04/2021": datetime(2021, 4, 13),
        "03-04-2021": datetime(2021, 3, 4),
        "31-01-2021": datetime(2021, 1, 31),
    }
    invalid = [
        "2021-02-29",
        "2021-3-4",
        "03/04-2021",
        "2021-03-04 24:00:00",
        "44259",
        "2021",
        None,
    ]
    check(parsing.parse_date, valid | dict.fromkeys(invalid))


def test_parse_booking_month(check):
    valid = {
        "Apr'21": date(2021, 4, 1),
        " APR 69": date(1969, 4, 1),
        "dec 68": date(2068, 12, 1),
        "Apr-2021": date(2021, 4, 1),
        "2021-04-17 08:00:00": date(2021, 4, 17),
    }
    invalid = ["Apr-21", "April 21", "Sept 22", "04/01/2021", "", None]
    check(parsing.parse_booking_month, valid | dict.fromkeys(invalid))


def test_date_differences_use_elapsed_days_and_calendar_months(check):
    start = datetime(2021, 1, 31, 12)
    schema = "start timestamp_ntz, end timestamp_ntz"
    ends = [
        datetime(2021, 1, 31, 11),
        datetime(2021, 2, 1, 11),
        datetime(2021, 12, 27, 12),
        None,
    ]
    ends += [datetime(2021, 12, 27, 11), datetime(2020, 12, 31, 12)]

    def make_cases(*results):
        return [((start, end), result) for end, result in zip(ends, results)]

    check(dates.elapsed_days, make_cases(-1, 0, 330, None, 329, -31), schema)
    check(dates.duration_months, make_cases(0, 0, 11, None, 10, -1), schema)
    check(dates.calendar_months, make_cases(0, 1, 11, None, 11, -1), schema)


def test_whole_years_rounds_half_to_even(check):
    check(
        dates.whole_years, {6: 0, 7: 1, 18: 2, 30: 2, -18: -2, None: None}, "months int"
    )


def test_vehicle_key_requires_chassis_or_engine(check):
    cases = {("c", "e"): "c_e", ("c", None): "c_", (None, ""): "_", (None, None): None}
    check(keys.vehicle_key, cases, "chassis string, engine string")


TEXT_STRATEGY = st.text("abc𝒳", max_size=12) | st.text("ab", min_size=60, max_size=90)
