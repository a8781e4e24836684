"""Cleansing rules for the base and PR feeds, adapted to each extract's schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, concat, isnull, lit
from pyspark.sql.types import DataType

from coverbook.columns import (
    BRANCH,
    CHASSIS,
    END,
    ENGINE,
    ISSUED,
    MODEL,
    NAME,
    NET_PREMIUM,
    POLICY_NO,
    PREMIUM,
    REGISTRATION,
    START,
)
from coverbook.errors import require_columns
from coverbook.functions.amounts import is_payable, tax_columns
from coverbook.functions.dates import duration_months
from coverbook.functions.keys import policy_term_key
from coverbook.functions.ordering import descending_amount_key, descending_time_key
from coverbook.functions.parsing import (
    as_text,
    parse_amount,
    parse_date,
    parse_policy_number,
)
from coverbook.functions.text import ColumnLike, clean_text, is_distinct_from
from coverbook.operators.harmonise import (
    BASE,
    FEED_ALIASES,
    PR,
    Aliases,
    harmonised_columns,
)

Parser = Callable[[Column, DataType], Column]

# Struct column that preserves the original row during validation.
RAW = "_raw"
# In a union of several sheets, lists the canonical columns missing from a row's source sheet.
MISSING_COLUMNS = "absent_columns"

CHASSIS_ENGINE = "chassis_engine_no"
DURATION = "policy_duration_months"
POLICY_COUNT = "nop"

# Maps each cleaned identifier to its canonical source column.
CLEANED_COLUMN_SOURCES = {
    CHASSIS: "chassis_no",
    ENGINE: "engine_no",
    NAME: "insured_name",
    REGISTRATION: "veh_reg_no",
    BRANCH: "new_branch_name_2",
    MODEL: "model",
}

# Rejection reasons logged for the base feed, in rule order.
DUPLICATE_ROW = "Duplicate row"
BASE_INVALID_PREMIUM = "Invalid total_premium_payable"
BASE_INVALID_DATES = "Invalid policy_start_date/policy_end_date"
BASE_DUPLICATE_POLICY = "Duplicate policy, keeping highest premium"

# Rejection reasons logged for the PR feed, in rule order.
PR_INVALID_POLICY_NO = "Invalid policy number"
PR_INVALID_POLICY_COUNT = "`nop` != 1"
PR_INVALID_PREMIUM = "Invalid total_premium"
PR_INVALID_DATES = "Invalid policy dates"
PR_SHORT_TERM = "Policy duration <= 10 months"
PR_DUPLICATE_POLICY = "Duplicate policy, keeping latest issue date"

PR_REQUIRED_COLUMNS = (POLICY_NO, NET_PREMIUM, ISSUED, START, END)
PR_KEY = (POLICY_NO, START, END)
FULL_TERM_MONTHS = 11


@dataclass(frozen=True)
class CleansingRules:
    """Parsing, validation and deduplication rules for one extract.

    `derived` defines the parsed and cleaned columns as expressions on the raw columns; all other
    rules refer to them. `checks` maps each rejection reason to its failure condition, in order.
    Valid rows are deduplicated on `key`, keeping the first by `preference` and rejecting the rest
    with the `outranked` reason. Without a `copy_reason`, exact duplicates are treated like any
    other row. Rows where `competes` is false are exempt from deduplication on `key`. `finish` adds
    columns to the retained rows.
    """

    aliases: Aliases
    derived: Mapping[str, Column]
    checks: Mapping[str, Column]
    key: Sequence[str]
    preference: Sequence[ColumnLike]
    outranked: str
    copy_reason: str | None = None
    competes: Column | bool = True
    finish: Mapping[str, Column] = field(default_factory=dict)

    @property
    def reasons(self) -> list[str]:
        """The possible rejection reasons, in rule order."""
        exact_duplicate_reasons = [self.copy_reason] if self.copy_reason else []
        return [
            *exact_duplicate_reasons,
            *self.checks,
            *([self.outranked] if self.key else []),
        ]

    @property
    def identifiers(self) -> list[str]:
        """The extract's cleaned identifier columns, used to break ties in `preference`."""
        return [
            name
            for name in (CHASSIS_ENGINE, *CLEANED_COLUMN_SOURCES)
            if name in self.derived
        ]


def base_rules(raw: DataFrame) -> CleansingRules:
    """Build base feed rules that deduplicate by policy number, skipping rules on missing columns."""
    raw_columns = _RawColumns(raw, FEED_ALIASES[BASE])
    derived = raw_columns.cleaned_identifiers()
    checks = {}
    preference = []
    if raw_columns.has(PREMIUM):
        derived |= raw_columns.parsed(parse_amount, PREMIUM)
        checks[BASE_INVALID_PREMIUM] = raw_columns.row_has(PREMIUM) & ~is_payable(
            PREMIUM
        )
        preference += [descending_amount_key(PREMIUM)]
    if raw_columns.has(START, END):
        derived |= raw_columns.parsed(parse_date, START, END)
        checks[BASE_INVALID_DATES] = isnull(START) | isnull(END)
        preference += [descending_time_key(START), descending_time_key(END)]
    if raw_columns.has(POLICY_NO):
        derived |= raw_columns.parsed(as_text, POLICY_NO)
    return CleansingRules(
        aliases=FEED_ALIASES[BASE],
        derived=derived,
        checks=checks,
        key=[POLICY_NO] if raw_columns.has(POLICY_NO, PREMIUM) else [],
        preference=preference,
        outranked=BASE_DUPLICATE_POLICY,
        copy_reason=DUPLICATE_ROW,
        competes=raw_columns.row_has(PREMIUM),
    )


def pr_rules(raw: DataFrame) -> CleansingRules:
    """Build PR feed rules that keep the latest issue of each full-term policy and add tax columns."""
    raw_columns = _RawColumns(raw, FEED_ALIASES[PR])
    require_columns("the PR feed", raw_columns.columns, PR_REQUIRED_COLUMNS)
    derived = (
        raw_columns.cleaned_identifiers()
        | raw_columns.parsed(parse_policy_number, POLICY_NO)
        | raw_columns.parsed(parse_amount, NET_PREMIUM)
        | raw_columns.parsed(parse_date, ISSUED, START, END)
    )
    checks = {
        PR_INVALID_POLICY_NO: isnull(POLICY_NO),
        PR_INVALID_POLICY_COUNT: raw_columns.row_has(POLICY_COUNT)
        & is_distinct_from(POLICY_COUNT, lit(1)),
        PR_INVALID_PREMIUM: ~is_payable(NET_PREMIUM),
        PR_INVALID_DATES: isnull(START) | isnull(END),
        PR_SHORT_TERM: duration_months(START, END) < FULL_TERM_MONTHS,
    }
    if raw_columns.has(POLICY_COUNT):
        derived |= raw_columns.parsed(parse_amount, POLICY_COUNT)
    else:
        del checks[PR_INVALID_POLICY_COUNT]
    return CleansingRules(
        aliases=FEED_ALIASES[PR],
        derived=derived,
        checks=checks,
        key=PR_KEY,
        preference=[descending_time_key(ISSUED), descending_amount_key(NET_PREMIUM)],
        outranked=PR_DUPLICATE_POLICY,
        finish={
            DURATION: duration_months(START, END),
            "policy_key": policy_term_key(POLICY_NO, term_first=True),
            **tax_columns(NET_PREMIUM),
        },
    )


RULES_BY_FEED: Mapping[str, Callable[[DataFrame], CleansingRules]] = {
    BASE: base_rules,
    PR: pr_rules,
}


class _RawColumns:
    """Access to a raw table's columns by canonical name."""

    def __init__(self, raw: DataFrame, aliases: Aliases):
        self.columns = harmonised_columns(raw.schema, aliases)
        schema = raw.select(*self.columns.values()).schema
        self._types = {
            name: struct_field.dataType
            for name, struct_field in zip(self.columns, schema)
        }

    def has(self, *names: str) -> bool:
        return all(name in self.columns for name in names)

    def row_has(self, name: str) -> Column:
        """Return whether each row's source sheet has the column, assuming the table has it."""
        return (
            ~array_contains(col(RAW)[MISSING_COLUMNS], name)
            if self.has(MISSING_COLUMNS)
            else lit(True)
        )

    def parsed(self, parser: Parser, *names: str) -> dict[str, Column]:
        return {name: parser(self.columns[name], self._types[name]) for name in names}

    def cleaned_identifiers(self) -> dict[str, Column]:
        cleaned = {
            name: clean_text(as_text(self.columns[source], self._types[source]))
            for name, source in CLEANED_COLUMN_SOURCES.items()
            if self.has(source)
        }
        if CHASSIS in cleaned and ENGINE in cleaned:
            cleaned[CHASSIS_ENGINE] = concat(
                cleaned[CHASSIS], lit("_"), cleaned[ENGINE]
            )
        return cleaned
