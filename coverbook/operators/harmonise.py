"""Harmonise column names from different extracts to a canonical schema."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, greatest, least
from pyspark.sql.types import NumericType, StructField, StructType

from coverbook.columns import END, START
from coverbook.errors import ColumnConflictError
from coverbook.functions.parsing import as_text, parse_date
from coverbook.functions.text import is_distinct_from, quoted

BASE, PR = "base", "pr"

Aliases = Mapping[str, tuple[str, ...]]

# Maps each canonical column name to its aliases in the feeds, in order of precedence.
_COMMON_ALIASES: Aliases = {
    "policy_no": ("policy_no.", "policy_number"),
    "total_tp_premium": ("net_tp_premium_/_war_&_srcc",),
    "total_od_premium": ("net_od_premium",),
    "model": ("model_name",),
    "manufacturer": ("manufacturer/make", "make_name"),
    "model_variant": ("variant",),
    "vehicle_age": ("age",),
    "veh_reg_no": ("reg_no",),
    "chassis_no": ("chassis_number",),
    "previous_year_ncb_percentage": ("previous_year_ncb_%", "ncb_%_previous_year"),
    "new_branch_name_2": ("new_branch_name__2", "location"),
    "new_vertical": ("system_channel", "channel"),
    "engine_no": ("engine_number", "enginenumber"),
    "business_type": ("biztype",),
    "vehicle_idv": ("sum_insured", "total_sum_insured"),
    "product_name_2": ("product_name__2",),
    "before_gst_add_on_gwp": ("before_gst_add-on_gwp", "add_on_cover_premium"),
    "ncb_amount": ("current_year_ncb_amount",),
    "applicable_discount_with_ncb": ("current_year_ncb_%",),
    "state": ("state2",),
}

# In the base feed, office_name is the branch. In the PR feed it is a processing hub.
FEED_ALIASES: Mapping[str, Aliases] = {
    BASE: {
        **_COMMON_ALIASES,
        "new_branch_name_2": (*_COMMON_ALIASES["new_branch_name_2"], "office_name"),
    },
    PR: _COMMON_ALIASES,
}


def canonical_names(aliases: Aliases) -> dict[str, str]:
    """Map each alias to its canonical column name."""
    return {
        alias: name for name, alias_names in aliases.items() for alias in alias_names
    }


def build_rename_map(columns: Iterable[str], aliases: Aliases) -> dict[str, str]:
    """Map the aliases found in `columns` to their canonical names."""
    canonical = canonical_names(aliases)
    return {column: canonical[column] for column in columns if column in canonical}


def harmonised_columns(schema: StructType, aliases: Aliases) -> dict[str, Column]:
    """Return the schema's column expressions, keyed by canonical name.

    Columns that map to the same name are coalesced: the canonical column first, then its aliases
    in order of precedence.
    """
    return {
        name: coalesce(*columns)
        for name, columns in _columns_by_canonical_name(schema, aliases).items()
    }


def with_parsed_term(policies_df: DataFrame) -> DataFrame:
    """Parse the policy start and end columns to `timestamp_ntz`, regardless of source type."""
    fields = (policies_df.schema[name] for name in (START, END))
    return policies_df.withColumns(
        {f.name: parse_date(col(f.name), f.dataType) for f in fields}
    )


def has_conflict(columns: Sequence[Column]) -> Column:
    """Return whether any two of the columns hold different non-null values."""
    return is_distinct_from(least(*columns), greatest(*columns))


def require_no_alias_conflicts(df: DataFrame, aliases: Aliases) -> None:
    """Raise `ColumnConflictError` if columns with the same canonical name conflict in any row."""
    checks = [
        count_if(has_conflict(columns)).alias(name)
        for name, columns in _columns_by_canonical_name(df.schema, aliases).items()
        if len(columns) > 1
    ]
    conflict_counts = df.agg(*checks).first().asDict() if checks else {}
    if any(conflict_counts.values()):
        details = ", ".join(
            f"{name} ({count} rows)" for name, count in conflict_counts.items() if count
        )
        raise ColumnConflictError(f"spellings of one column disagree: {details}")


def cast_to_common_type(fields: Sequence[StructField]) -> list[Column]:
    """Return the columns unchanged if their types match or are all numeric, else as strings."""
    types = {field.dataType for field in fields}
    if len(types) == 1 or all(
        isinstance(data_type, NumericType) for data_type in types
    ):
        return [quoted(field.name) for field in fields]
    return [as_text(quoted(field.name), field.dataType) for field in fields]


def _columns_by_canonical_name(
    schema: StructType, aliases: Aliases
) -> dict[str, list[Column]]:
    """Group the source columns by canonical name, in order of precedence."""
    canonical = canonical_names(aliases)
    schema_names = set(schema.names)
    return {
        name: cast_to_common_type(
            [
                schema[source]
                for source in (name, *aliases.get(name, ()))
                if source in schema_names
            ]
        )
        for name in dict.fromkeys(
            canonical.get(column, column) for column in schema.names
        )
    }
