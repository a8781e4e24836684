"""DuckDB SQL reference implementations used to independently verify query results.

Each statement is named after its query, lives in the `sql` directory next to it, and reads the
input tables as views. Files named `_name.sql` are shared fragments. Include one with `${name}`, or
with `${name: first, second}` to substitute its `$1` and `$2` parameters.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?::([^{}]*))?\}")
_PARAMETER_PATTERN = re.compile(r"\$(\d)")


def load_sql_statements() -> dict[str, str]:
    """Return the SQL statements keyed by query name, with all includes expanded."""
    files = sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    templates = {path.stem: path.read_text(encoding="utf-8").strip() for path in files}

    def expand_include(match: re.Match) -> str:
        args = (match[2] or "").split(",")
        fragment = _PARAMETER_PATTERN.sub(
            lambda m: args[int(m[1]) - 1].strip(), templates[f"_{match[1]}"]
        )
        return _INCLUDE_PATTERN.sub(expand_include, fragment)

    return {
        name: _INCLUDE_PATTERN.sub(expand_include, sql)
        for name, sql in templates.items()
        if name[0] != "_"
    }
