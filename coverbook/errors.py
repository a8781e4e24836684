"""Errors that stop a job before it publishes anything."""

from collections.abc import Iterable


class CoverbookError(Exception):
    """Base class for all errors raised by this library."""


class MissingColumnsError(CoverbookError):
    """An input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.source = source
        self.missing = tuple(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


class ColumnConflictError(CoverbookError):
    """Two aliases of a column have conflicting values in a row, or a load changes its type."""


class RowCountMismatchError(CoverbookError):
    """A stage's output row counts don't reconcile with its input row count."""


class TableNotFoundError(CoverbookError):
    """A table has no committed version."""


class StageNotFinishedError(CoverbookError):
    """A stage was started before its upstream stage finished."""


class SharedFolderError(CoverbookError):
    """No shared directory accessible to all cluster nodes is configured."""


def require_columns(
    source: str, columns: Iterable[str], required: Iterable[str]
) -> None:
    """Raise `MissingColumnsError` if any `required` columns are missing, listing all of them."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(source, missing)
