"""Shared helpers for warehouse stages, which each produce a table, a removal log and a report."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coverbook.columns import REASON, RUN_TIME
from coverbook.errors import RowCountMismatchError
from coverbook.session import run_concurrently
from coverbook.sources.scratch import create_scratch_dir
from coverbook.sources.versioned import Area, PendingVersion, Table

logger = logging.getLogger(__name__)

# Default as-of time that reports use to classify a policy as open or expired.
AS_OF = datetime(2025, 1, 1)


@dataclass(frozen=True)
class StageReport:
    """Summary of a stage run: rows read, rows kept, rows removed per reason and columns renamed."""

    rows_read: int
    rows_kept: int
    removed: Mapping[str, int] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def rows_removed(self) -> int:
        """Total number of rows removed across all reasons."""
        return sum(self.removed.values())


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime truncated to seconds, for a new run."""
    return datetime.now(UTC).replace(microsecond=0, tzinfo=None)


def run_label(run_time: datetime) -> str:
    """Return the label for a run's table versions. A restarted run reuses the same run time."""
    return f"run-{run_time:%Y%m%dT%H%M%S}"


def create_scratch_area(spark: SparkSession) -> Area:
    """Create a storage area for temporary tables in the shared scratch directory."""
    return Area(spark, create_scratch_dir(spark))


def with_run_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run time column to log rows."""
    return df.withColumn(RUN_TIME, lit(f"{run_time:%Y-%m-%d %H:%M:%S}"))


def publish(
    output_df: DataFrame,
    removed_df: DataFrame,
    *,
    reasons: Sequence[str],
    rows_read: int,
    target: Table,
    log: Table,
    run_time: datetime,
) -> StageReport:
    """Overwrite a stage's table and removal log if their row counts reconcile with `rows_read`.

    The log is overwritten even if no rows were removed. The table is committed last, so a table
    with this run's label means that the stage is complete.
    """
    label = run_label(run_time)

    def write_table() -> tuple[PendingVersion, int]:
        pending = target.draft(output_df, label)
        return pending, pending.rows.count()

    def write_log() -> tuple[PendingVersion, dict[str, int]]:
        pending = log.draft(with_run_time(removed_df, run_time), label)
        return pending, dict(pending.rows.groupBy(REASON).count().collect())

    (pending_table, rows_kept), (pending_log, reason_counts) = run_concurrently(
        output_df.sparkSession, [write_table, write_log]
    )
    report = StageReport(
        rows_read, rows_kept, dict.fromkeys(reasons, 0) | reason_counts
    )
    if rows_kept + report.rows_removed != rows_read:
        raise RowCountMismatchError(
            f"{target.name}: read {rows_read} rows, "
            f"but kept {rows_kept} and removed {report.rows_removed}"
        )
    pending_log.commit()
    pending_table.commit()
    logger.info(
        "%s: read %d, removed %s, kept %d",
        target.name,
        rows_read,
        report.removed,
        report.rows_kept,
    )
    return report
