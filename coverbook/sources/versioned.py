"""Versioned Parquet tables with atomic commits.

Every write goes to a new numbered subdirectory, such as `000002.full.nightly`, which becomes
visible once it has a commit marker. A failure at any point therefore leaves the last committed
version readable, a job can read the table it replaces, and existing data is never overwritten or
deleted. The label suffix identifies the run or load that wrote it, so a restart can skip that load.

Appends and merges write only deltas. Accumulated deltas are combined into one `folded` version
(minor compaction), and the full table is rewritten only once they reach half its size (major
compaction). Both hash-partition the rows by the table's `lookup` columns, so a small load reads
only a few files of a large table.

Concurrent writes to the same table are not supported.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from coverbook.errors import ColumnConflictError, TableNotFoundError
from coverbook.functions.text import quoted
from coverbook.sources.files import Folder, escape_glob, encode_path_segment
from coverbook.sources.scratch import COMPRESSION_OPTIONS

# Each pending append or merge slows down reads, so compact once there are this many.
MAX_PENDING = 16
BUCKET_BYTES_SETTING = "spark.coverbook.bucketBytes"
BUCKET_BYTES = 128 << 20

# A folded version supersedes all deltas since the last full snapshot.
_FULL = "full"
_APPEND = "append"
_MERGE = "merge"
_FOLDED = "folded"
_VERSION_NAME_PATTERN = re.compile(
    rf"(\d+)\.({_FULL}|{_APPEND}|{_MERGE}|{_FOLDED})(?:\.(.+))?"
)
_MARKER = "_COMMITTED"
_DESCRIPTION = "_DESCRIPTION"
_VERSION = "_version"
_DELETED = "_deleted"
_BUCKET = "_bucket"


@dataclass(frozen=True, order=True)
class _Version:
    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        suffix = f".{encode_path_segment(self.label)}" if self.label else ""
        return f"{self.number:06d}.{self.kind}{suffix}"


@dataclass(frozen=True)
class _VersionMetadata:
    """Metadata needed to read a version. `bucketed_by` is empty for unbucketed versions."""

    schema: StructType
    key: Sequence[str] = ()
    bucketed_by: Sequence[str] = ()
    buckets: int = 1


@dataclass(frozen=True)
class PendingVersion:
    """A written but uncommitted version that can be validated before it becomes visible."""

    folder: Folder
    rows: DataFrame

    def commit(self) -> None:
        """Make the version visible to readers."""
        self.folder.write(_MARKER)


class Table:
    """A versioned table at `path`.

    `key` is the merge key. It is required for merges and is persisted for later readers. `lookup`
    lists the columns that loads search by and defaults to `key`. Rows with the same key must have
    the same lookup values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        lookup: Sequence[str] = (),
    ):
        self.spark = spark
        self._key = list(key)
        self._lookup = list(lookup or key)
        self._folder = Folder(spark, path)
        self._finished: set[_Version] = set()
        self._descriptions: dict[_Version, _VersionMetadata] = {}

    @property
    def path(self) -> str:
        """The root directory containing the table's versions."""
        return self._folder.path

    @property
    def name(self) -> str:
        """The table name, decoded from the last path segment."""
        return unquote(self.path.rsplit("/", 1)[-1])

    @property
    def key(self) -> list[str]:
        """The merge key passed to the constructor, falling back to the persisted key."""
        return self._key or [
            name for v in self._committed()[-1:] for name in self._describe(v).key
        ]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._committed())

    def labels(self) -> list[str]:
        """Return the labels of the committed versions, oldest first."""
        return [version.label for version in self._committed()]

    def is_from(self, label: str) -> bool:
        """Return whether the latest committed version has this label."""
        return self.labels()[-1:] == [label]

    def current_folders(self) -> list[str]:
        """Return the active version directories. Data files in the others are safe to expire."""
        return [self._location(version) for version in self._current()]

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table. Later writes don't affect the returned DataFrame.

        `prefilter` runs before pending merges are applied, so the rows it drops skip the join.
        `near` prunes the scan to files that may contain its lookup values.
        """
        versions = self._current()
        folders = self._folders(versions, near)
        rows = self._scan(versions, folders)
        if prefilter is not None:
            rows = prefilter(rows).select(*map(quoted, rows.columns))
        if _VERSION not in rows.columns:
            return rows

        key = struct(*self.key)
        merge_dirs = {
            v: folders[v]
            for v in versions
            if _VERSION in self._describe(v).schema.names
        }
        merges_by_key = self._scan(versions, merge_dirs).groupBy(key.alias("_key"))
        latest_df = merges_by_key.agg(F.max(_VERSION).alias("_newest"))
        is_superseded = (key == col("_key")) & (
            coalesce(_VERSION, lit(0)) < col("_newest")
        )
        current_df = rows.filter(isnull(_DELETED)).join(
            latest_df, is_superseded, "left_anti"
        )
        return current_df.drop(_VERSION, _DELETED)

    def read_matching(self, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Semi-join the table with `keys_df` on `key`, which should be unique on both sides."""
        lookup_df = (
            keys_df if set(self._lookup) <= set(keys_df.columns) & set(key) else None
        )
        return self.read(
            lambda rows: rows.join(keys_df, list(key), "left_semi"), lookup_df
        )

    def read_with_superseded(self) -> DataFrame:
        """Scan the table without a join, including rows superseded by pending merges."""
        versions = self._current()
        return self._scan(versions, self._folders(versions)).drop(_VERSION, _DELETED)

    def draft(self, rows: DataFrame, label: str = "") -> PendingVersion:
        """Write a new full snapshot without committing it."""
        return self._write(rows, self._next(_FULL, label))

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Replace the whole table."""
        self.draft(rows, label).commit()
        if self._lookup:
            self._tidy()

    def replace_from(
        self, source: "Table", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the whole table with a filter or projection of `source`.

        If `source` is bucketed by the same lookup columns, bucketing is kept without a shuffle.
        """
        rows = transform(source.read())
        metadata = source._describe(source._current()[0])
        if metadata.bucketed_by == self._lookup != []:
            self._write(
                rows, self._next(_FULL, ""), metadata.buckets, in_buckets=True
            ).commit()
        else:
            self.replace(rows)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append the rows, unless a version with this label is already committed.

        Columns missing from either side are filled with null. As in `merge`, a column whose type
        differs from the table schema raises `ColumnConflictError`.
        """
        labels = self.labels()
        if not labels:
            self.replace(rows, label)
        elif label not in labels:
            self._add(rows, self._next(_APPEND, label))

    def merge(
        self, rows: DataFrame, label: str = "", deleted: DataFrame | None = None
    ) -> None:
        """Upsert `rows`, replacing all stored rows with matching keys, and remove `deleted` keys.

        Only the delta is written. This is a no-op if the label is already committed.
        """
        labels = self.labels()
        if label and label in labels:
            return
        if not labels:
            self.replace(rows, label)
            return

        delta_df = rows.withColumn(_DELETED, lit(None).cast("boolean"))
        if deleted is not None:
            tombstones_df = deleted.select(
                *{*self.key, *self._lookup}, lit(True).alias(_DELETED)
            )
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        version = self._next(_MERGE, label)
        self._add(delta_df.withColumn(_VERSION, lit(version.number)), version)

    def compact(self) -> None:
        """Rewrite the table as a single full snapshot."""
        self._rewrite(self.read(), self._current(), _FULL)

    def _add(self, rows: DataFrame, version: _Version) -> None:
        dtypes = {
            f.name.lower(): f.dataType.simpleString()
            for f in self._schema(self._current())
        }
        conflicts = [
            name
            for name, dtype in rows.dtypes
            if dtypes.get(name.lower(), dtype) != dtype
        ]
        if conflicts:
            raise ColumnConflictError(
                f"{self.name} has other types for {', '.join(conflicts)}"
            )
        self._write(rows, version).commit()
        self._tidy()

    def _tidy(self) -> None:
        """Compact if there are too many deltas, or too much data that lookups can't prune."""
        snapshot, *deltas = self._current()
        unbucketed = [
            v for v in (snapshot, *deltas) if not self._describe(v).bucketed_by
        ]
        needs_bucketing = (
            self._lookup and self._bytes(unbucketed) > 2 * self._bucket_bytes()
        )
        if len(deltas) < MAX_PENDING and not needs_bucketing:
            return
        if (needs_bucketing and snapshot in unbucketed) or 2 * self._bytes(
            deltas
        ) >= self._bytes([snapshot]):
            self.compact()
        else:
            self._rewrite(self._scan(deltas, self._folders(deltas)), deltas, _FOLDED)

    def _rewrite(self, rows: DataFrame, versions: list[_Version], kind: str) -> None:
        """Commit `rows` as a compacted replacement for `versions`.

        Bucket counts are powers of two, so a bucket ID maps to any smaller count by modulo.
        """
        full_buckets = (
            self._bytes(versions) // self._bucket_bytes() if self._lookup else 0
        )
        self._write(
            rows, self._next(kind, versions[-1].label), 1 << full_buckets.bit_length()
        ).commit()

    def _write(
        self,
        rows: DataFrame,
        version: _Version,
        num_buckets: int = 1,
        in_buckets: bool = False,
    ) -> PendingVersion:
        folder = Folder(self.spark, self._location(version))
        # Buckets are sized in bytes, so higher compression would make each lookup read more rows.
        options = {} if self._lookup else COMPRESSION_OPTIONS
        if num_buckets > 1:
            bucketed_df = rows.withColumn(_BUCKET, self._bucket(num_buckets))
            bucketed_df = (
                bucketed_df if in_buckets else bucketed_df.hint("rebalance", _BUCKET)
            )
            bucketed_df.write.options(**options).parquet(
                folder.path, partitionBy=_BUCKET
            )
        else:
            rows.write.options(**options).parquet(folder.path)
        metadata = _VersionMetadata(
            rows.schema, self.key, self._lookup * (num_buckets > 1), num_buckets
        )
        folder.write(
            _DESCRIPTION, json.dumps(vars(metadata), default=StructType.jsonValue)
        )
        self._descriptions[version] = metadata
        return PendingVersion(
            folder,
            self.spark.read.schema(rows.schema).parquet(escape_glob(folder.path)),
        )

    def _describe(self, version: _Version) -> _VersionMetadata:
        if version not in self._descriptions:
            folder = Folder(self.spark, self._location(version))
            if folder.has(_DESCRIPTION):
                metadata = json.loads(folder.read(_DESCRIPTION))
                metadata["schema"] = StructType.fromJson(metadata["schema"])
            else:
                metadata = {
                    "schema": self.spark.read.parquet(escape_glob(folder.path)).schema
                }
            self._descriptions[version] = _VersionMetadata(**metadata)
        return self._descriptions[version]

    def _schema(self, versions: list[_Version]) -> StructType:
        """Merge the schemas of `versions`, ordering columns by first appearance."""
        fields = {}
        for field in (
            field for version in versions for field in self._describe(version).schema
        ):
            fields.setdefault(field.name.lower(), field)
        return StructType(list(fields.values()))

    def _scan(
        self, versions: list[_Version], folders: dict[_Version, list[str]]
    ) -> DataFrame:
        paths = [
            escape_glob(path)
            for version_paths in folders.values()
            for path in version_paths
        ]
        reader = self.spark.read.schema(self._schema(versions))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _folders(
        self, versions: list[_Version], near: DataFrame | None = None
    ) -> dict[_Version, list[str]]:
        """Return each version's scan paths, pruned to the buckets that `near` hashes to if set."""
        folders = {version: [self._location(version)] for version in versions}
        bucketed_versions = [
            v for v in versions if self._describe(v).bucketed_by == self._lookup != []
        ]
        if near is None or not bucketed_versions:
            return folders
        max_buckets = max(
            self._describe(version).buckets for version in bucketed_versions
        )
        bucket_ids = [
            row[0]
            for row in near.select(self._bucket(max_buckets)).distinct().collect()
        ]
        for version in bucketed_versions:
            folder, num_buckets = (
                self._location(version),
                self._describe(version).buckets,
            )
            bucket_dirs = {
                f"{_BUCKET}={bucket_id % num_buckets}" for bucket_id in bucket_ids
            }
            existing_dirs = bucket_dirs.intersection(Folder(self.spark, folder).names())
            folders[version] = [f"{folder}/{name}" for name in sorted(existing_dirs)]
        return folders

    def _bucket(self, num_buckets: int) -> Column:
        """Compute the bucket ID, hashing as strings so lookup types needn't match stored types."""
        return pmod(
            xxhash64(*(col(n).cast("string") for n in self._lookup)), lit(num_buckets)
        )

    def _bucket_bytes(self) -> int:
        return int(self.spark.conf.get(BUCKET_BYTES_SETTING, None) or BUCKET_BYTES)

    def _bytes(self, versions: list[_Version]) -> int:
        return sum(self._folder.size_of(version.name) for version in versions)

    def _location(self, version: _Version) -> str:
        return f"{self.path}/{version.name}"

    def _started(self) -> list[_Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return sorted(_Version(int(m[1]), m[2], unquote(m[3] or "")) for m in matches)

    def _next(self, kind: str, label: str) -> _Version:
        last_number = max((version.number for version in self._started()), default=0)
        return _Version(last_number + 1, kind, label)

    def _committed(self) -> list[_Version]:
        for version in set(self._started()) - self._finished:
            if self._folder.has(f"{version.name}/{_MARKER}"):
                self._finished.add(version)
        return sorted(self._finished)

    def _current(self) -> list[_Version]:
        """Return the latest full snapshot followed by its active deltas."""
        active_versions = []
        for version in self._committed():
            num_retained = {_FULL: 0, _FOLDED: 1}.get(version.kind)
            active_versions = [*active_versions[:num_retained], version]
        if not active_versions:
            raise TableNotFoundError(f"{self.path} has no finished version")
        return active_versions


class Area:
    """A directory of tables, such as staging, warehouse or logs. Created if it doesn't exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()
        self.path = self._folder.path
        self._tables: dict[tuple, Table] = {}

    def table(
        self, name: str, key: Sequence[str] = (), lookup: Sequence[str] = ()
    ) -> Table:
        """Return a handle to the named table, which need not exist yet. Any name is allowed."""
        cache_key = name, tuple(key), tuple(lookup)
        if cache_key not in self._tables:
            path = f"{self.path}/{encode_path_segment(name)}"
            self._tables[cache_key] = Table(self.spark, path, key, lookup)
        return self._tables[cache_key]

    def table_names(self) -> list[str]:
        """Return the names of the tables that have a committed version."""
        names = map(unquote, self._folder.visible_names())
        return sorted(name for name in names if self.table(name).exists())
