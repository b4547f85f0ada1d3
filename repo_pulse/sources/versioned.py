"""Versioned Parquet tables that support overwrites and upserts with concurrent readers.

Plain Parquet has neither ``MERGE`` nor an atomic overwrite. Here every write goes to a new
folder and is committed by adding a small log file that references it. A job that fails before
committing leaves the table unchanged. Files are never deleted; ``superseded`` lists what a
retention job may remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, pmod, row_number, xxhash64
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from repo_pulse.sources.storage import Location

# At this many change sets, an upsert first compacts them into one to bound read amplification.
# The full table is rewritten only once the changes reach REWRITE_SHARE of the base snapshot's size,
# which keeps the rewrite cost proportional to the volume of changes.
MAX_CHANGE_SETS = 16
REWRITE_SHARE = 0.25
# Log files are numbered consecutively from 0 and zero-padded to this width to sort by name.
VERSION_NUMBER_WIDTH = 10

CHANGE_FIELDS = [
    StructField("_change", IntegerType()),
    StructField("_deleted", BooleanType()),
]


@dataclass(frozen=True)
class Version:
    """A table version: a base snapshot folder followed by change set folders in commit order.

    ``notes`` is writer-defined metadata, such as read progress, committed atomically with the data.
    """

    schema: StructType
    folders: tuple[str, ...]
    buckets: int = 0
    notes: Mapping = field(default_factory=dict)


class VersionedTable:
    """A merge-on-read table. ``key`` lists the non-null columns that upserts match on.

    A table created with ``buckets`` is hash-partitioned on its first key column.
    """

    def __init__(
        self, folder: Location, key: Sequence[str] = (), buckets: int = 0
    ) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.key = list(key)
        self._buckets = buckets
        self._log = folder / "log"
        self._data = folder / "data"
        self._writes_seen = 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._writes() > 0

    def ends_with(self, label: str) -> bool:
        """Return whether the latest commit has this label, so that a retry can be skipped."""
        return any(entry["label"] == label for entry in islice(self._entries(), 1))

    def version(self, label: str | None = None) -> Version:
        """Return the latest committed version, or the latest with the given label."""
        for entry in self._entries():
            if label in (None, entry["label"]):
                schema = StructType.fromJson(entry["schema"])
                folders = tuple(entry["folders"])
                return Version(schema, folders, entry["buckets"], entry["notes"])
        raise FileNotFoundError(f"no such version has been written to {self.folder}")

    def notes(self) -> Mapping:
        """Return the writer-defined metadata of the latest commit, if any."""
        return self.version().notes if self.exists() else {}

    def paths(self, version: Version) -> list[str]:
        """Return the Parquet folders of a version. After ``replace`` there is exactly one."""
        return [
            name if "/" in name else (self._data / name).path
            for name in version.folders
        ]

    def superseded(self) -> list[str]:
        """List unreferenced folders left by older versions and uncommitted writes."""
        in_use = self.version().folders
        return [
            (self._data / name).path
            for name in self._data.names()
            if name not in in_use
        ]

    def read(
        self,
        version: Version | None = None,
        near: DataFrame | None = None,
        pick: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the latest or the given version. Later writes do not affect the result.

        ``near`` prunes buckets that cannot contain any of that DataFrame's keys.
        ``pick`` filters on key columns only, e.g. with a semi join. This is cheaper than filtering
        afterwards: each file is scanned once, and only matching rows are merged with their changes.
        """
        version, buckets = version or self.version(), "*"
        if version.buckets and near is not None:
            bucket_rows = near.select(self._bucket(version)).distinct().collect()
            buckets = _build_bucket_glob(str(row[0]) for row in bucket_rows)
        return (
            self._picked(version, buckets, pick)
            if pick
            else self._rows(version, buckets)
        )

    def as_sql(self, version: Version) -> str:
        """Build catalog view SQL equivalent to ``read`` for an unbucketed version with changes."""
        qualified_paths = (
            Location(self.spark, path).qualified for path in self.paths(version)
        )
        base, *change_sets = (
            f"parquet.`{path.replace('`', '``')}`" for path in qualified_paths
        )
        columns = ", ".join(version.schema.names)
        key = ", ".join(self.key)
        changes = " UNION ALL ".join(
            f"SELECT {columns}, _change, _deleted FROM {s}" for s in change_sets
        )
        rank = f"row_number() OVER (PARTITION BY {key} ORDER BY _change DESC) AS _rank"
        return (
            f"SELECT {columns} FROM {base} LEFT ANTI JOIN ({changes}) USING ({key})"
            f" UNION ALL SELECT {columns} FROM (SELECT *, {rank} FROM ({changes}))"
            " WHERE _rank = 1 AND NOT _deleted"
        )

    def read_upsert(
        self, label: str, only_replaced: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the pre-upsert contents of the affected buckets, and the upserted rows.

        With ``only_replaced``, the first DataFrame is restricted to the upserted keys.
        """
        version = self.version(label)
        updates_df = self.read(replace(version, folders=version.folders[-1:]))
        previous = replace(version, folders=version.folders[:-1])
        if not previous.folders:
            return updates_df.limit(0), updates_df
        bucket_folders = Location(self.spark, self.paths(version)[-1]).names("bucket=*")
        buckets = _build_bucket_glob(
            name.removeprefix("bucket=") for name in bucket_folders
        )
        if only_replaced:
            replaced_df = self._picked(
                previous, buckets, lambda df: df.join(updates_df, self.key, "semi")
            )
            return replaced_df, updates_df
        return self._rows(previous, buckets), updates_df

    def replace(
        self,
        df: DataFrame,
        label: str = "replace",
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Atomically overwrite the table with ``df``."""
        empty_version = Version(df.schema, (), self._buckets, notes or {})
        self._commit(self._extended(empty_version, df, partition_by), label)

    def follow(self, source: VersionedTable, columns: Sequence[str]) -> None:
        """Point this table at ``columns`` of the source's current version without copying data."""
        source_version = source.version()
        paths = tuple(
            Location(self.spark, path).qualified
            for path in source.paths(source_version)
        )
        if not self.exists() or self.version().folders != paths:
            schema = StructType([source_version.schema[name] for name in columns])
            self._commit(Version(schema, paths, source_version.buckets), "follow")

    def upsert(
        self,
        df: DataFrame,
        label: str,
        delete_where: str = "false",
        notes: Mapping | None = None,
    ) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key.

        Keys must be unique in ``df``. Rows matching the SQL predicate ``delete_where``
        delete their key instead. Only changed rows are written, so the cost scales with the
        size of the change rather than the size of the table.
        """
        if not self.key:
            raise ValueError(f"the table at {self.folder} has no key to upsert by")
        is_deleted = expr(f"({delete_where}) IS TRUE")
        if not self.exists():
            self.replace(df.filter(~is_deleted), label, notes=notes)
            return
        version = self.version()
        if len(version.folders) > MAX_CHANGE_SETS:
            version = self._folded(version)
        changes_df = df.withColumns(
            {"_change": lit(len(version.folders)), "_deleted": is_deleted}
        )
        self._commit(
            self._extended(replace(version, notes=notes or {}), changes_df), label
        )

    def _folded(self, version: Version) -> Version:
        base_size, *change_sizes = (
            Location(self.spark, path).size() for path in self.paths(version)
        )
        if sum(change_sizes) >= REWRITE_SHARE * base_size:
            return self._extended(replace(version, folders=()), self.read(version))
        compacted_df = self._latest(self._changes(version, "*")).withColumn(
            "_change", lit(1)
        )
        return self._extended(
            replace(version, folders=version.folders[:1]), compacted_df
        )

    def _bucket(self, version: Version) -> Column:
        return pmod(xxhash64(self.key[0]), version.buckets).alias("bucket")

    def _scan(
        self, version: Version, schema: StructType, paths: Sequence[str], buckets: str
    ) -> DataFrame:
        if version.buckets:
            glob = f"bucket={buckets}/*.parquet"
            paths = [
                f"{path}/{glob}"
                for path in paths
                if Location(self.spark, path).holds(glob)
            ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _rows(self, version: Version, buckets: str) -> DataFrame:
        paths = self.paths(version)
        base_df = self._scan(version, version.schema, paths[:1], buckets)
        if len(paths) <= 1:
            return base_df
        changes_df = self._changes(version, buckets)
        unchanged_df = base_df.join(changes_df, self.key, "left_anti").selectExpr(
            *base_df.columns
        )
        latest_df = self._latest(changes_df) if len(paths) > 2 else changes_df
        return unchanged_df.union(
            latest_df.filter("NOT _deleted").selectExpr(*base_df.columns)
        )

    def _picked(
        self, version: Version, buckets: str, pick: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        paths = self.paths(version)
        columns = version.schema.names
        schema = StructType(version.schema.fields + CHANGE_FIELDS)
        filtered_df = pick(self._scan(version, schema, paths, buckets))
        if len(paths) <= 1:
            return filtered_df.selectExpr(*columns)
        # Base rows have a null ``_change``. As in a join, those with a null key are never replaced.
        has_null_key = " OR ".join(f"{name} IS NULL" for name in self.key)
        is_unmatched = expr(f"_change IS NULL AND ({has_null_key})")
        # Repartition on the full key to remove skew left by a join on part of the key.
        latest_df = self._latest(filtered_df.repartition(*self.key), is_unmatched)
        return latest_df.filter("_deleted IS NOT TRUE").selectExpr(*columns)

    def _changes(self, version: Version, buckets: str) -> DataFrame:
        schema = StructType(version.schema.fields + CHANGE_FIELDS)
        return self._scan(version, schema, self.paths(version)[1:], buckets)

    def _latest(self, changes_df: DataFrame, *extra_keys: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*self.key, *extra_keys).orderBy(desc("_change"))
        )
        return changes_df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

    def _writes(self) -> int:
        """Count commits by exponential search to avoid listing a stream's unbounded log."""
        commit_count, step = self._writes_seen, 1
        while (self._log / _version_file_name(commit_count + step - 1)).exists():
            commit_count, step = commit_count + step, 2 * step
        while step := step // 2:
            if (self._log / _version_file_name(commit_count + step - 1)).exists():
                commit_count += step
        self._writes_seen = commit_count
        return commit_count

    def _entries(self) -> Iterator[dict]:
        """Lazily yield commit log entries, newest first."""
        for number in reversed(range(self._writes())):
            yield json.loads((self._log / _version_file_name(number)).read_text())

    def _extended(
        self, version: Version, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Version:
        if version.buckets:
            df = df.select("*", self._bucket(version)).hint("rebalance", "bucket")
            partition_by = ["bucket"]
        folder_name = uuid.uuid4().hex
        df.write.partitionBy(*partition_by).parquet((self._data / folder_name).path)
        return replace(version, folders=(*version.folders, folder_name))

    def _commit(self, version: Version, label: str) -> None:
        entry = {**vars(version), "schema": version.schema.jsonValue(), "label": label}
        self._log.add_text(_version_file_name(self._writes()), json.dumps(entry))


def _build_bucket_glob(buckets: Iterable[str]) -> str:
    return f"{{{','.join(buckets) or 'none'}}}"


def _version_file_name(number: int) -> str:
    return f"{number:0{VERSION_NUMBER_WIDTH}}.json"
