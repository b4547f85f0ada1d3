"""The append-only raw tables.

Layout: ``<root>/raw_<entity>.parquet/load_date=<day>/run=<batch_id>/``, each file sorted by
``record_id``. Appends are atomic: rows are written to a hidden temporary folder and then
committed with a single rename.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error

from repo_pulse.entities import ENTITIES, Entity
from repo_pulse.functions.periods import utc_date
from repo_pulse.operators.frames import union_all
from repo_pulse.settings import as_utc, utc
from repo_pulse.sources import schemas
from repo_pulse.sources.storage import Location, write_once

ORIGIN_FILE = "_origin"


@dataclass(frozen=True)
class LoadRun:
    """The load timestamp and batch ID shared by all rows of a loader run."""

    loaded_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))

    def __post_init__(self) -> None:
        object.__setattr__(self, "loaded_at", as_utc(self.loaded_at))


@dataclass(frozen=True)
class LoadWindow:
    """A filter for loads with ``since <= loaded_at < until``. Both bounds are optional.

    If ``days`` is set, the window is further restricted to those UTC load dates.
    """

    since: datetime | None = None
    until: datetime | None = None
    days: tuple[date, ...] = ()

    def changed(
        self, previous: Mapping[str, int], current: Mapping[str, int]
    ) -> LoadWindow:
        """Restrict the window to days whose ``RawStore.rows_by_day`` counts have changed."""
        days = sorted(
            date.fromisoformat(day)
            for day in current
            if current[day] != previous.get(day)
        )
        return replace(self, days=tuple(days)) if previous else self

    @property
    def label(self) -> str:
        """A path-safe name for the window."""
        bounds = (self.since, self.until)
        return "_to_".join(
            f"{as_utc(ts):%Y%m%dT%H%M%S.%f}" if ts else "open" for ts in bounds
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the window, pruning ``load_date`` partitions outside it."""
        has_load_date = "load_date" in df.columns
        if self.since:
            since = as_utc(self.since)
            df = df.filter(col("loaded_at") >= since)
            df = df.filter(col("load_date") >= since.date()) if has_load_date else df
        if self.until:
            inclusive_end = as_utc(self.until) - timedelta(microseconds=1)
            df = df.filter(col("loaded_at") <= inclusive_end)
            df = (
                df.filter(col("load_date") <= inclusive_end.date())
                if has_load_date
                else df
            )
        if self.days and not has_load_date:
            df = df.filter(col("loaded_at") >= utc(*min(self.days).timetuple()[:3]))
        return df.filter(_load_date_column(df).isin(*self.days)) if self.days else df


ALL_LOADS = LoadWindow()


class RawStore:
    """The raw tables under a root folder. Reads any Parquet layout and writes the one above."""

    def __init__(self, root: Location) -> None:
        self.spark = root.spark
        self.root = root

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> RawStore:
        """Return the store rooted at ``path``."""
        return cls(Location(spark, path))

    def folder(self, entity: Entity) -> Location:
        """Return the location of the entity's table."""
        return self.root / f"{entity.table}.parquet"

    def create(self, entities: Iterable[Entity] = ENTITIES) -> RawStore:
        """Create the store and its tables if they do not exist."""
        for entity in entities:
            self.folder(entity).create()
        return self

    def clone(
        self, target: Location, entities: Iterable[Entity] = ENTITIES
    ) -> RawStore:
        """Create a shallow clone at ``target`` that accepts appends without modifying this store.

        The clone stores a pointer to its source and reads those files in place, so the cost is
        independent of table size. Tables missing from the source start empty in the clone.
        """
        target_store = RawStore(target)
        if target.qualified == self.root.qualified:
            raise ValueError(f"cannot clone {self.root} onto itself")
        for entity in entities:
            folder = target_store.folder(entity).create()
            if self.folder(entity).exists() and not (folder / ORIGIN_FILE).exists():
                folder.add_text(ORIGIN_FILE, self.root.qualified)
        return target_store

    def read(self, entity: Entity, window: LoadWindow = ALL_LOADS) -> DataFrame:
        """Read the entity's snapshots using the declared raw schema."""
        scans = (window.select(scan) for scan in self._scans(entity))
        return union_all(scan.selectExpr(*schemas.RAW_SCHEMA.names) for scan in scans)

    def rows_by_day(
        self, entity: Entity, window: LoadWindow = ALL_LOADS
    ) -> dict[str, int]:
        """Count rows per UTC load date, scanning only one small column.

        Jobs can persist these counts to detect new data, including late-arriving rows of old runs.
        """
        scans = map(window.select, self._scans(entity))
        days_df = union_all(
            scan.select(_load_date_column(scan).cast("string").alias("day"))
            for scan in scans
        )
        return dict(days_df.groupBy("day").count().dropna().collect())

    def folders(self, entity: Entity) -> list[Location]:
        """List the entity's data folders, including those of the stores this was cloned from."""
        origin = self._origin(entity)
        return [*(origin.folders(entity) if origin else []), self.folder(entity)]

    def tables(self, entities: Iterable[Entity] = ENTITIES) -> dict[Entity, DataFrame]:
        """Return a DataFrame of snapshots for each entity."""
        return {entity: self.read(entity) for entity in entities}

    def read_run(self, entity: Entity, run: LoadRun) -> DataFrame:
        """Read the rows appended by a single run."""
        folder = self._run_folder(entity, run)
        paths = [folder.path] if folder.exists() else []
        return self.spark.read.schema(schemas.RAW_SCHEMA).parquet(*paths)

    def check_schema(self, entity: Entity) -> None:
        """Raise ``SchemaMismatch`` if the stored files do not match the raw schema."""
        try:
            actual_schema = self.spark.read.parquet(self.folder(entity).path).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            actual_schema = schemas.RAW_SCHEMA
        schemas.require_columns(entity.table, actual_schema, schemas.RAW_SCHEMA)
        if origin := self._origin(entity):
            origin.check_schema(entity)

    def append(self, entity: Entity, items_df: DataFrame, run: LoadRun) -> None:
        """Append ``items_df`` (``record_id``, ``data``, ``repo_id``). Idempotent per run.

        A null payload fails the entire append, because stored rows cannot be deleted.
        """
        payload = coalesce(
            "data", raise_error(f"an item for {entity.table} has no payload")
        )
        raw_df = items_df.withColumns(
            {
                "data": payload,
                "loaded_at": lit(run.loaded_at),
                "batch_id": lit(run.batch_id),
            }
        )
        schemas.require_columns(entity.table, raw_df.schema, schemas.RAW_SCHEMA)
        # Rebalance to even out file sizes and split partitions with a skewed record_id.
        raw_df = raw_df.to(schemas.RAW_SCHEMA).hint("rebalance", "record_id")
        write_once(
            raw_df.sortWithinPartitions("record_id"), self._run_folder(entity, run)
        )

    def fill(self, entity: Entity, raw_df: DataFrame) -> None:
        """Bulk load raw rows from any number of runs into a table that does not exist yet."""
        if self.folder(entity).exists():
            raise FileExistsError(self.folder(entity).path)
        partitioned_df = (
            raw_df.to(schemas.RAW_SCHEMA)
            .withColumns({"load_date": utc_date("loaded_at"), "run": lit("merged")})
            .hint("rebalance", "load_date")
            .sortWithinPartitions("load_date", "run", "record_id")
        )
        write_once(
            partitioned_df, self.folder(entity), partition_by=["load_date", "run"]
        )

    def _scans(self, entity: Entity) -> list[DataFrame]:
        folder = self.folder(entity)
        origin = self._origin(entity)
        reader, paths = self.spark.read.schema(schemas.RAW_SCHEMA), [folder.path]
        if folder.holds("load_date=*") and folder.holds("*.parquet"):
            # In a single scan, Spark would skip top-level files next to the partition folders.
            reader = reader.option("basePath", folder.path)
            paths = [f"{folder}/load_date=*", f"{folder}/*.parquet"]
        return (origin._scans(entity) if origin else []) + [
            reader.parquet(path) for path in paths
        ]

    def _origin(self, entity: Entity) -> RawStore | None:
        pointer = self.folder(entity) / ORIGIN_FILE
        return (
            RawStore(Location(self.spark, pointer.read_text()))
            if pointer.exists()
            else None
        )

    def _run_folder(self, entity: Entity, run: LoadRun) -> Location:
        return (
            self.folder(entity)
            / f"load_date={run.loaded_at.date()}"
            / f"run={run.batch_id}"
        )


def _load_date_column(df: DataFrame) -> Column:
    return col("load_date") if "load_date" in df.columns else utc_date("loaded_at")
