"""Storage for published models: Parquet directories, with one catalog namespace per layer."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.entities import Entity
from repo_pulse.models.catalog import MODELS, RELATIONS, SOURCES, Model, Relation
from repo_pulse.sources import schemas
from repo_pulse.sources.raw_store import RawStore
from repo_pulse.sources.storage import Location, resolve_work_folder
from repo_pulse.sources.versioned import VersionedTable


class Warehouse:
    """Manages the published models under a root directory.

    Each table is written to a new directory and then registered as the external table
    ``<name>_<layer>.<model>``. An interrupted build therefore leaves the previous version intact,
    and a rerun replaces it without deleting any files. The default name is derived from the root
    path to avoid collisions between warehouses that share a catalog.
    """

    def __init__(self, root: Location, name: str | None = None) -> None:
        self.spark = root.spark
        self.root = root
        self.name = (
            name or f"pulse_{hashlib.sha256(root.qualified.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(f"{self.name!r} cannot be the name of a namespace")

    @classmethod
    def at(
        cls, spark: SparkSession, target: str | None, name: str | None = None
    ) -> Warehouse:
        """Return the warehouse at ``target``, or a new one in the cluster's shared directory."""
        return cls(resolve_work_folder(spark, "warehouse", target), name)

    def full_name(self, name: str) -> str:
        """Return a model's qualified name in the catalog."""
        return f"{self.name}_{RELATIONS[name].layer}.{name}"

    def table(self, name: str) -> DataFrame:
        """Read a published model."""
        return self.spark.table(self.full_name(name))

    def stored(self, name: str) -> VersionedTable:
        """Return the versioned table backing a relation. Its first column is the upsert key."""
        relation = RELATIONS[name]
        return VersionedTable(self.root / relation.layer / name, relation.columns[:1])

    def is_partitioned(self, name: str) -> bool:
        """Return whether a table is published with partition columns beyond its declared ones."""
        versioned_table = self.stored(name)
        return versioned_table.exists() and len(versioned_table.version().schema) > len(
            RELATIONS[name].columns
        )

    def sources(self) -> RawStore | None:
        """Return the raw store used by the last build, if any."""
        metadata_dir = self.root / "sources"
        latest_file = metadata_dir.last_name("[0-9]*")
        return (
            RawStore.at(self.spark, (metadata_dir / latest_file).read_text())
            if latest_file
            else None
        )

    def note_sources(self, raw_store: RawStore) -> None:
        """Record the raw store's location so that queries can also reference raw tables."""
        current_store = self.sources()
        if not current_store or current_store.root.path != raw_store.root.qualified:
            file_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            (self.root / "sources").add_text(file_name, raw_store.root.qualified)

    def superseded(self) -> list[str]:
        """List the directories of superseded table versions, for a retention job to delete."""
        tables = (
            self.stored(relation.name)
            for relation in self._published()
            if not _is_view(relation)
        )
        return [path for table in tables for path in table.superseded()]

    def audit_table(self, name: str) -> VersionedTable:
        """Return a build audit table, such as test results or quarantined records."""
        return VersionedTable(self.root / "audit" / name)

    def add_to_history(
        self, name: str, records: Sequence[Mapping[str, object]]
    ) -> None:
        """Append a small batch of timestamped records to a JSON Lines directory under ``audit``."""
        now = datetime.now(UTC).isoformat()
        json_lines = "".join(
            f"{json.dumps({'recorded_at': now, **record})}\n" for record in records
        )
        (self.root / "audit" / name).add_text(f"{uuid.uuid4().hex}.json", json_lines)

    def publish(
        self,
        relation: Relation,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df``, store ``notes`` as metadata and return the new table."""
        df = df.selectExpr(*relation.columns, *partition_by)
        self.stored(relation.name).replace(df, partition_by=partition_by, notes=notes)
        self.register(relation)
        return self.table(relation.name)

    def publish_view(self, model: Model) -> None:
        """Create or replace a model's view over its published input."""
        (source,) = model.inputs
        select_list = ", ".join([*MODELS[source].columns, *model.view_measures])
        self._create_view(model, f"SELECT {select_list} FROM {self.full_name(source)}")

    def register(self, relation: Relation) -> None:
        """Register a table's current version in the catalog, as a view if it has upserts."""
        versioned_table = self.stored(relation.name)
        table_name = self.full_name(relation.name)
        version = versioned_table.version()
        base_path, *upsert_paths = versioned_table.paths(version)
        if upsert_paths:
            self._create_view(relation, versioned_table.as_sql(version))
            return
        location = _quote_sql_string(Location(self.spark, base_path).qualified)
        columns = [
            (column.name, column.dataType.simpleString(), relation.meaning(column.name))
            for column in version.schema
        ]
        partition_columns = ", ".join(version.schema.names[len(relation.columns) :])

        self._create_namespace(relation)
        if self.spark.catalog.tableExists(table_name):
            if not partition_columns and self._is_declared_as(
                table_name, relation.description, columns
            ):
                self.spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
                return
            self._drop(table_name)
        column_defs = (
            f"{name} {data_type} COMMENT {_quote_sql_string(comment)}"
            for name, data_type, comment in columns
        )
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({', '.join(column_defs)}) USING parquet {partition_clause}"
            f" COMMENT {_quote_sql_string(relation.description)} LOCATION {location}"
        )
        if partition_columns:
            self.spark.catalog.recoverPartitions(table_name)

    def register_sources(self, entities: Iterable[Entity]) -> None:
        """Register each raw table in the catalog as a view over its current directories."""
        raw_store = self.sources()
        for entity in entities:
            if not raw_store or not raw_store.folder(entity).exists():
                continue
            self._create_namespace(SOURCES[entity])
            table_name = self.full_name(entity.table)
            part_tables = {
                f"{table_name}_part_{index}": location
                for index, location in enumerate(raw_store.folders(entity))
            }
            for part_table, location in part_tables.items():
                self._drop(part_table)
                self.spark.sql(
                    f"CREATE TABLE {part_table} ({schemas.RAW_SCHEMA.toDDL()}) USING parquet"
                    f" OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(location.qualified)}"
                )
            self._create_view(
                SOURCES[entity],
                " UNION ALL ".join(f"TABLE {name}" for name in part_tables),
            )

    def attach(self) -> Warehouse:
        """Register relations published by earlier sessions that are missing from the catalog."""
        for relation in self._published():
            if self.spark.catalog.tableExists(self.full_name(relation.name)):
                continue
            if _is_view(relation):
                self.publish_view(relation)
            else:
                self.register(relation)
        self.register_sources(SOURCES)
        return self

    def sql(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a query that references raw tables and published models by unqualified name.

        ``parameters`` binds the ``:name`` markers. Table names are resolved through CTEs, so no
        state is left in the session and non-query statements fail to parse.
        """
        self.register_sources(
            entity
            for entity in SOURCES
            if entity.table in find_referenced_relations(statement)
        )
        ctes = [
            f"{name} AS (TABLE {self.full_name(name)})"
            for name in find_referenced_relations(statement)
            if self.spark.catalog.tableExists(self.full_name(name))
        ]
        with_clause = f"WITH {', '.join(ctes)} " if ctes else ""
        return self.spark.sql(
            f"{with_clause}(\n{statement.strip().rstrip(';')}\n)", parameters
        )

    def _published(self) -> list[Relation]:
        return [
            relation
            for relation in RELATIONS.values()
            if self.stored(
                relation.inputs[0] if _is_view(relation) else relation.name
            ).exists()
        ]

    def _create_namespace(self, relation: Relation) -> None:
        path = _quote_sql_string((self.root / relation.layer).qualified)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name}_{relation.layer} LOCATION {path}"
        )

    def _create_view(self, relation: Relation, query: str) -> None:
        view_name = self.full_name(relation.name)
        column_defs = (
            f"{c} COMMENT {_quote_sql_string(relation.meaning(c))}"
            for c in relation.columns
        )
        self._create_namespace(relation)
        self._drop(view_name, unless="VIEW")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} ({', '.join(column_defs)})"
            f" COMMENT {_quote_sql_string(relation.description)} AS {query}"
        )

    def _drop(self, name: str, unless: str = "") -> None:
        """Drop an external table or view from the catalog without deleting any data files."""
        if not self.spark.catalog.tableExists(name):
            return
        table_type = self.spark.catalog.getTable(name).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(f"{name} exists, but was not published by this library")
        if table_type != unless:
            self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")

    def _is_declared_as(
        self, table_name: str, description: str, expected_columns: list[tuple]
    ) -> bool:
        """Return whether the table definition matches, allowing a transparent location swap."""
        table_info = self.spark.catalog.getTable(table_name)
        catalog_columns = self.spark.catalog.listColumns(table_name)
        actual_columns = [
            (column.name, column.dataType, column.description)
            for column in catalog_columns
        ]
        return (table_info.tableType, table_info.description, actual_columns) == (
            "EXTERNAL",
            description,
            expected_columns,
        )


def find_referenced_relations(statement: str) -> list[str]:
    """Return the relation names that appear as whole words in a SQL statement."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    return [name for name in RELATIONS if name in tokens]


def _is_view(relation: Relation) -> bool:
    return isinstance(relation, Model) and relation.kind == "view"


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
