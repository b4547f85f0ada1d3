"""Expose the models for a data directory as lazy DataFrames, without materializing them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.entities import (
    COMMITS,
    ENTITIES,
    ISSUES,
    PULL_REQUEST_DETAILS,
    PULL_REQUESTS,
    Entity,
)
from repo_pulse.functions.payload import Field
from repo_pulse.models import intermediate, marts, staging
from repo_pulse.models.catalog import MODELS, STAGING_MODELS
from repo_pulse.settings import Settings
from repo_pulse.sources.raw_store import RawStore
from repo_pulse.sources.storage import Location
from repo_pulse.sources.tables import read_repositories
from repo_pulse.sources.versioned import VersionedTable

RAW_TABLES = {entity.table: entity for entity in (*ENTITIES, PULL_REQUEST_DETAILS)}


class Activity:
    """Reads the latest records in a data directory. Pass ``raw`` for raw tables stored elsewhere.

    If ``warehouse`` points to a built warehouse, records are read from its staging tables, and
    payloads are parsed only for fields missing from those tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        raw: RawStore | None = None,
        warehouse: str | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.raw = raw or RawStore(Location(spark, data_dir))
        self.warehouse = warehouse

    def current(self, entity: Entity, **extra: Field) -> DataFrame:
        """Return an entity's staged records, with any ``extra`` payload fields."""
        if self.warehouse and entity in STAGING_MODELS and not extra:
            layer = Location(self.spark, self.warehouse) / STAGING_MODELS[entity].layer
            return VersionedTable(
                layer / STAGING_MODELS[entity].name, ["record_id"]
            ).read()
        return staging.stage(self.raw.read(entity), entity, **extra)

    @cached_property
    def issue_times(self) -> DataFrame:
        """A cheaper-to-parse ``issues`` for callers that only need open and close times."""
        if self.warehouse:
            return self.issues
        staged = staging.stage_fields(
            self.raw.read(ISSUES), ISSUES, "created_at", "closed_at"
        )
        return intermediate.with_issue_measures(staged)

    @cached_property
    def commits(self) -> DataFrame:
        """The current commits."""
        return self.current(COMMITS)

    @cached_property
    def pull_requests(self) -> DataFrame:
        """The current pull requests, with their merge flag and cycle time."""
        return intermediate.with_pull_request_measures(self.current(PULL_REQUESTS))

    @cached_property
    def sized_pull_requests(self) -> DataFrame:
        """``pull_requests`` with counts of changed lines and files."""
        return marts.build_pull_request_sizes(
            self.pull_requests, self.current(PULL_REQUEST_DETAILS)
        )

    @cached_property
    def issues(self) -> DataFrame:
        """The current issues, with their closed flag and resolution time."""
        return intermediate.with_issue_measures(self.current(ISSUES))

    @cached_property
    def contributions(self) -> DataFrame:
        """The union of the current commits and pull requests."""
        return intermediate.contributions(self.commits, self.pull_requests)

    @cached_property
    def repositories(self) -> DataFrame:
        """The repositories source table."""
        return read_repositories(self.spark, self.data_dir)

    def source(self, name: str) -> DataFrame:
        """Read a raw table or the repositories table by name."""
        return (
            self.repositories
            if name == "repositories"
            else self.raw.read(RAW_TABLES[name])
        )

    def relation(self, name: str, settings: Settings) -> DataFrame:
        """Return a source table or model by name, inlining all upstream dependencies."""
        if name not in MODELS:
            return self.source(name)
        return MODELS[name].build(
            lambda upstream: self.relation(upstream, settings), settings
        )
