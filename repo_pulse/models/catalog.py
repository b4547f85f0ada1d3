"""Catalog of published models, with their inputs, queries, columns and data tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from repo_pulse.entities import (
    COMMITS,
    ENTITIES,
    ISSUES,
    PULL_REQUEST_DETAILS,
    PULL_REQUESTS,
)
from repo_pulse.models import glossary, history, intermediate, kpis, marts, staging
from repo_pulse.quality.data_tests import DataTest, not_null, primary_key
from repo_pulse.settings import Settings
from repo_pulse.sources import schemas
from repo_pulse.sources.raw_store import RawStore
from repo_pulse.sources.versioned import VersionedTable

LAYERS = ("staging", "intermediate", "marts")

RAW_TESTS = not_null("record_id", "data", "loaded_at", "batch_id")


@dataclass(frozen=True, eq=False)
class Relation:
    """A published warehouse table or view. ``models.glossary`` describes its columns."""

    name: str
    layer: str
    description: str
    columns: Sequence[str]
    tests: Sequence[DataTest] = ()

    def meaning(self, column: str) -> str:
        """Return a column's description, preferring any override for this relation."""
        return (
            glossary.DESCRIPTIONS_BY_RELATION.get(self.name, {}).get(column)
            or glossary.COLUMN_DESCRIPTIONS[column]
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Model(Relation):
    """A relation derived from other relations and the run's settings.

    Attributes:
        inputs: Upstream models and source tables, in the order they are passed to ``query``.
        query: The transformation, called with the input DataFrames followed by the settings.
        settings_used: The settings attributes that ``query`` reads.
        view_measures: For a view, SQL expressions for the columns added to its single input.
        upkeep: If set, the build calls this instead of ``query`` to update a stored table, and
            publishes that table's files directly.
        partitioned: Whether the build partitions the fact table as described in ``plans.layout``.
        lazy: Whether to skip rebuilding the published table when its input tables and settings
            are unchanged.
    """

    inputs: Sequence[str]
    query: Callable[..., DataFrame]
    settings_used: Sequence[str] = ()
    view_measures: Sequence[str] = ()
    upkeep: Callable[[RawStore], VersionedTable] | None = None
    partitioned: bool = False
    lazy: bool = False

    @property
    def kind(self) -> str:
        """The model's materialization: ``view`` or ``table``."""
        return "view" if self.view_measures else "table"

    def build(
        self, read_input: Callable[[str], DataFrame], settings: Settings
    ) -> DataFrame:
        """Build the model's DataFrame, loading each input by name with ``read_input``."""
        return self.query(*map(read_input, self.inputs), settings).selectExpr(
            *self.columns
        )


SOURCES = {
    entity: Relation(
        name=entity.table,
        layer="raw",
        description=f"One row each time a run stored one of the {entity.name.replace('_', ' ')}.",
        columns=schemas.RAW_SCHEMA.names,
        tests=RAW_TESTS,
    )
    for entity in ENTITIES
}

STG_COMMITS = Model(
    name="stg_commits",
    layer="staging",
    description="One typed row per commit, from its current snapshot.",
    inputs=["raw_commits"],
    query=lambda raw, _: staging.stage(raw, COMMITS),
    columns="""record_id repo_id commit_sha authored_at author_login author_id is_merge_commit
        is_bot""".split(),
    tests=primary_key("commit_sha"),
)

STG_PULL_REQUESTS = Model(
    name="stg_pull_requests",
    layer="staging",
    description="One typed row per pull request, in its latest loaded state.",
    inputs=["raw_pull_requests"],
    query=lambda raw, _: staging.stage(raw, PULL_REQUESTS),
    columns="""record_id repo_id pr_number created_at updated_at closed_at merged_at author_login
        author_id is_bot state is_draft merge_commit_sha commit_count""".split(),
    tests=primary_key("pr_number", within=["repo_id"]),
)

STG_ISSUES = Model(
    name="stg_issues",
    layer="staging",
    description="One typed row per issue, in its latest loaded state.",
    inputs=["raw_issues"],
    query=lambda raw, _: staging.stage(raw, ISSUES),
    columns="""record_id repo_id issue_number title state created_at closed_at updated_at
        author_login author_id is_bot comment_count labels""".split(),
    tests=primary_key("issue_number", within=["repo_id"]),
)

INT_PULL_REQUESTS = Model(
    name="int_pull_requests",
    layer="intermediate",
    description="The staged pull requests with their merge flag and cycle time.",
    inputs=["stg_pull_requests"],
    query=lambda staged, _: intermediate.with_pull_request_measures(staged),
    view_measures=intermediate.PULL_REQUEST_MEASURES,
    columns=[*STG_PULL_REQUESTS.columns, "is_merged", "cycle_time_hours"],
)

INT_ISSUES = Model(
    name="int_issues",
    layer="intermediate",
    description="The staged issues with their closed flag and resolution time.",
    inputs=["stg_issues"],
    query=lambda staged, _: intermediate.with_issue_measures(staged),
    view_measures=intermediate.ISSUE_MEASURES,
    columns=[*STG_ISSUES.columns, "is_closed", "resolution_time_hours"],
)

DIM_CONTRIBUTORS = Model(
    name="dim_contributors",
    layer="marts",
    description="One row per account that wrote a commit or a pull request, bots included.",
    inputs=["stg_commits", "stg_pull_requests"],
    query=marts.contributors,
    settings_used=["active_since"],
    columns="""author_id author_login is_bot first_contribution_at last_contribution_at
        is_active""".split(),
    tests=primary_key("author_id")
    + not_null("author_login", "first_contribution_at", "last_contribution_at"),
)

FACT_PULL_REQUESTS = Model(
    name="fact_pull_requests",
    layer="marts",
    description="One row per pull request, whatever its state or author.",
    inputs=["int_pull_requests"],
    query=lambda pull_requests, _: pull_requests,
    columns="""record_id repo_id pr_number author_id is_bot is_draft state created_at merged_at
        is_merged cycle_time_hours commit_count""".split(),
    tests=primary_key("pr_number", within=["repo_id"]),
)

FACT_ISSUES = Model(
    name="fact_issues",
    layer="marts",
    description="One row per issue, whatever its state or author.",
    inputs=["int_issues"],
    query=lambda issues, _: issues,
    columns="""record_id repo_id issue_number author_id is_bot state created_at closed_at is_closed
        resolution_time_hours comment_count labels""".split(),
    tests=primary_key("issue_number", within=["repo_id"]),
)

FACT_ISSUES_MONTHLY = Model(
    name="fact_issues_monthly",
    layer="marts",
    description="Issue resolution health: issues opened and closed in each complete month.",
    inputs=["int_issues"],
    query=kpis.issue_resolution,
    settings_used=["complete_months"],
    columns="month opened_count closed_count closed_to_opened_ratio ratio_mom_change".split(),
    tests=primary_key("month"),
)

FACT_PULL_REQUESTS_MONTHLY = Model(
    name="fact_pull_requests_monthly",
    layer="marts",
    description="Cycle time: the merges of each complete month, without drafts and bots.",
    inputs=["int_pull_requests"],
    query=kpis.cycle_time,
    settings_used=["complete_months"],
    columns="month total_merged_prs avg_cycle_time_hours cycle_time_mom_change".split(),
    tests=primary_key("month"),
)

MART_CONTRIBUTOR_CONCENTRATION = Model(
    name="mart_contributor_concentration",
    layer="marts",
    description="How few people account for most merged pull requests of each finished quarter.",
    inputs=["fact_pull_requests"],
    query=marts.contributor_concentration,
    settings_used=["finished_quarters", "concentration_pct"],
    columns="quarter total_quarter_prs total_contributors contributors_for_80pct".split(),
    tests=primary_key("quarter"),
)

MART_CONTRIBUTOR_ACTIVITY = Model(
    name="mart_contributor_activity",
    layer="marts",
    description="The pull requests and issues of each active human contributor, busiest first.",
    inputs=["dim_contributors", "fact_pull_requests", "fact_issues"],
    query=lambda contributors, pull_requests, issues, _: marts.build_contributor_activity(
        contributors, pull_requests, issues
    ),
    columns="""author_id author_login first_contribution_at avg_cycle_time_hours total_prs
        merged_prs merge_rate total_issues_opened""".split(),
    tests=primary_key("author_id"),
)

DIM_USERS = Model(
    name="dim_users",
    layer="marts",
    description="One row per account with any commit, pull request or issue.",
    inputs=["stg_commits", "stg_pull_requests", "stg_issues"],
    query=lambda commits, pull_requests, issues, _: marts.build_dim_users(
        commits, pull_requests, issues
    ),
    columns="""author_id author_login is_bot first_activity_at last_activity_at commit_count
        pr_count issue_count is_code_contributor""".split(),
    tests=primary_key("author_id"),
)

DIM_REPOSITORIES = Model(
    name="dim_repositories",
    layer="marts",
    description="One row per repository that is listed or has records, with its totals.",
    inputs=["repositories", "stg_commits", "stg_pull_requests", "stg_issues"],
    query=marts.repositories,
    settings_used=["now"],
    columns="""repo_id full_name main_language is_archived commit_count pr_count issue_count
        open_prs open_issues contributor_count last_contribution_at""".split(),
)

FACT_PULL_REQUEST_SIZES = Model(
    name="fact_pull_request_sizes",
    layer="marts",
    description="One row per pull request, with the lines and files that it changes.",
    inputs=["int_pull_requests", "raw_pull_request_details"],
    query=lambda pull_requests, raw, _: marts.build_pull_request_sizes(
        pull_requests, staging.stage(raw, PULL_REQUEST_DETAILS)
    ),
    columns="""record_id repo_id pr_number cycle_time_hours additions deletions changed_files
        commit_count lines_changed details_status""".split(),
)

ISSUE_STATE_HISTORY = Model(
    name="issue_state_history",
    layer="marts",
    description="One row per version of an issue's state, closing time and labels.",
    inputs=["raw_issues"],
    query=lambda raw, _: history.build_issue_history(raw),
    columns="record_id version_no repo_id state closed_at labels valid_from valid_to".split(),
)

DIM_MONTHS = Relation(
    name="dim_months",
    layer="marts",
    description="The calendar: one row per complete month of the reporting period.",
    columns="month previous_month quarter year days_in_month".split(),
)

STAGING_MODELS = {
    COMMITS: STG_COMMITS,
    PULL_REQUESTS: STG_PULL_REQUESTS,
    ISSUES: STG_ISSUES,
}

# Models published by a default build, in dependency order.
CORE_MODELS = (
    *STAGING_MODELS.values(),
    INT_PULL_REQUESTS,
    INT_ISSUES,
    DIM_CONTRIBUTORS,
    FACT_PULL_REQUESTS,
    FACT_ISSUES,
    FACT_ISSUES_MONTHLY,
    FACT_PULL_REQUESTS_MONTHLY,
    MART_CONTRIBUTOR_CONCENTRATION,
    MART_CONTRIBUTOR_ACTIVITY,
)
# Raw tables, plus the core models that are materialized as tables.
CORE_TABLES = (
    *SOURCES.values(),
    *(model for model in CORE_MODELS if model.kind == "table"),
)
OPTIONAL_MODELS = (
    DIM_USERS,
    DIM_REPOSITORIES,
    FACT_PULL_REQUEST_SIZES,
    ISSUE_STATE_HISTORY,
)

MODELS = {model.name: model for model in CORE_MODELS + OPTIONAL_MODELS}
RELATIONS = {
    relation.name: relation
    for relation in (*SOURCES.values(), *MODELS.values(), DIM_MONTHS)
}


def with_upstream(names: Iterable[str]) -> list[Model]:
    """Return the named models and their transitive upstream models, in dependency order."""
    required = {MODELS[name].name for name in names}
    for model in reversed(MODELS.values()):
        if model.name in required:
            required.update(model.inputs)
    return [model for model in MODELS.values() if model.name in required]


def raw_sources(name: str) -> list[str]:
    """Return a relation's transitive source tables, sorted. A source table resolves to itself."""
    if name not in MODELS:
        return [name]
    return sorted(
        {source for upstream in MODELS[name].inputs for source in raw_sources(upstream)}
    )
