"""Entry points for data quality checks. Each takes a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.entities import ENTITIES, PULL_REQUEST_DETAILS, Entity
from repo_pulse.models.activity import Activity
from repo_pulse.models.catalog import MODELS, STAGING_MODELS, with_upstream
from repo_pulse.models.intermediate import contributions
from repo_pulse.operators.frames import union_by_entity
from repo_pulse.plans.build import build, open_or_build, report_tests
from repo_pulse.plans.warehouse import Warehouse, find_referenced_relations
from repo_pulse.quality import monitors, quarantine, trace
from repo_pulse.session import run_concurrently
from repo_pulse.settings import PINNED_SETTINGS, Settings
from repo_pulse.sources.raw_store import RawStore
from repo_pulse.sources.storage import materialize, resolve_work_folder


def data_tests_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
) -> DataFrame:
    """Build the models and report the result of every declared model and raw table test."""
    reader = Activity(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    build(reader, warehouse, settings)
    return report_tests(reader, warehouse)


def staging_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage valid records, quarantine invalid ones and return one row per validation error.

    Invalid records are written to the ``quarantine`` audit table with their full payload. If there
    are any, a ``strict`` run then raises ``UnreadablePayloads`` and leaves the staging tables
    unchanged.
    """
    raw_store = RawStore.at(spark, data_dir)
    warehouse = Warehouse.at(spark, target)

    def validate_entity(entity: Entity) -> DataFrame:
        validated_df = quarantine.stage_with_validation(raw_store.read(entity), entity)
        return materialize(validated_df, resolve_work_folder(spark, "checked"))

    def publish_valid_records(entity: Entity) -> None:
        warehouse.publish(
            STAGING_MODELS[entity], quarantine.filter_valid(validated_dfs[entity])
        )

    validated_dfs = run_concurrently(spark, validate_entity, ENTITIES)
    rejected_dfs = {
        entity: quarantine.filter_rejected(df) for entity, df in validated_dfs.items()
    }
    quarantine_table = warehouse.audit_table("quarantine")
    quarantine_table.replace(union_by_entity(rejected_dfs).hint("rebalance"))
    if strict and (rejected_count := quarantine_table.read().count()):
        raise quarantine.UnreadablePayloads(
            f"{rejected_count} records are in {quarantine_table.folder}"
        )
    run_concurrently(spark, publish_valid_records, ENTITIES)
    return (
        quarantine_table.read()
        .selectExpr("entity", "record_id", "repo_id", "inline(problems)")
        .select("entity", "record_id", "field_path", "repo_id", "reason", "raw_value")
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    warn_after_hours: int = monitors.WARN_AFTER_HOURS,
    error_after_hours: int = monitors.ERROR_AFTER_HOURS,
) -> DataFrame:
    """Report the time since each raw table's last load, overall and per non-archived repository."""
    reader = Activity(spark, data_dir)
    thresholds = (warn_after_hours, error_after_hours)
    return monitors.freshness(
        reader.raw.tables(), reader.repositories, settings.now, *thresholds
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw payload keys and types to detect schema drift that staging would hide."""
    raw_store = RawStore.at(spark, data_dir)
    return monitors.profile_payload_keys(
        raw_store.tables([*ENTITIES, PULL_REQUEST_DETAILS])
    )


def merged_pr_commit_check(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile merged PRs with loaded commits, counting missing, merge and squash commits."""
    reader = Activity(spark, data_dir, warehouse=warehouse)
    return monitors.reconcile_merges(reader.pull_requests, reader.commits)


def bot_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts the bot heuristic flags or cannot classify, with affected record counts."""
    reader = Activity(spark, data_dir)
    entity_dfs = (reader.commits, reader.pull_requests, reader.issues)
    return monitors.audit_bot_flags(contributions(*entity_dfs, extra=["author_type"]))


def odd_fact_trace(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    warehouse: str | None = None,
    statement: str = trace.ANOMALOUS_ROWS_SQL,
) -> DataFrame:
    """Return all raw snapshots of pull requests and issues with anomalous published timestamps.

    An existing ``warehouse`` is read as is. Otherwise, the models referenced by ``statement`` are
    built first. A custom statement can join raw tables and models by name and use ``:now``. It
    must select ``entity``, ``problem`` and the raw columns.
    """
    models = with_upstream(
        name for name in find_referenced_relations(statement) if name in MODELS
    )
    built_warehouse = open_or_build(
        Activity(spark, data_dir, warehouse=warehouse), settings, target, models
    )
    return trace.number_snapshots(built_warehouse.sql(statement, {"now": settings.now}))
