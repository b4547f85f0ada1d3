"""Build and test models in dependency order."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Container, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from repo_pulse.entities import ENTITIES, Entity
from repo_pulse.ingest.loader import load_pages
from repo_pulse.models.activity import Activity
from repo_pulse.models.catalog import (
    CORE_MODELS,
    MODELS,
    RAW_TESTS,
    Model,
    with_upstream,
)
from repo_pulse.operators.frames import union_all
from repo_pulse.plans.layout import LAYOUTS, publish_partitioned
from repo_pulse.plans.warehouse import Warehouse
from repo_pulse.quality import monitors
from repo_pulse.quality.data_tests import REPORT_COLUMNS, run_tests
from repo_pulse.session import run_concurrently
from repo_pulse.settings import Settings
from repo_pulse.sources.raw_store import LoadRun
from repo_pulse.sources.tables import create_local_df

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = (
    "relation_name string, status string, failed_tests bigint, row_count bigint"
)


class ModelOutcome(NamedTuple):
    """The result of one model in a gated build: ``passed``, ``failed`` or ``skipped``."""

    relation_name: str
    status: str
    failed_tests: int | None = None
    row_count: int | None = None


class BuildFailed(RuntimeError):
    """Raised when tests fail or sources are stale. Unaffected models are still built.

    ``report`` holds the DataFrame that the job would have returned, if any.
    """

    report: DataFrame | None = None


def build(
    activity: Activity,
    warehouse: Warehouse,
    settings: Settings,
    models: Sequence[Model] = CORE_MODELS,
) -> None:
    """Publish each model from its published inputs, so every payload is parsed only once.

    Every model is fully overwritten, so an interrupted build is safe to rerun.
    """
    _open_sources(activity, warehouse, models)
    for level in _group_by_dependency_level(models):
        run_concurrently(
            warehouse.spark,
            lambda model: _publish(model, activity, warehouse, settings),
            level,
        )


def open_or_build(
    activity: Activity, settings: Settings, target: str | None, models: Sequence[Model]
) -> Warehouse:
    """Open ``activity.warehouse`` as is if set; otherwise build a warehouse at ``target``."""
    warehouse = Warehouse.at(activity.spark, activity.warehouse or target)
    if not activity.warehouse:
        build(activity, warehouse, settings, models)
    return warehouse.attach()


def build_gated(
    activity: Activity,
    warehouse: Warehouse,
    settings: Settings,
    models: Sequence[Model] = CORE_MODELS,
    stale: Collection[str] = (),
) -> None:
    """Publish and then test each model, skipping everything downstream of a failure.

    Raw tables are tested first, and those in ``stale`` count as failed. A skipped model keeps
    its previous version. Outcomes are written to the ``source_results`` and ``run_results``
    audit tables, and ``BuildFailed`` is raised if anything failed.
    """
    _open_sources(activity, warehouse, models)
    raw_results = _collect_and_record_report(
        union_all(_build_source_test_reports(activity, models)), warehouse
    )
    failure_counts = Counter(
        result.table_name for result in raw_results if not result.passed
    )
    failed = {*failure_counts, *stale}
    blocked = set(failed)
    source_tables = (entity.table for entity in _get_source_entities(models))
    source_outcomes = [
        ModelOutcome(t, "failed" if t in failed else "passed", failure_counts[t])
        for t in source_tables
    ]
    _store_outcomes(warehouse, "source_results", source_outcomes)

    def build_and_test(model: Model) -> ModelOutcome:
        if blocked.intersection(model.inputs):
            return ModelOutcome(model.name, "skipped")
        _publish(model, activity, warehouse, settings)
        row_counts = {outcome.relation_name: outcome.row_count for outcome in outcomes}
        if model.kind == "view" and not model.tests and model.inputs[0] in row_counts:
            # A view only adds columns to its input, so reuse the input's row count.
            return ModelOutcome(model.name, "passed", 0, row_counts[model.inputs[0]])
        return _run_model_tests(model, warehouse)

    outcomes = []
    for level in _group_by_dependency_level(models):
        outcomes += run_concurrently(warehouse.spark, build_and_test, level).values()
        blocked.update(name for name, status, *_ in outcomes if status != "passed")
    _store_outcomes(warehouse, "run_results", outcomes)
    failed.update(name for name, status, *_ in outcomes if status == "failed")
    if failed:
        raise BuildFailed(f"checks failed on {', '.join(sorted(failed))}")


def build_single_model(
    model: Model, activity: Activity, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Publish one model, report its test results and return its DataFrame.

    Upstream models are inlined, so only the required columns are computed. The exceptions, which
    are materialized, are a view's base table and any table that would be computed twice.
    """
    lineage = with_upstream([model.name])
    consumer_counts = Counter(name for consumer in lineage for name in consumer.inputs)
    materialized = [
        m
        for m in lineage
        if m is model or consumer_counts[m.name] > 1 or model.kind == "view"
    ]
    for node in materialized:
        _publish(
            node,
            activity,
            warehouse,
            settings,
            inlined=set(lineage) - set(materialized),
        )
    if model.tests:
        _run_model_tests(model, warehouse)
    return warehouse.table(model.name).select(*model.columns)


def report_tests(
    activity: Activity, warehouse: Warehouse, models: Sequence[Model] = CORE_MODELS
) -> DataFrame:
    """Run all tests on the published models and their raw tables, without stopping on failure.

    Writes the report to the ``data_tests`` audit table and returns it.
    """
    reports = _build_source_test_reports(activity, models) + [
        run_tests(model.name, warehouse.table(model.name), model.tests)
        for model in models
        if model.tests
    ]
    audit_table = warehouse.audit_table("data_tests")
    audit_table.replace(union_all(reports).select(*REPORT_COLUMNS))
    return audit_table.read()


def refresh(
    pages_df: DataFrame,
    activity: Activity,
    warehouse: Warehouse,
    settings: Settings,
    models: Sequence[Model] = CORE_MODELS,
) -> DataFrame:
    """Replay a refresh as of ``settings.now``: load the pages, build and return the test report.

    Every model is published regardless of test results. Use ``release`` for the daily job.
    """
    load_pages(pages_df, activity.raw, LoadRun(settings.now), settings.start_date)
    build(activity, warehouse, settings, models)
    return report_tests(activity, warehouse, models)


def release(
    pages_df: DataFrame,
    activity: Activity,
    warehouse: Warehouse,
    settings: Settings,
    run: LoadRun,
    models: Sequence[Model] = CORE_MODELS,
) -> None:
    """Run the daily job: load the pages as ``run``, check freshness and call ``build_gated``.

    Nothing downstream of a stale raw table or a failed test is overwritten. The freshness of every
    table and repository is written to the ``freshness`` audit table.
    """
    load_pages(pages_df, activity.raw, run, settings.start_date)
    audit_table = warehouse.audit_table("freshness")
    audit_table.replace(
        monitors.freshness(activity.raw.tables(), activity.repositories, settings.now)
    )
    stale_rows = (
        audit_table.read().filter("repo_id IS NULL AND status = 'error'").collect()
    )
    stale = [
        entity.table
        for entity in ENTITIES
        if entity.name in {row.entity for row in stale_rows}
    ]
    build_gated(activity, warehouse, settings, models, stale)


def _store_outcomes(
    warehouse: Warehouse, name: str, outcomes: Sequence[ModelOutcome]
) -> None:
    warehouse.audit_table(name).replace(
        create_local_df(warehouse.spark, outcomes, OUTCOME_SCHEMA)
    )


def _group_by_dependency_level(models: Sequence[Model]) -> Iterator[list[Model]]:
    """Yield groups of models that depend only on earlier groups and can be built concurrently."""
    pending = {model.name: model for model in models}
    while pending:
        ready = [
            name
            for name, model in pending.items()
            if pending.keys().isdisjoint(model.inputs)
        ]
        yield [pending.pop(name) for name in ready]


def _publish(
    model: Model,
    activity: Activity,
    warehouse: Warehouse,
    settings: Settings,
    inlined: Container[Model] = (),
) -> None:
    def read_input(name: str) -> DataFrame:
        if name not in MODELS:
            return activity.source(name)
        if MODELS[name] in inlined:
            return MODELS[name].build(read_input, settings)
        return warehouse.table(name)

    fingerprint = _build_fingerprint(model, warehouse, settings)
    if fingerprint and fingerprint == warehouse.stored(model.name).notes():
        warehouse.register(model)
        log.info("%s is up to date", warehouse.full_name(model.name))
        return
    if model.kind == "view":
        warehouse.publish_view(model)
    elif model.upkeep:
        warehouse.stored(model.name).follow(model.upkeep(activity.raw), model.columns)
        warehouse.register(model)
    elif model.name in LAYOUTS and (
        model.partitioned or warehouse.is_partitioned(model.name)
    ):
        publish_partitioned(
            LAYOUTS[model.name],
            model.build(read_input, settings),
            warehouse,
            fingerprint,
        )
    else:
        warehouse.publish(model, model.build(read_input, settings), notes=fingerprint)
    log.info("published %s", warehouse.full_name(model.name))


def _build_fingerprint(
    model: Model, warehouse: Warehouse, settings: Settings
) -> dict[str, object]:
    """Return a fingerprint of everything that determines a lazy model's table.

    The fingerprint is empty if the model must always be rebuilt. Every write creates a uniquely
    named folder, so a table's folder names identify its contents.
    """
    if not model.lazy or model.kind == "view" or not MODELS.keys() >= set(model.inputs):
        return {}
    input_models = (MODELS[name] for name in model.inputs)
    input_tables = (m.inputs[0] if m.kind == "view" else m.name for m in input_models)
    return {
        "inputs": {
            name: list(warehouse.stored(name).version().folders)
            for name in input_tables
        },
        "settings": {
            name: repr(getattr(settings, name)) for name in model.settings_used
        },
        "columns": list(model.columns),
        "partitioned": model.partitioned,
    }


def _run_model_tests(model: Model, warehouse: Warehouse) -> ModelOutcome:
    df = warehouse.table(model.name)
    if not model.tests:
        return ModelOutcome(model.name, "passed", 0, df.count())
    results = _collect_and_record_report(
        run_tests(model.name, df, model.tests), warehouse
    )
    failed_tests = sum(not result.passed for result in results)
    row_count = df.count() if results[0].row_count is None else results[0].row_count
    return ModelOutcome(
        model.name, "failed" if failed_tests else "passed", failed_tests, row_count
    )


def _collect_and_record_report(report_df: DataFrame, warehouse: Warehouse) -> list[Row]:
    """Collect a report (one row per declared test), log it and append it to the test history."""
    results = report_df.collect()
    for result in results:
        level = logging.INFO if result.passed else logging.WARNING
        qualified_column = f"{result.table_name}.{result.column_name}"
        log.log(
            level,
            "%s on %s: %d failures",
            result.test_name,
            qualified_column,
            result.failures,
        )
    warehouse.add_to_history("test_history", [result.asDict() for result in results])
    return results


def _get_source_entities(models: Sequence[Model]) -> list[Entity]:
    inputs = {name for model in models for name in model.inputs}
    return [entity for entity in ENTITIES if entity.table in inputs]


def _open_sources(
    activity: Activity, warehouse: Warehouse, models: Sequence[Model]
) -> None:
    run_concurrently(
        activity.spark, activity.raw.check_schema, _get_source_entities(models)
    )
    warehouse.note_sources(activity.raw)


def _build_source_test_reports(
    activity: Activity, models: Sequence[Model]
) -> list[DataFrame]:
    return [
        run_tests(entity.table, activity.raw.read(entity), RAW_TESTS)
        for entity in _get_source_entities(models)
    ]
