"""Command-line interface to load, build, test and query a warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame

from repo_pulse.ingest.details import load_details
from repo_pulse.ingest.loader import load_pages
from repo_pulse.models.activity import RAW_TABLES, Activity
from repo_pulse.models.catalog import CORE_MODELS, MODELS, Model, with_upstream
from repo_pulse.plans import reports
from repo_pulse.plans.build import (
    BuildFailed,
    build,
    build_gated,
    release,
    report_tests,
)
from repo_pulse.plans.incremental import with_incremental_staging
from repo_pulse.plans.layout import with_partitioned_facts
from repo_pulse.plans.warehouse import Warehouse
from repo_pulse.queries import discover_queries
from repo_pulse.session import build_session
from repo_pulse.settings import Settings
from repo_pulse.sources.raw_store import LoadRun, RawStore
from repo_pulse.sources.storage import Location
from repo_pulse.sources.tables import read_detail_responses, read_page_files, read_pages

log = logging.getLogger(__name__)

OPTIONS = {
    "--data": {
        "required": True,
        "help": "the folder of the raw tables, pages and repositories",
    },
    "--raw": {
        "help": "keep appended rows in this folder, and leave the data folder untouched"
    },
    "--page-files": {
        "help": "read pages from <entity>/<repo_id>/<listing_id>/<page_no>.json here"
    },
    "--warehouse": {"required": True, "help": "the folder of the published models"},
    "--name": {
        "help": "the prefix of the catalog namespaces; by default made from the folder"
    },
    "--select": {
        "nargs": "+",
        "choices": MODELS,
        "metavar": "MODEL",
        "help": "and their inputs",
    },
    "--ungated": {
        "action": "store_true",
        "help": "publish every model without testing any",
    },
    "--incremental": {
        "action": "store_true",
        "help": "stage only what is new since the last time",
    },
    "--target": {"help": "where the query keeps its tables, checkpoint or model"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the time to report as of; by default now",
    },
    "--loaded-at": {
        "type": datetime.fromisoformat,
        "help": "the load's time; by default now",
    },
    "--start-date": {
        "type": date.fromisoformat,
        "help": "where loading and reporting begin",
    },
    "--active-months": {"type": int, "help": "how long a contributor counts as active"},
    "--concentration-pct": {
        "type": int,
        "help": "the share of merges that makes up the core",
    },
    "statement": {"help": "one SQL query, which names models without their namespace"},
    "query": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}
SETTINGS_OPTIONS = ("--now", "--start-date", "--active-months", "--concentration-pct")
DATA_OPTIONS = ("--data", "--raw")
LOAD_OPTIONS = ("--page-files", "--loaded-at")
WAREHOUSE_OPTIONS = ("--warehouse", "--name")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a data test failed or a source is stale."""
    parser = argparse.ArgumentParser(prog="repo_pulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, select=None, incremental=False)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    add_command("load", _load, *DATA_OPTIONS, *LOAD_OPTIONS, "--start-date")
    add_command("load-details", _load_details, *DATA_OPTIONS, "--loaded-at", "--output")
    add_command(
        "build",
        _build,
        *DATA_OPTIONS,
        *WAREHOUSE_OPTIONS,
        "--select",
        "--ungated",
        "--incremental",
        *SETTINGS_OPTIONS,
    )
    add_command("test", _test, *DATA_OPTIONS, *WAREHOUSE_OPTIONS, "--select")
    add_command(
        "refresh",
        _refresh,
        *DATA_OPTIONS,
        *LOAD_OPTIONS,
        *WAREHOUSE_OPTIONS,
        "--incremental",
        *SETTINGS_OPTIONS,
    )
    add_command("summary", _summary, *WAREHOUSE_OPTIONS, "--output")
    add_command("sql", _sql, "statement", *WAREHOUSE_OPTIONS, "--output")
    query_parser = add_command(
        "query", _query, "query", "--data", "--target", "--output", *SETTINGS_OPTIONS
    )
    query_parser.add_argument(
        "--warehouse", help="read this warehouse's staged tables where they suffice"
    )
    add_command("superseded", _list_superseded, *WAREHOUSE_OPTIONS)
    add_command("docs", _docs)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("repo_pulse").setLevel(logging.INFO)
    try:
        options.run(options)
    except BuildFailed as exc:
        log.error("%s", exc)
        return 1
    return 0


def _load(options: argparse.Namespace) -> None:
    """Append new items from the landed pages to the raw tables."""
    start_date = _build_settings(options).start_date
    load_pages(
        _read_landed_pages(options),
        _create_activity(options).raw,
        _create_load_run(options),
        start_date,
    )


def _load_details(options: argparse.Namespace) -> None:
    """Append landed pull request sizes and list the pull requests that still need fetching."""
    activity = _create_activity(options)
    responses = read_detail_responses(activity.spark, options.data)
    load_report = load_details(responses, activity.raw, _create_load_run(options))
    pending = load_report.filter("status_after != 'fresh'")
    _output_results(
        pending.select("repo_id", "record_id", "outcome", "status_after"),
        options.output,
    )


def _build(options: argparse.Namespace) -> None:
    """Publish and test the models, skipping everything downstream of a failed test."""
    warehouse = _attach_warehouse(options)
    build_fn = build if options.ungated else build_gated
    build_fn(
        _create_activity(options),
        warehouse,
        _build_settings(options),
        _get_models(options, warehouse),
    )


def _test(options: argparse.Namespace) -> None:
    """Run the declared tests on the raw tables and the published models."""
    warehouse = _attach_warehouse(options)
    _report_test_results(
        report_tests(
            _create_activity(options), warehouse, _get_models(options, warehouse)
        )
    )


def _refresh(options: argparse.Namespace) -> None:
    """Load, check freshness, build and test, skipping everything downstream of a failure."""
    warehouse = _attach_warehouse(options)
    settings = _build_settings(options)
    models = _get_models(options, warehouse)
    run = _create_load_run(options)
    results_table = warehouse.audit_table("run_results")
    try:
        release(
            _read_landed_pages(options),
            _create_activity(options),
            warehouse,
            settings,
            run,
            models,
        )
    except BuildFailed:
        _output_results(results_table.read())
        raise
    _output_results(results_table.read())


def _summary(options: argparse.Namespace) -> None:
    """Report the latest periods of the three KPIs."""
    _output_results(reports.summary(_attach_warehouse(options)), options.output)


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query over the raw tables and the published models."""
    _output_results(_attach_warehouse(options).sql(options.statement), options.output)


def _query(options: argparse.Namespace) -> None:
    """Run one of the library's queries over a data folder."""
    query = discover_queries()[options.query]
    paths = {"target": options.target, "warehouse": options.warehouse}
    available_kwargs = {
        "settings": _build_settings(options),
        **paths,
        **_get_setting_overrides(options),
    }
    query_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(query).parameters
        if name in available_kwargs
    }
    _output_results(
        query(build_session(), options.data, **query_kwargs), options.output
    )


def _list_superseded(options: argparse.Namespace) -> None:
    """List the folders of earlier table versions, which a retention job may remove."""
    print(*_attach_warehouse(options).superseded(), sep="\n")


def _docs(_: argparse.Namespace) -> None:
    """Describe every model, its inputs, its columns and its tests, in Markdown."""
    print(*reports.render_model_docs(MODELS.values()), sep="\n")


def _get_setting_overrides(options: argparse.Namespace) -> dict[str, object]:
    values = {
        field.name: getattr(options, field.name, None) for field in fields(Settings)
    }
    return {name: value for name, value in values.items() if value is not None}


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(**_get_setting_overrides(options))


def _create_load_run(options: argparse.Namespace) -> LoadRun:
    return LoadRun(options.loaded_at) if options.loaded_at else LoadRun()


def _create_activity(options: argparse.Namespace) -> Activity:
    spark = build_session()
    raw_store = RawStore.at(spark, options.data)
    if options.raw:
        raw_store = raw_store.clone(Location(spark, options.raw), RAW_TABLES.values())
    return Activity(spark, options.data, raw_store)


def _attach_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse.at(build_session(), options.warehouse, options.name).attach()


def _get_models(options: argparse.Namespace, warehouse: Warehouse) -> Sequence[Model]:
    selected_models = with_upstream(options.select) if options.select else CORE_MODELS
    models = with_partitioned_facts(selected_models)
    return (
        with_incremental_staging(models, warehouse) if options.incremental else models
    )


def _read_landed_pages(options: argparse.Namespace) -> DataFrame:
    if options.page_files:
        return read_page_files(build_session(), options.page_files)
    return read_pages(build_session(), options.data)


def _report_test_results(report: DataFrame) -> None:
    _output_results(report.orderBy("table_name", "column_name", "test_name"))
    if failed_count := report.filter("NOT passed").count():
        raise BuildFailed(f"{failed_count} data tests failed")


def _output_results(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
        return
    for line in reports.render_markdown_table(df):
        print(line)
