"""Reports built from the published models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc

from repo_pulse.models.catalog import Model, Relation
from repo_pulse.operators.frames import union_with_source, union_all
from repo_pulse.plans.warehouse import Warehouse

# The source model of each KPI, and the mapping of its columns to the common KPI schema.
KPI_MODELS = {
    "issue_resolution": "fact_issues_monthly",
    "cycle_time": "fact_pull_requests_monthly",
    "concentration": "mart_contributor_concentration",
}
KPI_COLUMNS = {
    "issue_resolution": (
        "month AS period",
        "opened_count AS volume",
        "closed_count AS second_count",
        "closed_to_opened_ratio AS kpi_value",
        "ratio_mom_change AS kpi_change",
    ),
    "cycle_time": (
        "month AS period",
        "total_merged_prs AS volume",
        "avg_cycle_time_hours AS kpi_value",
        "cycle_time_mom_change AS kpi_change",
    ),
    "concentration": (
        "quarter AS period",
        "total_quarter_prs AS volume",
        "total_contributors AS second_count",
        "double(contributors_for_80pct) AS kpi_value",
    ),
}


def build_kpi_table(
    read_model: Callable[[str], DataFrame],
    period_limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Union the three KPI series into one table, loading models by name with ``read_model``.

    ``period_limits`` restricts each KPI to its N most recent periods. Period-over-period changes
    are computed on the full series, so the oldest period returned still has its change value.
    """
    kpi_dfs = {
        kpi: read_model(model).selectExpr(*KPI_COLUMNS[kpi])
        for kpi, model in KPI_MODELS.items()
    }
    for kpi, num_periods in (period_limits or {}).items():
        kpi_dfs[kpi] = kpi_dfs[kpi].orderBy(desc("period")).limit(num_periods)
    return union_with_source("kpi", kpi_dfs)


def summary(warehouse: Warehouse, months: int = 6, quarters: int = 8) -> DataFrame:
    """Return the latest periods of the three published KPIs for the periodic report."""
    period_limits = {
        "issue_resolution": months,
        "cycle_time": months,
        "concentration": quarters,
    }
    return build_kpi_table(warehouse.table, period_limits)


def build_model_inventory(warehouse: Warehouse, models: Sequence[Model]) -> DataFrame:
    """Return the row count and distinct author count of each published model."""

    def compute_model_stats(model: Model) -> DataFrame:
        author_count_sql = (
            "count(DISTINCT author_id)"
            if "author_id" in model.columns
            else "bigint(NULL)"
        )
        return warehouse.table(model.name).selectExpr(
            f"'{model.name}' AS relation_name",
            f"'{model.layer}' AS layer",
            f"'{model.kind}' AS kind",
            "count(*) AS row_count",
            f"{author_count_sql} AS author_count",
        )

    return union_all(map(compute_model_stats, models))


def row_counts(
    warehouse: Warehouse, relations: Sequence[Relation], name: str
) -> DataFrame:
    """Return each relation's currently published row count in the column ``name``."""
    warehouse.attach()
    tables = {relation.name: warehouse.table(relation.name) for relation in relations}
    count_dfs = {
        table_name: df.agg(count("*").alias(name)) for table_name, df in tables.items()
    }
    return union_with_source("relation_name", count_dfs)


def build_release_report(
    warehouse: Warehouse, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Join the latest release's stored freshness and run results with two ``row_counts`` outputs.

    ``after`` only needs to cover the raw tables. Rebuilt models use the published row count
    recorded during testing, and skipped models keep their previous row count.
    """
    result_dfs = (
        warehouse.audit_table(name).read() for name in ("source_results", "run_results")
    )
    freshness_df = warehouse.audit_table("freshness").read().filter("repo_id IS NULL")
    freshness_df = freshness_df.selectExpr(
        "concat('raw_', entity) AS relation_name", "status AS freshness"
    )
    return (
        union_all(result_dfs)
        .join(freshness_df, "relation_name", "left")
        .select("relation_name", "freshness", "status", "failed_tests", "row_count")
        .join(before, "relation_name")
        .join(after, "relation_name", "left")
        .withColumn("rows_after", coalesce("rows_after", "row_count", "rows_before"))
        .drop("row_count")
    )


def render_markdown_table(df: DataFrame) -> Iterator[str]:
    """Yield a DataFrame as Markdown table lines, fetching one partition at a time."""

    def format_row(cells: Sequence[str | None]) -> str:
        escaped_cells = (
            " ".join((cell or "").replace("|", r"\|").splitlines()) for cell in cells
        )
        return f"| {' | '.join(escaped_cells)} |"

    yield format_row(df.columns)
    yield format_row(["---"] * len(df.columns))
    renamed_df = df.toDF(*(f"cell_{index}" for index in range(len(df.columns))))
    string_df = renamed_df.select(
        *(col(name).cast("string") for name in renamed_df.columns)
    )
    yield from map(format_row, string_df.toLocalIterator())


def render_model_docs(models: Iterable[Model]) -> Iterator[str]:
    """Yield Markdown lines documenting each model's inputs, columns and tests."""
    for model in models:
        yield f"## {model.layer}.{model.name}\n"
        yield f"{model.description} A {model.kind} that reads {', '.join(model.inputs)}.\n"
        yield "| column | meaning | tests |\n| --- | --- | --- |"
        for column in model.columns:
            test_names = ", ".join(
                test.name for test in model.tests if test.column == column
            )
            yield f"| {column} | {model.meaning(column)} | {test_names} |"
        yield ""
