"""Ingestion audits: bad pages, records missed by the high-water mark, and row counts per run."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from repo_pulse.entities import ENTITIES, Entity
from repo_pulse.functions.payload import text, with_fields
from repo_pulse.ingest.marks import extract_all_item_dates, mark
from repo_pulse.ingest.pages import classify_pages, extract_page_items
from repo_pulse.operators.frames import (
    union_by_entity,
    fill_missing_rows,
    join_totals,
    union_all,
)
from repo_pulse.sources.storage import materialize, resolve_work_folder


def explode_page_elements(pages: DataFrame) -> DataFrame:
    """Classify pages and explode them to one row per element, with ``position`` and ``item_id``.

    ``item_id`` is null if the element has no id. A page without elements keeps one row.
    """
    elements = classify_pages(pages).selectExpr(
        "* EXCEPT (objects)", "posexplode_outer(objects) AS (position, data)"
    )
    id_fields = {f"{entity.name}_id": text(entity.id_path) for entity in ENTITIES}
    id_cases = " ".join(
        f"WHEN '{entity.name}' THEN {entity.name}_id" for entity in ENTITIES
    )
    return with_fields(elements, id_fields).selectExpr(
        *pages.columns, "verdict", "position", f"CASE entity {id_cases} END AS item_id"
    )


def audit_listings(elements: DataFrame) -> DataFrame:
    """Summarize response verdicts, missing pages and duplicate items per paginated request.

    ``elements`` is the output of ``explode_page_elements``.
    """
    # Count each page once, on the row of its first element.
    return (
        elements.withColumn("verdict", expr("if(position > 0, NULL, verdict)"))
        .groupBy("repo_id", "entity", "listing_id")
        .agg(
            expr("count(verdict) AS responses"),
            expr("count_if(verdict = 'usable') AS usable_pages"),
            expr("count_if(verdict = 'broken') AS broken_pages"),
            expr("count_if(verdict = 'rate_limited') AS rate_limited"),
            expr("count_if(verdict = 'failed') AS failed_pages"),
            expr(
                "greatest(max(page_no), 0)"
                " - count(DISTINCT if(verdict = 'usable' AND page_no > 0, page_no, NULL))"
            ).alias("missing_pages"),
            expr("count(item_id) AS item_count"),
            expr("count(position) - count(item_id) AS bad_elements"),
            expr("count(DISTINCT item_id) AS distinct_items"),
        )
    )


def find_missed_records(
    pages: DataFrame, raw_tables: Mapping[Entity, DataFrame], start_date: date
) -> DataFrame:
    """Find fetched records at or below the high-water mark that are ``absent`` or ``outdated``.

    These records hold data the raw tables lack, but the loader skips them because it requires
    dates strictly after the high-water mark.
    """
    record_keys = ["entity", "repo_id", "record_id"]
    fetched = (
        union_by_entity(
            {
                entity: extract_page_items(classify_pages(pages), entity)
                for entity in raw_tables
            }
        )
        .filter(~col("is_stray") & (col("item_date") > start_date.isoformat()))
        .select(*record_keys, "item_date")
    )
    stored = extract_all_item_dates(raw_tables).selectExpr(
        *record_keys, "coalesce(item_date, '') AS stored_date"
    )
    latest_dates = (
        union_all([fetched, stored])
        .groupBy(*record_keys)
        .agg(
            F.max("item_date").alias("item_date"),
            F.max("stored_date").alias("stored_date"),
        )
    )
    latest_dates = materialize(
        latest_dates, resolve_work_folder(pages.sparkSession, "record-dates")
    )
    high_water_marks = latest_dates.groupBy("entity", "repo_id").agg(
        mark("max(stored_date)", start_date).alias("mark")
    )
    new_or_updated = latest_dates.filter("item_date > coalesce(stored_date, '')")
    return (
        join_totals(new_or_updated, high_water_marks, ["entity", "repo_id"])
        .filter("item_date <= mark")
        .selectExpr(
            *record_keys,
            "item_date",
            "mark",
            "if(stored_date IS NULL, 'absent', 'outdated') AS reason",
        )
    )


def get_latest_missed_items(
    pages: DataFrame, missed_records: DataFrame, entity: Entity
) -> DataFrame:
    """Return the latest fetched payload for each ``entity`` record from ``find_missed_records``."""
    missed_for_entity = missed_records.filter(col("entity") == entity.name)
    return (
        extract_page_items(classify_pages(pages), entity)
        .filter("NOT is_stray")
        .join(missed_for_entity, ["repo_id", "record_id", "item_date"], "left_semi")
        .groupBy("repo_id", "record_id")
        .agg(F.max("data").alias("data"))
    )


def audit_batches(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the rows and records stored by each load run, per entity.

    Zero counts indicate an interrupted run, few new records indicate a reload, and more rows
    than distinct records indicate duplicate fetches.
    """
    run_keys = ["batch_id", "loaded_at"]
    raw_df = union_by_entity(raw_tables)
    row_counts = (
        with_fields(raw_df, {})
        .groupBy(*run_keys, "entity")
        .agg(
            count("*").alias("row_count"),
            count_distinct("repo_id").alias("repo_count"),
            count_if("is_damaged").alias("damaged_rows"),
        )
    )
    # This pass reads no payloads, and each window partition has at most one row per run.
    first_loaded_at = F.min("loaded_at").over(Window.partitionBy("entity", "record_id"))
    record_counts = (
        raw_df.select(*run_keys, "entity", "record_id")
        .distinct()
        .withColumn("is_new", col("loaded_at") == first_loaded_at)
        .groupBy(*run_keys, "entity")
        .agg(
            count("*").alias("distinct_records"),
            count_if("is_new").alias("new_records"),
        )
    )
    counts = row_counts.join(record_counts, [*run_keys, "entity"]).select(
        *run_keys,
        "entity",
        "row_count",
        "distinct_records",
        "repo_count",
        "new_records",
        "damaged_rows",
    )
    return fill_missing_rows(
        counts, run_keys, "entity", [entity.name for entity in raw_tables]
    ).fillna(0)
