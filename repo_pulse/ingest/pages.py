"""Parse landed API responses into individual items.

A page is *usable* if its status is 200 and its body is one complete JSON array. Its *items* are
the elements that are objects and have an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from repo_pulse.entities import ENTITY_NAMES, Entity
from repo_pulse.functions.payload import (
    has_key,
    text,
    unescape_unicode_sql,
    with_fields,
    with_objects,
)
from repo_pulse.sources import schemas
from repo_pulse.sources.storage import Location, write_once


def classify_pages(pages: DataFrame) -> DataFrame:
    """Filter pages to known entities and add a ``verdict`` and the ``objects`` in each body.

    The verdict is ``usable``, ``broken`` (status 200 with a malformed body), ``rate_limited`` or
    ``failed``. For usable pages, ``objects`` is populated and ``body`` is set to null.
    """
    known_pages = pages.filter(col("entity").isin(*ENTITY_NAMES))
    verdict = (
        when(isnotnull("objects"), "usable")
        .when(col("status") == 200, "broken")
        .when(expr("status = 403 AND body RLIKE '(?i)rate limit'"), "rate_limited")
        .otherwise("failed")
    )
    return with_objects(known_pages, "if(status = 200, body, NULL)").withColumns(
        {"verdict": verdict, "body": expr("if(objects IS NULL, body, NULL)")}
    )


def extract_page_items(classified_pages: DataFrame, entity: Entity) -> DataFrame:
    """Explode an entity's pages from ``classify_pages`` into one row per item occurrence.

    Returns ``repo_id``, ``record_id``, the full payload as compact JSON in ``data``, its
    ``item_date`` as a string, and ``is_stray`` for items that belong to another entity.
    """
    fields = {"record_id": text(entity.id_path), "item_date": text(entity.date_path)}
    if entity.stray_key:
        fields["is_stray"] = has_key(entity.stray_key)
    entity_pages = classified_pages.filter(col("entity") == entity.name)
    return (
        with_fields(
            entity_pages.selectExpr("repo_id", "explode(objects) AS data"), fields
        )
        .filter("record_id IS NOT NULL")
        .selectExpr(
            "repo_id",
            "record_id",
            f"{unescape_unicode_sql('data')} AS data",
            "item_date",
            "is_stray" if entity.stray_key else "false AS is_stray",
        )
    )


def quarantine_unusable_pages(
    classified_pages: DataFrame, folder: Location, batch_id: str
) -> None:
    """Write a batch's unusable pages in full with a ``reason``, unless already written."""
    unusable_pages = classified_pages.filter("verdict != 'usable'")
    quarantine_df = unusable_pages.selectExpr(
        *schemas.PAGES_SCHEMA.names, "verdict AS reason"
    )
    write_once(
        quarantine_df.hint("rebalance"), folder / "unusable_pages" / f"run={batch_id}"
    )
