"""Partitioning and clustering for the two large fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, trunc

from repo_pulse.functions.periods import midnight, utc_date
from repo_pulse.models.catalog import FACT_ISSUES, FACT_PULL_REQUESTS, Model
from repo_pulse.plans.warehouse import Warehouse


class PartitionedFact(NamedTuple):
    """A fact model, its timestamp column for monthly partitioning and its measure in hours."""

    model: Model
    time: str
    hours: str


PARTITIONED_FACTS = (
    PartitionedFact(FACT_PULL_REQUESTS, "merged_at", "cycle_time_hours"),
    PartitionedFact(FACT_ISSUES, "created_at", "resolution_time_hours"),
)
LAYOUTS = {fact.model.name: fact for fact in PARTITIONED_FACTS}


def with_partitioned_facts(models: Iterable[Model]) -> list[Model]:
    """Return the models with the large facts partitioned. Later builds preserve this layout."""
    return [replace(m, partitioned=True) if m.name in LAYOUTS else m for m in models]


def publish_partitioned(
    fact: PartitionedFact,
    df: DataFrame,
    warehouse: Warehouse,
    metadata: Mapping | None = None,
) -> DataFrame:
    """Publish a fact table partitioned by month and clustered by author.

    Rows with a null timestamp are kept. Each file holds one sorted range of authors, so lookups
    can skip other files using Parquet statistics. Unlike hash bucketing, range partitioning
    spreads a skewed month or author across many files.
    """
    sort_cols = ["partition_day", "author_id", "record_id"]
    dated_df = df.withColumn("partition_day", trunc(utc_date(fact.time), "month"))
    clustered_df = dated_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return warehouse.publish(
        fact.model, clustered_df, partition_by=["partition_day"], notes=metadata
    )


def compute_partition_totals(
    fact: PartitionedFact, published_df: DataFrame
) -> DataFrame:
    """Return the row count, distinct author count and total hours per fact table partition."""
    return published_df.groupBy(midnight("partition_day").alias("partition_month")).agg(
        count("*").alias("row_count"),
        count_distinct("author_id").alias("author_count"),
        F.sum(fact.hours).alias("total_hours"),
    )
