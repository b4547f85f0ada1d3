"""Approximate aggregates from mergeable sketches, avoiding the extra shuffles of exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from repo_pulse.functions.periods import period_start, within
from repo_pulse.models.intermediate import filter_reviewable
from repo_pulse.operators.frames import union_with_source
from repo_pulse.settings import Settings

# HyperLogLog with 2^15 buckets has a standard error of about 0.6%.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_monthly_contributor_sketches(
    contributions: DataFrame, settings: Settings
) -> DataFrame:
    """Count non-bot contributions and build an HLL sketch of their authors per complete month."""
    return (
        contributions.filter("author_id IS NOT NULL AND NOT is_bot")
        .filter(within("contributed_at", *settings.complete_months))
        .groupBy(period_start("contributed_at", "month").alias("month"))
        .agg(
            count("*").alias("contribution_count"),
            hll_sketch_agg(xxhash64("author_id"), SKETCH_BITS).alias("authors"),
        )
    )


def estimate_distinct_contributors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contributors per month, quarter, year and overall from monthly sketches."""
    periods = {
        grain: period_start("month", grain) for grain in ("month", "quarter", "year")
    }
    periods["total"] = lit(None)
    period_by_grain = map_from_arrays(lit(list(periods)), array(*periods.values()))
    return (
        sketches.select("*", explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.sum("contribution_count").alias("contribution_count"),
            hll_sketch_estimate(hll_union_agg("authors")).alias(
                "contributors_estimate"
            ),
        )
    )


def estimate_duration_quantiles(
    pull_requests: DataFrame, issues: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 of cycle and resolution time, per repository and overall.

    The overall rows have a null ``repo_id``.
    """
    durations = {
        "cycle_time": filter_reviewable(pull_requests).selectExpr(
            "repo_id", "cycle_time_hours AS hours"
        ),
        "resolution_time": issues.selectExpr(
            "repo_id", "resolution_time_hours AS hours"
        ),
    }
    return (
        union_with_source("metric", durations)
        .filter("hours IS NOT NULL")
        .groupingSets([["metric", "repo_id"], ["metric"]], "metric", "repo_id")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "metric",
            "repo_id",
            "value_count",
            "quantiles[0] AS p50_hours",
            "quantiles[1] AS p90_hours",
            "quantiles[2] AS p99_hours",
        )
    )
