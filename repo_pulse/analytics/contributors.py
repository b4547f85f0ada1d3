"""Contributor activity and retention. Each function takes ``intermediate.contributions``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lead, row_number

from repo_pulse.functions.periods import month_from_index, month_index, utc_date
from repo_pulse.models.intermediate import get_human_activity_periods
from repo_pulse.operators.frames import explode_literals, union_all
from repo_pulse.settings import Settings, month_number


def count_active_contributors_by_window(
    contributions: DataFrame, settings: Settings, window_months: Sequence[int]
) -> DataFrame:
    """Count active and new human contributors over trailing windows as of each month end.

    An active month counts until it leaves the window or is superseded by the contributor's next
    active month. Each contributor is therefore counted once, so sums can replace distinct counts.
    """
    if not window_months or min(window_months) < 1:
        raise ValueError("give at least one window, each of at least one month")
    window_sizes = explode_literals(sorted(set(window_months))).alias("window_months")
    author_window = Window.partitionBy("author_id").orderBy("period")
    activity_counts = (
        get_human_activity_periods(contributions, month_index("contributed_at"))
        .select(
            "period",
            lead("period").over(author_window).alias("next_period"),
            (row_number().over(author_window) == 1).alias("is_first"),
        )
        .groupBy("period", "next_period")
        .agg(count("*").alias("people"), count_if("is_first").alias("newcomers"))
        .select("*", window_sizes)
        .selectExpr(
            "*", "explode(sequence(period + 1, period + window_months)) AS as_of"
        )
    )
    start, end = map(month_number, settings.complete_months)
    date_spine = contributions.sparkSession.range(
        start + 1, end + 1, numPartitions=1
    ).toDF("as_of")
    return (
        union_all([activity_counts, date_spine.select("as_of", window_sizes)])
        .filter(col("as_of").between(start + 1, end))
        .withColumn("as_of_time", month_from_index("as_of"))
        .groupBy(utc_date("as_of_time").alias("as_of_date"), "window_months")
        .agg(
            expr(
                "sum(if(as_of > next_period, 0, coalesce(people, 0))) AS active_contributors"
            ),
            expr("sum(coalesce(newcomers, 0)) AS new_contributors"),
        )
    )


def compute_cohort_retention(contributions: DataFrame, settings: Settings) -> DataFrame:
    """Compute retention for each quarterly cohort of new contributors over completed quarters."""
    start, end = (
        month_number(timestamp) // 3 for timestamp in settings.finished_quarters
    )
    cohorts = (
        get_human_activity_periods(
            contributions, floor(month_index("contributed_at") / 3).cast("int")
        )
        .withColumn("cohort", F.min("period").over(Window.partitionBy("author_id")))
        .filter(f"cohort >= {start} AND period < {end}")
        .groupBy("cohort", expr("period - cohort AS quarters_later"))
        .agg(count("*").alias("people"))
        .groupBy("cohort")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(quarters_later, people))) AS people"
            )
        )
    )
    return (
        cohorts.selectExpr(
            "*", f"explode(sequence(0, {end} - 1 - cohort)) AS quarters_later"
        )
        .select(
            month_from_index("cohort * 3").alias("cohort_quarter"),
            "quarters_later",
            expr("people[0] AS cohort_size"),
            expr("coalesce(people[quarters_later], 0) AS active_count"),
        )
        .withColumn("retention", expr("active_count / cohort_size"))
    )
