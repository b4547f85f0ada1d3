"""Year-over-year contributor migration between repositories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit

from repo_pulse.functions.periods import within
from repo_pulse.operators.frames import join_totals
from repo_pulse.settings import utc
from repo_pulse.sources.storage import materialize, resolve_work_folder

MIGRATION_STATUSES = ("stayed", "moved", "narrowed", "stopped")
MIGRATION_STATUS = """CASE WHEN after THEN 'stayed' WHEN destinations > 0 THEN 'moved'
    WHEN is_active THEN 'narrowed' ELSE 'stopped' END AS fate"""


def migration(contributions: DataFrame, year: int) -> DataFrame:
    """Count each repository's human contributors in ``year`` by their status the following year.

    Takes ``intermediate.contributions``. The first matching status applies: ``stayed`` in the
    repository, ``moved`` to a destination (a repository they were not active in during ``year``),
    ``narrowed`` to their other existing repositories, or ``stopped``. The top destination is the
    one that gained the most ``moved`` contributors, with ties broken by lowest id.
    """

    def is_active_in(target_year: int) -> Column:
        return (
            count_if(within("contributed_at", utc(target_year), utc(target_year + 1)))
            > 0
        )

    work_dir = resolve_work_folder(contributions.sparkSession, "migration")
    activity = contributions.filter("author_id IS NOT NULL").groupBy(
        "author_id", "repo_id"
    )
    activity = activity.agg(
        bool_or("is_bot").alias("is_bot"),
        is_active_in(year).alias("before"),
        is_active_in(year + 1).alias("after"),
    )
    destination = expr("if(after AND NOT before, repo_id, NULL)")
    activity = materialize(
        activity.withColumn("destination", destination), work_dir / "visits"
    )
    authors = activity.groupBy("author_id").agg(
        expr("NOT bool_or(is_bot) AS is_human"),
        bool_or("after").alias("is_active"),
        count("destination").alias("destinations"),
        F.min("destination").alias("least_destination"),
    )
    cohort = join_totals(
        activity.filter("before"), authors.filter("is_human"), "author_id"
    )
    cohort = cohort.selectExpr(
        "repo_id", "author_id", "destinations", "least_destination", MIGRATION_STATUS
    )
    cohort = materialize(cohort, work_dir / "fates")
    totals = cohort.groupBy("repo_id").agg(
        count("*").alias("prior_people"),
        *(
            count_if(col("fate") == status).alias(status)
            for status in MIGRATION_STATUSES
        ),
    )
    author_destinations = activity.select("author_id", "destination").dropna()
    top_destinations = _find_top_destinations(
        cohort.filter("fate = 'moved'"), author_destinations
    )
    return totals.join(top_destinations, "repo_id", "left").fillna(
        0, ["top_destination_people"]
    )


def _find_top_destinations(
    moved_authors: DataFrame, author_destinations: DataFrame
) -> DataFrame:
    """Find each repository's most common destination and the number of authors who moved there.

    Each repository's author with the most destinations is only looked up, never expanded: among
    the destinations unique to that author, only the lowest id can rank first. This avoids a
    Cartesian product for an account that left many repositories for many others.
    """
    max_fanout_authors = moved_authors.groupBy("repo_id").agg(
        expr("max(struct(destinations, author_id, least_destination)) AS widest")
    )
    other_author_counts = (
        join_totals(moved_authors, max_fanout_authors, "repo_id")
        .filter("author_id != widest.author_id")
        .join(author_destinations, "author_id")
        .select("repo_id", "widest.author_id", "destination")
        .groupBy("repo_id", "author_id", "destination")
        .count()
    )
    fallback_candidates = max_fanout_authors.selectExpr(
        "repo_id", "widest.author_id", "widest.least_destination", "0L"
    )
    return (
        other_author_counts.union(fallback_candidates)
        .join(
            author_destinations.withColumn("joins", lit(1)),
            ["author_id", "destination"],
            "left",
        )
        .withColumn("people", expr("count + coalesce(joins, 0)"))
        .groupBy("repo_id")
        .agg(
            expr("min(struct(-people, destination)).destination AS top_destination_id"),
            F.max("people").alias("top_destination_people"),
        )
    )
