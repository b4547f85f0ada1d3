"""Detect bot accounts from their behaviour rather than their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, log1p

from repo_pulse.functions.accounts import HAS_BOT_TYPE
from repo_pulse.functions.periods import utc_date, utc_hour
from repo_pulse.learning.training import (
    TrainingResult,
    fit_logistic,
    evaluate_ranking,
    with_probability,
)
from repo_pulse.models.intermediate import contributions
from repo_pulse.sources.storage import materialize, resolve_work_folder

MIN_CONTRIBUTIONS = 3

# Aggregates over an account's contributions. Humans tend to follow working hours, take weekends
# off and contribute to few repositories, and their pull requests wait for review.
BEHAVIOUR_FEATURES = {
    "volume": "ln(count(*))",
    "reach": "ln(count(DISTINCT repo_id))",
    "pull_request_share": "avg(int(entity = 'pull_requests'))",
    "weekend_share": "avg(int(weekday(day) >= 5))",
    "daily_rhythm": "hypot(avg(sin(hour * pi() / 12)), avg(cos(hour * pi() / 12)))",
    "has_merges": "int(count(merge_delay) > 0)",
    "merge_delay": "coalesce(avg(merge_delay), 0)",
}


def classify_accounts(commits: DataFrame, pull_requests: DataFrame) -> TrainingResult:
    """Score accounts with enough timestamped contributions, using the host's bot type as the label.

    Accounts whose id ends in 0 or 5 are held out for evaluation.
    """
    contributions_df = contributions(
        commits, pull_requests, extra=["author_type", "cycle_time_hours"]
    )
    features_df = (
        contributions_df.filter("author_id IS NOT NULL AND contributed_at IS NOT NULL")
        .withColumns(
            {
                "day": utc_date("contributed_at"),
                "hour": utc_hour("contributed_at"),
                "merge_delay": log1p("cycle_time_hours"),
            }
        )
        .groupBy("author_id")
        .agg(
            count("*").alias("contribution_count"),
            expr(f"bool_or({HAS_BOT_TYPE}) IS TRUE AS is_bot_type"),
            expr("right(author_id, 1) IN ('0', '5') AS is_held_out"),
            *(expr(sql).alias(name) for name, sql in BEHAVIOUR_FEATURES.items()),
        )
        .filter(col("contribution_count") >= MIN_CONTRIBUTIONS)
    )
    features_df = materialize(
        features_df, resolve_work_folder(commits.sparkSession, "behaviour")
    )
    model = fit_logistic(
        features_df.filter("NOT is_held_out"), list(BEHAVIOUR_FEATURES), "is_bot_type"
    )
    scored_df = with_probability(model, features_df, "bot_score").drop(
        *BEHAVIOUR_FEATURES
    )
    metrics = evaluate_ranking(
        scored_df.filter("is_held_out"), "bot_score", "is_bot_type"
    )
    return TrainingResult(model, scored_df, metrics)
