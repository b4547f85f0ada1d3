"""Predict contributor churn."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr

from repo_pulse.functions.periods import month_from_index, month_index, elapsed_days
from repo_pulse.learning.training import (
    TrainingResult,
    fit_logistic,
    evaluate_ranking,
    with_probability,
)
from repo_pulse.operators.frames import explode_literals
from repo_pulse.settings import month_number
from repo_pulse.sources.storage import materialize, resolve_work_folder

# Only contributors active within this many months before a cut-off are eligible to churn.
RECENT_MONTHS = 12
# Number of earlier cut-offs used for training, spaced one horizon apart.
TRAINING_CUTOFFS = 3

# Aggregates over a contributor's monthly activity; ``age`` is 1 for the month before the cut-off.
ACTIVITY_FEATURES = {
    "silence": "log1p(min(if(age > 0, days_before, NULL)))",
    "tenure": "ln(max(age))",
    "last_month": "log1p(sum(if(age = 1, contributions, 0)))",
    "last_quarter": "log1p(sum(if(age BETWEEN 1 AND 3, contributions, 0)))",
    "last_year": "log1p(sum(if(age BETWEEN 1 AND 12, contributions, 0)))",
    "active_months": "count_if(age BETWEEN 1 AND 12)",
}


def predict_churn(
    contributions_df: DataFrame, cutoff: datetime, horizon_months: int
) -> TrainingResult:
    """Predict the churn probability of each recently active human contributor.

    Churn means no contributions for ``horizon_months`` from ``cutoff``, the start of a month. To
    avoid leakage, the model trains on earlier cut-offs whose horizons end by ``cutoff``. The
    ``lapsed`` column holds the actual outcome.
    """
    cutoff_month = month_number(cutoff)
    cutoffs = [cutoff_month - n * horizon_months for n in range(TRAINING_CUTOFFS + 1)]
    features_df = (
        contributions_df.filter("author_id IS NOT NULL")
        .groupBy("author_id", month_index("contributed_at").alias("month"))
        .agg(
            count("*").alias("contributions"),
            F.max("contributed_at").alias("last_at"),
            bool_or("is_bot").alias("is_bot"),
        )
        .withColumn("cutoff", explode_literals(cutoffs))
        .withColumns(
            {"age": expr("cutoff - month"), "cutoff_at": month_from_index("cutoff")}
        )
        .withColumn("days_before", elapsed_days("last_at", "cutoff_at"))
        .groupBy("author_id", "cutoff")
        .agg(
            expr("max(if(age > 0, last_at, NULL)) AS last_contribution_at"),
            expr(f"count_if(age BETWEEN {1 - horizon_months} AND 0) = 0 AS lapsed"),
            expr(f"count_if(age BETWEEN 1 AND {RECENT_MONTHS}) > 0 AS is_recent"),
            bool_or("is_bot").alias("is_bot"),
            *(expr(sql).alias(name) for name, sql in ACTIVITY_FEATURES.items()),
        )
        .filter("is_recent AND NOT is_bot")
    )
    features_df = materialize(
        features_df, resolve_work_folder(contributions_df.sparkSession, "habits")
    )
    model = fit_logistic(
        features_df.filter(f"cutoff < {cutoff_month}"),
        list(ACTIVITY_FEATURES),
        "lapsed",
    )
    scored_df = with_probability(
        model, features_df.filter(f"cutoff = {cutoff_month}"), "lapse_score"
    ).select("author_id", "last_contribution_at", "lapsed", "lapse_score")
    return TrainingResult(
        model, scored_df, evaluate_ranking(scored_df, "lapse_score", "lapsed")
    )
