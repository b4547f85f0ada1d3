"""Predict a pull request's cycle time from its size."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, least, lit, log1p

from repo_pulse.learning.training import TrainingResult, fit_linear
from repo_pulse.models.intermediate import filter_reviewable
from repo_pulse.settings import as_utc
from repo_pulse.sources.storage import materialize, resolve_work_folder

# Sizes and hours span orders of magnitude, so both are log-transformed for the regression.
SIZE_FEATURES = {
    "log_lines": "log1p(lines_changed)",
    "log_additions": "log1p(additions)",
    "log_files": "log1p(coalesce(changed_files, 0))",
    "log_commits": "log1p(coalesce(commit_count, 0))",
}


def predict_cycle_time(
    pull_request_sizes: DataFrame, split: datetime, now: datetime
) -> TrainingResult:
    """Train on pull requests merged before ``split`` and predict those merged from then to ``now``.

    ``pull_request_sizes`` comes from ``marts.build_pull_request_sizes``. The metrics are the mean
    squared errors of ln(1 + hours), for the model and for a training-mean baseline.
    """
    features_df = (
        filter_reviewable(pull_request_sizes)
        .filter("lines_changed IS NOT NULL AND merged_at >= created_at")
        .filter(col("merged_at") <= as_utc(now))
        .select(
            "record_id",
            "repo_id",
            "cycle_time_hours",
            log1p("cycle_time_hours").alias("log_hours"),
            (col("merged_at") >= as_utc(split)).alias("is_held_out"),
            *(expr(sql).alias(name) for name, sql in SIZE_FEATURES.items()),
        )
    )
    features_df = materialize(
        features_df, resolve_work_folder(pull_request_sizes.sparkSession, "merges")
    )
    train_df = features_df.filter("NOT is_held_out")
    model = fit_linear(train_df, list(SIZE_FEATURES), "log_hours")
    mean_log_hours, max_log_hours = (
        train_df.agg(avg("log_hours"), F.max("log_hours")).fillna(0).first()
    )

    # Clip predictions so that an outlier in size cannot push them above the training maximum.
    clipped_prediction = least(greatest("prediction", lit(0.0)), lit(max_log_hours))
    scored_df = model.transform(features_df.filter("is_held_out")).withColumn(
        "prediction", clipped_prediction
    )
    metrics = scored_df.agg(
        count("*").alias("held_out"),
        avg((col("log_hours") - col("prediction")) ** 2).alias("error"),
        avg((col("log_hours") - mean_log_hours) ** 2).alias("baseline_error"),
    )
    predictions = scored_df.selectExpr(
        "record_id",
        "repo_id",
        "cycle_time_hours",
        "expm1(prediction) AS predicted_hours",
    )
    return TrainingResult(model, predictions, metrics.first().asDict())
