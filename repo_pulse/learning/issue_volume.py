"""Forecast monthly issue volume per repository."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr

from repo_pulse.functions.periods import month_from_index, month_index
from repo_pulse.learning.training import (
    TrainingResult,
    build_constant_model,
    fit_linear,
)
from repo_pulse.operators.frames import explode_literals
from repo_pulse.settings import month_number
from repo_pulse.sources.storage import materialize, resolve_work_folder

# Training origins, in months before the latest forecast origin whose outcome is known.
TRAINING_LAGS = (0, 3, 6, 9)

# Issues per month over trailing windows; ``age`` is 1 for the last month before the origin.
RATE_FEATURES = {
    "quarter_rate": "sum(if(age BETWEEN 1 AND 3, opened, 0)) / 3",
    "year_rate": "sum(if(age BETWEEN 1 AND 12, opened, 0)) / 12",
}
# Prior strength: a model fitted on this many repositories is weighted equally with ``quarter_rate``.
PRIOR_REPOSITORIES = 30


def forecast_issues(issues: DataFrame, origin: datetime, months: int) -> TrainingResult:
    """Forecast ``months`` months from ``origin``, for repositories with an issue in the prior year.

    A single repository's time series is too short and sparse to fit, so one pooled regression
    predicts counts from recent rates. It trains on earlier origins whose horizons end by ``origin``.
    With fewer training repositories, predictions shrink further towards the last quarter's rate.
    With no training data, the forecast falls back to the last year's rate.
    The metrics are sums of squared errors, for the forecast and for two baselines.
    """
    if months < 1:
        raise ValueError("forecast at least one month")
    origin_month = month_number(origin)
    features_df = (
        issues.filter("created_at IS NOT NULL")
        .groupBy("repo_id", month_index("created_at").alias("month"))
        .agg(count("*").alias("opened"))
        .withColumn(
            "origin",
            explode_literals(
                [origin_month, *(origin_month - months - lag for lag in TRAINING_LAGS)]
            ),
        )
        .withColumn("age", expr("origin - month"))
        .filter(f"age BETWEEN {1 - months} AND 12")
        .groupBy("repo_id", "origin")
        .agg(
            expr("sum(if(age = 1, opened, 0)) AS last_month"),
            array(
                *(expr(f"sum(if(age = {-n}, opened, 0))") for n in range(months))
            ).alias("outcomes"),
            *(expr(sql).alias(name) for name, sql in RATE_FEATURES.items()),
        )
        .filter("year_rate > 0")
    )
    features_df = materialize(
        features_df, resolve_work_folder(issues.sparkSession, "issue-rates")
    )
    # Variance grows with the count, so the largest repository would dominate an unweighted fit.
    train_df = features_df.filter(f"origin < {origin_month}").selectExpr(
        "repo_id",
        *RATE_FEATURES,
        "explode(outcomes) AS opened_count",
        "1 / (1 + year_rate) AS weight",
    )
    if repo_count := train_df.select("repo_id").distinct().count():
        base_model = fit_linear(
            train_df, list(RATE_FEATURES), "opened_count", weightCol="weight"
        )
        model = _apply_shrinkage(
            base_model, trust=repo_count / (repo_count + PRIOR_REPOSITORIES)
        )
    else:
        model = build_constant_model("year_rate")

    forecast = model.transform(
        features_df.filter(f"origin = {origin_month}")
    ).selectExpr(
        "repo_id",
        "last_month",
        "posexplode(outcomes) AS (ahead, opened_count)",
        "greatest(prediction, 0D) AS forecast_count",
    )
    metrics = forecast.selectExpr(
        "sum(pow(opened_count - forecast_count, 2)) AS error",
        "sum(pow(opened_count - last_month, 2)) AS last_month_error",
        "sum(pow(opened_count, 2)) AS zero_error",
    )
    predictions = forecast.select(
        "repo_id",
        month_from_index(f"{origin_month} + ahead").alias("month"),
        "opened_count",
        "forecast_count",
    )
    return TrainingResult(model, predictions, metrics.first().asDict())


def _apply_shrinkage(model: PipelineModel, trust: float) -> PipelineModel:
    shrinkage_sql = (
        f"quarter_rate + {trust}D * (prediction - quarter_rate) AS prediction"
    )
    stage = SQLTransformer(
        statement=f"SELECT * EXCEPT (prediction), {shrinkage_sql} FROM __THIS__"
    )
    return PipelineModel([*model.stages, stage])
