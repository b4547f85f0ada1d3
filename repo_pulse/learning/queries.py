"""Entry points for the ML models.

Each takes a session and a data folder, and returns its predictions. The model and its holdout
metrics are saved under ``target``, or under a new folder in the cluster's shared folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from repo_pulse.entities import ISSUES
from repo_pulse.learning.bots import classify_accounts
from repo_pulse.learning.cycle_time import predict_cycle_time
from repo_pulse.learning.issue_kinds import TEXT_FIELDS, classify_issues
from repo_pulse.learning.issue_volume import forecast_issues
from repo_pulse.learning.lapse import predict_churn
from repo_pulse.learning.training import TrainingResult
from repo_pulse.models.activity import Activity
from repo_pulse.settings import PINNED_SETTINGS, Settings, add_months, utc
from repo_pulse.sources.storage import resolve_work_folder

# Default train/test split: data before this timestamp is used for training, the rest is held out.
HOLDOUT_START = utc(2025, 7, 1)


def bot_account_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score accounts by behaviour, to detect bots that account type and login do not identify."""
    activity = Activity(spark, data_dir)
    return _save_and_get_predictions(
        classify_accounts(activity.commits, activity.pull_requests), target
    )


def cycle_time_model(
    spark: SparkSession,
    data_dir: str,
    split: datetime = HOLDOUT_START,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict cycle time from pull request size, to distinguish slow reviews from large changes."""
    activity = Activity(spark, data_dir, warehouse=warehouse)
    pull_request_sizes = activity.sized_pull_requests
    return _save_and_get_predictions(
        predict_cycle_time(pull_request_sizes, split, settings.now), target
    )


def issue_label_classifier(
    spark: SparkSession,
    data_dir: str,
    split: datetime = HOLDOUT_START,
    target: str | None = None,
) -> DataFrame:
    """Predict each issue's kind from its text, so the breakdown can include unlabelled issues."""
    issues = Activity(spark, data_dir).current(ISSUES, **TEXT_FIELDS)
    return _save_and_get_predictions(classify_issues(issues, split), target)


def contributor_lapse_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict contributor churn as of the latest cut-off whose outcome is fully known."""
    activity = Activity(spark, data_dir, warehouse=warehouse)
    cutoff = add_months(settings.current_month, -settings.active_months)
    contributions_df = activity.contributions
    return _save_and_get_predictions(
        predict_churn(contributions_df, cutoff, settings.active_months), target
    )


def issue_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    months: int = 6,
    settings: Settings = PINNED_SETTINGS,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Return forecast and actual issue counts per repository for the latest complete months."""
    activity = Activity(spark, data_dir, warehouse=warehouse)
    origin = add_months(settings.current_month, -months)
    return _save_and_get_predictions(
        forecast_issues(activity.issue_times, origin, months), target
    )


def _save_and_get_predictions(result: TrainingResult, target: str | None) -> DataFrame:
    result.save(resolve_work_folder(result.predictions.sparkSession, "model", target))
    return result.predictions
