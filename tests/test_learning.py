"""Test that the ML models beat their baselines on held-out rows, without data leakage."""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, expr, lit, when

from repo_pulse.learning import queries
from repo_pulse.learning.bots import classify_accounts
from repo_pulse.learning.issue_kinds import KINDS
from repo_pulse.learning.issue_volume import forecast_issues
from repo_pulse.learning.lapse import predict_churn
from repo_pulse.models.activity import Activity
from repo_pulse.settings import utc
from repo_pulse.sources.tables import create_local_df
from tests.builders import at, commit, item, row, user
from tests.support import run_reference_sql, tuples

SPLIT = at("2025-07-01")
NOW = at("2026-03-15 12:00")


@pytest.fixture(scope="module")
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(params=["large_dir", "messy_dir"])
def data_dir(request) -> str:
    """Return each dataset. Rows must be correct on both; only the large one has learnable signal."""
    return request.getfixturevalue(request.param)


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    negatives = sorted(score for label, score in labeled_scores if not label)
    doubled_ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s)
        for label, s in labeled_scores
        if label
    ]
    return fmean(doubled_ranks) / 2 / len(negatives)


def read_quality_report(folder) -> dict:
    (report_path,) = Path(folder.path).glob("*/quality.json")
    return json.loads(report_path.read_text())


def test_bot_classifier(spark, data_dir, large_dir, folder):
    types_by_author = defaultdict(list)
    contributions = run_reference_sql("code_contributions", data_dir)
    for author, active_at, author_type in tuples(
        contributions, "author_id", "active_at", "author_type"
    ):
        if author and active_at:
            types_by_author[author].append(author_type)
    predictions = tuples(queries.bot_account_classifier(spark, data_dir, folder.path))
    assert [account[:4] for account in predictions] == sorted(
        (author, len(author_types), "Bot" in author_types, author[-1] in "05")
        for author, author_types in types_by_author.items()
        if len(author_types) >= 3
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
    auc = area_under_roc(
        [(is_bot, score) for *_, is_bot, held_out, score in predictions if held_out]
    )
    assert read_quality_report(folder)["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert data_dir != large_dir or auc >= 0.9


def test_cycle_time_model(spark, data_dir, large_dir, folder):
    sizes = dict(
        tuples(
            run_reference_sql("fact_pull_request_sizes", data_dir),
            "record_id",
            "lines_changed",
        )
    )
    columns = ("record_id", "created_at", "merged_at", "cycle_time_hours")
    merges = [
        (record_id, merged_at < SPLIT, hours)
        for record_id, created_at, merged_at, hours in tuples(
            run_reference_sql("reviewed_merges", data_dir), *columns
        )
        if sizes[record_id] is not None
        and created_at
        and created_at <= merged_at <= NOW
    ]
    predictions = tuples(queries.cycle_time_model(spark, data_dir, target=folder.path))
    assert [(r[0], r[2]) for r in predictions] == [
        (r, hours) for r, is_train, hours in merges if not is_train
    ]
    assert all(0 <= predicted < math.inf for *_, predicted in predictions)
    train_mean = fmean(math.log1p(hours) for _, is_train, hours in merges if is_train)
    msle = fmean(
        (math.log1p(hours) - math.log1p(predicted)) ** 2
        for *_, hours, predicted in predictions
    )
    baseline_msle = fmean(
        (math.log1p(hours) - train_mean) ** 2 for *_, hours, _ in predictions
    )
    expected = {
        "held_out": len(predictions),
        "error": msle,
        "baseline_error": baseline_msle,
    }
    assert read_quality_report(folder) == pytest.approx(expected)
    assert data_dir != large_dir or msle <= 0.8 * baseline_msle


def test_label_classifier(spark, data_dir, large_dir, folder):
    expected = []
    issues = tuples(
        run_reference_sql("fact_issues", data_dir), "record_id", "created_at", "labels"
    )
    for record_id, created_at, labels_json in issues:
        labels = (
            json.loads(labels_json)
            if labels_json and labels_json.startswith("[")
            else []
        )
        names = {
            str(x.get("name")).strip(" ").lower() for x in labels if isinstance(x, dict)
        }
        known_label = min(kinds) if len(kinds := names & set(KINDS)) == 1 else None
        if created_at and not (known_label and created_at < SPLIT):
            expected.append((record_id, known_label))
    predictions_df = queries.issue_label_classifier(spark, data_dir, target=folder.path)
    predictions = tuples(predictions_df, "record_id", "known_label", "predicted_label")
    assert [issue[:2] for issue in predictions] == expected
    assert {predicted for *_, predicted in predictions} <= set(KINDS)
    accuracy = fmean(label == predicted for _, label, predicted in predictions if label)
    assert read_quality_report(folder)["accuracy"] == pytest.approx(accuracy)
    assert data_dir != large_dir or accuracy >= 0.7


def test_saved_label_model_does_not_truncate_long_text(spark, data, folder):
    examples = enumerate([("bug", "crash"), ("docs", "typo")] * 5, start=1)
    raw_rows = [
        row(item(n, body=word, labels=[{"name": label}]))
        for n, (label, word) in examples
    ]
    queries.issue_label_classifier(spark, data(raw_issues=raw_rows), target=folder.path)
    (model_path,) = Path(folder.path).glob("*/model")
    texts_df = create_local_df(
        spark, [("", "padding " * 20_000 + "Typo")], "title string, body string"
    )
    predictions_df = PipelineModel.load(str(model_path)).transform(texts_df)
    assert tuples(predictions_df.select("prediction")) == [("docs",)]


def test_churn_model(spark, data_dir, large_dir, folder):
    times_by_author = defaultdict(list)
    cutoff = at("2025-12-01")
    contributions = run_reference_sql("code_contributions", data_dir)
    for author, active_at, is_human in tuples(
        contributions, "author_id", "active_at", "by_human"
    ):
        if is_human and active_at and at("2024-12-01") <= active_at < at("2026-03-01"):
            times_by_author[author].append(active_at)
    predictions = tuples(
        queries.contributor_lapse_model(spark, data_dir, target=folder.path)
    )
    assert [contributor[:3] for contributor in predictions] == sorted(
        (
            author,
            max(active_at for active_at in times if active_at < cutoff),
            max(times) < cutoff,
        )
        for author, times in times_by_author.items()
        if min(times) < cutoff
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
    auc = area_under_roc([contributor[2:] for contributor in predictions])
    assert read_quality_report(folder)["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert data_dir != large_dir or auc >= 0.75


def test_volume_forecast(spark, data_dir, large_dir, folder):
    issues = tuples(run_reference_sql("fact_issues", data_dir), "repo_id", "created_at")
    opened_counts = Counter(
        (repo, f"{created_at:%Y-%m}") for repo, created_at in issues if created_at
    )
    repos = sorted(
        {repo for repo, month in opened_counts if "2024-09" <= month <= "2025-08"}
    )
    months = ["2025-09", "2025-10", "2025-11", "2025-12", "2026-01", "2026-02"]
    predictions = tuples(
        queries.issue_volume_forecast(spark, data_dir, target=folder.path)
    )
    assert [forecast[:3] for forecast in predictions] == [
        (repo, at(f"{month}-01"), opened_counts[repo, month])
        for repo in repos
        for month in months
    ]
    assert all(0 <= predicted < math.inf for *_, predicted in predictions)
    errors = {
        "error": sum((count - predicted) ** 2 for *_, count, predicted in predictions),
        "last_month_error": sum(
            (n - opened_counts[repo, "2025-08"]) ** 2 for repo, _, n, _ in predictions
        ),
        "zero_error": sum(count**2 for *_, count, _ in predictions),
    }
    assert read_quality_report(folder) == pytest.approx(errors)
    best_baseline = min(errors["last_month_error"], errors["zero_error"])
    assert data_dir != large_dir or errors["error"] <= 0.8 * best_baseline


def test_single_past_surge_does_not_inflate_forecast(spark):
    opened_counts = {"2025-01": 1, **{f"2025-0{month}": 40 for month in range(3, 9)}}
    rows = [
        (1, at(f"{month}-05"))
        for month, count in opened_counts.items()
        for _ in range(count)
    ]
    rows.append((2, at("2024-04-05")))
    issues_df = create_local_df(spark, rows, "repo_id long, created_at timestamp")
    forecast_df = forecast_issues(issues_df, utc(2025, 9), 6).predictions
    assert all(
        20 < predicted < 400 for (predicted,) in tuples(forecast_df, "forecast_count")
    )
    assert forecast_df.count() == 6


def test_held_out_data_does_not_leak_into_scores(spark, sample_dir):
    activity = Activity(spark, sample_dir)

    def get_scores(trained, *columns):
        return [prediction[-1] for prediction in tuples(trained.predictions, *columns)]

    def score_churn(contributions_df):
        return get_scores(
            predict_churn(contributions_df, utc(2025, 12), 3),
            "author_id",
            "lapse_score",
        )

    def forecast_volume(issues_df):
        trained = forecast_issues(issues_df, utc(2025, 9), 6)
        return get_scores(trained, "repo_id", "month", "forecast_count")

    def score_bots(transform):
        trained = classify_accounts(
            transform(activity.commits), transform(activity.pull_requests)
        )
        return get_scores(trained, "author_id", "bot_score")

    pre_cutoff_time = when(col("contributed_at") < utc(2025, 12), col("contributed_at"))
    masked_df = activity.contributions.withColumn("contributed_at", pre_cutoff_time)
    assert score_churn(masked_df) == pytest.approx(
        score_churn(activity.contributions), abs=1e-6
    )
    train_df = activity.issues.filter(col("created_at") < utc(2025, 9))
    assert forecast_volume(train_df) == pytest.approx(
        forecast_volume(activity.issues), abs=1e-6
    )
    masked_columns = {
        "author_login": lit("someone"),
        "author_type": expr("if(author_id RLIKE '[05]$', 'User', author_type)"),
    }
    masked_scores = score_bots(lambda df: df.withColumns(masked_columns))
    assert masked_scores == pytest.approx(score_bots(lambda df: df), abs=1e-6)


def test_models_fall_back_to_defaults_without_training_data(spark, data):
    post_split_item = item(1, created_at="2025-08-01", merged_at="2025-08-02")
    data_dir = data(
        raw_commits=[row(commit(sha, "2025-11-01", user(5))) for sha in "abc"],
        raw_pull_requests=[row(post_split_item)],
        raw_pull_request_details=[row({"id": 1, "additions": 1, "deletions": 1})],
        raw_issues=[row(post_split_item)],
    )
    assert tuples(queries.cycle_time_model(spark, data_dir)) == [("1", 1, 24, 0.0)]
    assert tuples(queries.issue_label_classifier(spark, data_dir)) == [
        ("1", 1, None, "bug")
    ]
    assert tuples(queries.bot_account_classifier(spark, data_dir)) == [
        ("5", 3, False, True, 0.5)
    ]
    forecast = tuples(queries.issue_volume_forecast(spark, data_dir), "forecast_count")
    assert forecast == [(pytest.approx(1 / 12),)] * 6


@pytest.mark.parametrize(
    "query",
    [
        queries.bot_account_classifier,
        queries.cycle_time_model,
        queries.issue_label_classifier,
        queries.contributor_lapse_model,
        queries.issue_volume_forecast,
    ],
)
def test_empty_tables_produce_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
