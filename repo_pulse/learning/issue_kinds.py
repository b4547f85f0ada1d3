"""Classify issues by kind from their title and body."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    lit,
    size,
    try_divide,
)

from repo_pulse.functions.labels import extract_label_names
from repo_pulse.functions.payload import text
from repo_pulse.learning.training import TrainingResult, build_constant_model
from repo_pulse.settings import as_utc
from repo_pulse.sources.storage import materialize, resolve_work_folder

KINDS = ("bug", "enhancement", "question", "docs")

# The issue field that ``classify_issues`` needs in addition to the staged columns.
TEXT_FIELDS = {"body": text("body")}

# Title tokens are more informative than body tokens, so the two are separate features. Tokens are
# deduplicated per issue so that a long body cannot dominate. Each token is hashed to one of 2**18
# buckets, which bounds the model size regardless of the vocabulary.
TOKENIZE_SQL = r"""
    SELECT *, array_distinct(transform(concat(
        transform(regexp_extract_all(lower(title), r'[\p{L}\p{N}]+|\?', 0), w -> 'title:' || w),
        regexp_extract_all(lower(body), r'[\p{L}\p{N}]+|\?', 0)
    ), w -> string(pmod(xxhash64(w), 262144)))) AS words
    FROM __THIS__
"""

# Feature selection keeps the buckets significantly associated with the label: those above the
# chi-squared critical value for p = 0.001. The top MIN_VOCABULARY_SIZE are kept even if below it.
CHI_SQUARED_THRESHOLD = 16.27
MIN_VOCABULARY_SIZE = 25


def classify_issues(issues: DataFrame, split: datetime) -> TrainingResult:
    """Train on issues created before ``split`` that have exactly one kind, and classify the rest.

    Later issues with a known kind are held out for evaluation.
    """
    kinds = array_intersect(extract_label_names("labels"), lit(list(KINDS)))
    issue_texts = (
        issues.filter("created_at IS NOT NULL")
        .withColumn("kinds", kinds)
        .select(
            "record_id",
            "repo_id",
            "title",
            "body",
            expr("if(size(kinds) = 1, kinds[0], NULL) AS known_label"),
            ((size("kinds") == 1) & (col("created_at") < as_utc(split))).alias(
                "is_training"
            ),
        )
        .fillna("", ["title", "body"])
    )
    issue_texts = materialize(
        issue_texts, resolve_work_folder(issues.sparkSession, "issue-texts")
    )
    model = _fit_naive_bayes(issue_texts.filter("is_training"))
    predictions = model.transform(issue_texts.filter("NOT is_training")).selectExpr(
        "record_id", "repo_id", "known_label", "prediction AS predicted_label"
    )
    metrics = predictions.filter("known_label IS NOT NULL").selectExpr(
        "count(*) AS held_out", "avg(int(predicted_label = known_label)) AS accuracy"
    )
    return TrainingResult(model, predictions, metrics.first().asDict())


def _fit_naive_bayes(train_df: DataFrame) -> PipelineModel:
    """Fit Naive Bayes on token presence: one pass to select the tokens, one to count them."""
    class_counts = dict(sorted(train_df.groupBy("known_label").count().collect()))
    tokenizer = SQLTransformer(statement=TOKENIZE_SQL)
    kinds = list(class_counts)
    vocabulary = (
        _select_vocabulary(tokenizer.transform(train_df), class_counts)
        if len(kinds) > 1
        else []
    )
    if not vocabulary:
        return build_constant_model(
            f"'{max(kinds, key=class_counts.get, default=KINDS[0])}'"
        )
    stages = [
        tokenizer,
        CountVectorizerModel.from_vocabulary(vocabulary, "words", "features"),
        NaiveBayes(predictionCol="kind_index", probabilityCol="", rawPredictionCol=""),
        IndexToString(inputCol="kind_index", outputCol="prediction", labels=kinds),
    ]
    label_index = array_position(lit(kinds), col("known_label")) - 1
    return Pipeline(stages=stages).fit(train_df.withColumn("label", label_index))


def _select_vocabulary(
    train_df: DataFrame, class_counts: Mapping[str, int]
) -> list[str]:
    doc_fraction = count("*") / sum(class_counts.values())
    deviations = (
        (count_if(col("known_label") == kind) - class_count * doc_fraction) ** 2
        / class_count
        for kind, class_count in class_counts.items()
    )
    ranked_tokens = (
        train_df.select("known_label", explode_outer("words").alias("word"))
        .groupBy("word")
        .agg(
            try_divide(sum(deviations), doc_fraction * (1 - doc_fraction)).alias(
                "chi_squared"
            )
        )
        .dropna()
        .orderBy(desc("chi_squared"), "word")
        .collect()
    )
    significant_count = sum(
        chi_squared > CHI_SQUARED_THRESHOLD for _, chi_squared in ranked_tokens
    )
    return [
        token
        for token, _ in ranked_tokens[: max(significant_count, MIN_VOCABULARY_SIZE)]
    ]
