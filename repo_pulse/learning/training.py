"""Shared helpers for model fitting, scoring, evaluation and persistence."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from repo_pulse.sources.storage import Location

log = logging.getLogger(__name__)

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its predictions, and its evaluation metrics on held-out rows."""

    model: PipelineModel
    predictions: DataFrame
    quality: dict[str, float | None]

    def save(self, folder: Location) -> Location:
        """Write ``model`` and ``quality.json`` to a new version under ``folder``, and log both."""
        version_dir = (
            folder / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.model.save((version_dir / "model").path)
        version_dir.add_text("quality.json", json.dumps(self.quality, indent=2))
        log.info("saved %s with quality %s", version_dir, self.quality)
        return version_dir


def build_constant_model(sql: str) -> PipelineModel:
    """Build an untrained fallback model whose ``prediction`` is the given SQL expression."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {sql} AS prediction FROM __THIS__")]
    )


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on a boolean label. Use ``with_probability`` to apply it."""
    labelled_df = train_df.withColumn("label", col(label_col).cast("double"))
    row_count, positive_count = labelled_df.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, row_count):
        return build_constant_model(f"{(positive_count + 1) / (row_count + 2)}D")
    regression = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=30, tol=1e-4)
    return Pipeline(stages=[_build_assembler(feature_cols), regression]).fit(
        labelled_df
    )


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability from a ``fit_logistic`` model as ``output_col``."""
    scored_df = model.transform(df)
    has_probability = "probability" in scored_df.columns
    probability = (
        vector_to_array("probability")[1] if has_probability else col("prediction")
    )
    return scored_df.select(*df.columns, probability.alias(output_col))


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, **options: object
) -> PipelineModel:
    """Fit a ridge regression with a single-pass solver. The output column is ``prediction``."""
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        return build_constant_model(f"{min_label or 0}D")
    regression = LinearRegression(
        labelCol=label_col, regParam=RIDGE_PENALTY, solver="normal", **options
    )
    return Pipeline(stages=[_build_assembler(feature_cols), regression]).fit(train_df)


def evaluate_ranking(
    scored_df: DataFrame, score_col: str, label_col: str
) -> dict[str, float | None]:
    """Return the row count per class, and the area under the ROC curve if both classes occur."""
    row_count, positive_count = scored_df.agg(count("*"), count_if(label_col)).first()
    auc = None
    if 0 < positive_count < row_count:
        eval_df = scored_df.selectExpr(
            f"{score_col} AS rawPrediction", f"double({label_col}) AS label"
        )
        auc = BinaryClassificationEvaluator().evaluate(eval_df)
    return {
        "positives": positive_count,
        "negatives": row_count - positive_count,
        "area_under_roc": auc,
    }


def _build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")
