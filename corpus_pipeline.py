"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns. Every stage processes text of any length without truncation and returns
empty output for empty input. Run it with ``spark-submit corpus_pipeline.py DATA_DIR TARGET``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from repo_pulse.llm.decontamination import drop_contaminated
from repo_pulse.llm.jaccard import drop_near_duplicates
from repo_pulse.llm.pii import redact, train_tagger
from repo_pulse.llm.pii_examples import generate_seed_examples
from repo_pulse.llm.quality import filter_by_quality
from repo_pulse.llm.queries import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    read_table,
    build_training_pieces,
)
from repo_pulse.session import build_session
from repo_pulse.sources.storage import resolve_work_folder, write_once


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is scored as empty text, and duplicate rows get the same result. If there are no
    labels, all rows are kept.
    """
    return filter_by_quality(
        docs, fit_quality_classifier(docs, sf_dir), QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Null ids sort last. Null texts and texts with no words never match other documents. Identical
    rows are kept once.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Each row is checked by its text, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present.

    No rows are dropped. Null text remains null and has a null length.
    """
    redacted = redact(docs, train_tagger(generate_seed_examples(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence.

    Every row is packed, regardless of id. Null or empty text produces only the end token.
    """
    return build_training_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back.

    Each stage's output is written atomically, so rerunning with the ``target`` of an interrupted
    run resumes after the last completed stage.
    """
    work_dir = resolve_work_folder(spark, "corpus", target)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (work_dir / name).exists():
            write_once(stage(spark, docs, sf_dir), work_dir / name)
        docs = spark.read.parquet((work_dir / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("target", help="the folder that gets the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.target)
