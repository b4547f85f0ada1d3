"""Queries that run the corpus operators with production settings on a data directory's tables.

Each query returns a compact report with digests instead of texts and token ids, so that runs can
be compared. Call the operators directly to get the cleaned texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from repo_pulse.llm.decontamination import build_contamination_report
from repo_pulse.llm.jaccard import find_similarity_groups
from repo_pulse.llm.packing import pack_documents
from repo_pulse.llm.pii import PATTERN_KINDS, find_personal_data, train_tagger
from repo_pulse.llm.pii_examples import generate_seed_examples
from repo_pulse.llm.quality import QualityModel, train_quality_model
from repo_pulse.llm.suffix_array import remove_repeated_bytes
from repo_pulse.llm.suffix_trees import remove_repeated_passages
from repo_pulse.llm.token_counts import count_tokens
from repo_pulse.llm.token_files import read_token_files, write_token_files
from repo_pulse.llm.tokenizing import tokenizer_path
from repo_pulse.llm.top_k import quantize, search_top_k
from repo_pulse.sources.storage import resolve_work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
QUALITY_THRESHOLD = 0.3
N_REMOVED = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return search_top_k(vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=5)


def held_out() -> Column:
    """Return a predicate for the 20% evaluation holdout split. It is false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout split."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels_df.filter(~held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs_df = read_table(spark, data_dir, "documents")
    score_col = fit_quality_classifier(docs_df, data_dir).score(spark)
    scored_df = docs_df.select(
        "doc_id", held_out().alias("held_out"), score_col.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def token_file_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back and return a per-document index."""
    output_dir = resolve_work_folder(spark, "tokens", target).path
    docs_df = read_table(spark, data_dir, "documents")
    write_token_files(docs_df, output_dir, tokenizer_path(WORD_TOKENIZER), END_ID)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences and add a checksum of each piece's token ids."""
    pieces_df = pack_documents(
        docs, tokenizer_path(BYTE_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, *position_cols, "ids"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the sequence length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all duplicated 200-byte substrings."""
    cleaned_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    return cleaned_df.selectExpr(
        "doc_id",
        "n_bytes",
        N_REMOVED,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing word 13-grams that occur in an earlier document."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    return cleaned_df.selectExpr(
        "doc_id", "n_words", N_REMOVED, "sha2(text, 256) AS kept_sha256"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts and digest, plus all regex and tagger spans."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    tagger = train_tagger(generate_seed_examples(spark))
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"), tagger)
    return pii_df.selectExpr(
        "*", "filter(spans, s -> s.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return find_similarity_groups(
        read_table(spark, data_dir, "documents"), percent=75, shingle_words=5
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how closely they match."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs_df, benchmark_df)
