"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Updates follow McMahan et al., "Ad click prediction: a view from the trenches" (KDD 2013).
Shards of the labelled data are trained in parallel, and their states are averaged after each round.
Only the optimizer state, whose size is fixed by the number of hash buckets, is collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, pmod, xxhash64

from repo_pulse.llm.arrays import (
    to_binary_array,
    changes,
    mix64,
    lengths_to_segment_ids,
    runs,
)
from repo_pulse.llm.cluster import ship_package, stored
from repo_pulse.llm.texts import (
    Words,
    hash_grams,
    is_space,
    map_texts,
    row_key,
    iter_text_slices,
    select_texts,
    get_window_starts,
)
from repo_pulse.operators.frames import cached

# Alphanumeric runs (1) and ASCII punctuation runs (2) form separate tokens.
BYTE_KINDS = np.array(
    [1 if byte > 127 or chr(byte).isalnum() else 2 for byte in range(256)], "u1"
)
BYTE_KINDS[is_space(np.arange(256, dtype=np.uint8))] = 0
# Value of the document-level features: bias, length and lexical diversity.
SUMMARY_VALUE = 0.25
REPEATED_WORD_SYMBOL = 0xD1770


@dataclass(frozen=True)
class QualitySettings:
    """Feature and training settings. Up to ``max_examples`` labelled documents are sampled by hash."""

    hash_bits: int = 18
    longest_gram: int = 2
    max_examples: int = 40_000
    shard_examples: int = 5_000
    rounds: int = 2
    passes_per_round: int = 3
    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.3
    l2: float = 0.1


class SparseRows(NamedTuple):
    """Feature vectors in CSR format: row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    cells: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket."""

    weights: np.ndarray
    settings: QualitySettings

    def score(self, spark: SparkSession, text_col: Column | str = "text") -> Column:
        """Return the probability of label 1 using only the full text. Null is treated as empty."""
        ship_package(spark)
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        settings = self.settings

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = np.empty(len(texts))
            for rows in iter_text_slices(texts):
                indices, values, offsets = featurize(texts[rows], settings)
                margins[rows] = np.add.reduceat(
                    broadcast_weights.value[indices] * values, offsets[:-1]
                )
            return pa.array(_sigmoid(margins))

        return quality_score(text_col)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from text, joining on ``doc_id``.

    Null ids and null labels are ignored. For duplicate ids, labels are averaged and a single
    text is used. With no training data, all scores are 0.5. The model is independent of row
    order, partitioning and other columns.
    """
    labels_by_doc = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    sample_df = (
        labels_by_doc.agg(avg("quality").alias("target"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(settings.max_examples)
    )

    def encode_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        indices, values, offsets = featurize(batch["text"], settings)
        encoded = batch.drop_columns("text").append_column(
            "cells", to_binary_array(indices, offsets)
        )
        return encoded.append_column("values", to_binary_array(values, offsets))

    with cached(sample_df):
        num_shards = max(1, -(-sample_df.count() // settings.shard_examples))
        labelled_df = (
            select_texts(docs)
            .join(broadcast(sample_df), "doc_id")
            .groupBy("doc_id", "target")
            .agg(F.max("text").alias("text"))
            .select(
                pmod(F.hash("doc_id"), num_shards).alias("shard"),
                row_key(),
                "target",
                "text",
            )
        )
        schema = "shard int, row_key long, target double, cells binary, values binary"
        examples_df = stored(
            map_texts(labelled_df, encode_features, schema), "examples"
        )
    state = Ftrl(settings)
    for _ in range(settings.rounds):
        state = _train_round(examples_df, state)
    return QualityModel(state.weights(slice(None)), settings)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def featurize(texts: pa.Array, settings: QualitySettings) -> SparseRows:
    """Encode texts as square-root hashed n-gram frequencies (unit norm) plus three summary features.

    A word that repeats the previous word is replaced with ``REPEATED_WORD_SYMBOL``, so that the
    weights learned for repetition generalize to all words.
    """
    words = Words.of(texts, BYTE_KINDS)
    hash_bits = settings.hash_bits
    hashes, keys = words.hashes(), []
    alnum_idx = np.flatnonzero(BYTE_KINDS[words.data[words.starts]] == 1)
    hashes[
        alnum_idx[
            ~changes(hashes[alnum_idx], lengths_to_segment_ids(words.counts)[alnum_idx])
        ]
    ] = REPEATED_WORD_SYMBOL
    for gram_size in range(1, settings.longest_gram + 1):
        starts, counts = get_window_starts(words.offsets, gram_size)
        indices = hash_grams(hashes, gram_size)[starts] >> (64 - hash_bits)
        keys.append(
            lengths_to_segment_ids(counts) << hash_bits | indices.view(np.int64)
        )
    keys = np.sort(np.concatenate(keys))
    text_keys = np.arange(len(texts) + 1) << hash_bits
    totals = np.diff(np.searchsorted(keys, text_keys))
    run_starts, counts = runs(keys)
    keys = keys[run_starts]
    offsets = np.searchsorted(keys, text_keys)
    diversity = 8 * np.diff(offsets) // (totals + 1)
    summaries = np.stack(
        [np.ones_like(totals), 100 + np.frexp(totals)[1], 200 + diversity], axis=1
    )
    summary_indices = mix64(summaries.astype(np.uint64).ravel()) >> (64 - hash_bits)
    insert_idx = np.repeat(offsets[:-1], 3)
    return SparseRows(
        np.insert(
            (keys & ((1 << hash_bits) - 1)).astype(np.int32),
            insert_idx,
            summary_indices,
        ),
        np.insert(
            np.sqrt(counts / totals[keys >> hash_bits]).astype(np.float32),
            insert_idx,
            SUMMARY_VALUE,
        ),
        offsets + 3 * np.arange(len(offsets)),
    )


class Ftrl:
    """FTRL state per hash bucket: adjusted gradient sum ``z`` and squared gradient sum ``n``."""

    def __init__(self, settings: QualitySettings) -> None:
        self.settings = settings
        self.z, self.n = np.zeros((2, 1 << settings.hash_bits))

    def weights(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the weights that minimize the regularized cumulative loss."""
        cfg, z = self.settings, self.z[indices]
        return (np.clip(z, -cfg.l1, cfg.l1) - z) / (
            (cfg.beta + np.sqrt(self.n[indices])) / cfg.alpha + cfg.l2
        )

    def learn(self, indices: np.ndarray, values: np.ndarray, target: float) -> None:
        """Apply an online update for a single example."""
        weights = self.weights(indices)
        old_n = self.n[indices]
        gradient = (_sigmoid(weights @ values) - target) * values
        new_n = self.n[indices] = old_n + gradient * gradient
        sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.settings.alpha
        self.z[indices] += gradient - sigma * weights


def _train_round(examples: DataFrame, initial_state: Ftrl) -> Ftrl:
    def train_shard(shard: pa.Table) -> pa.Table:
        state = Ftrl(initial_state.settings)
        state.z[:], state.n[:] = initial_state.z, initial_state.n
        targets = shard["target"].to_numpy()
        order = np.argsort(shard["row_key"].to_numpy())
        indices, values = shard["cells"], shard["values"]
        for row in np.tile(order, initial_state.settings.passes_per_round):
            state.learn(
                np.frombuffer(indices[row].as_py(), np.int32).astype(np.intp),
                np.frombuffer(values[row].as_py(), np.float32).astype(float),
                targets[row],
            )
        active_idx = np.flatnonzero(state.n)
        return pa.table(
            {"cell": active_idx, "z": state.z[active_idx], "n": state.n[active_idx]}
        )

    states_df = examples.groupBy("shard").applyInArrow(
        train_shard, "cell long, z double, n double"
    )
    means = (
        states_df.groupBy("cell")
        .agg(avg("z").alias("z"), avg("n").alias("n"))
        .toArrow()
    )
    avg_state = Ftrl(initial_state.settings)
    indices = means["cell"].to_numpy()
    avg_state.z[indices], avg_state.n[indices] = (
        means["z"].to_numpy(),
        means["n"].to_numpy(),
    )
    return avg_state


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
