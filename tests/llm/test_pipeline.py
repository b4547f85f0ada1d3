"""End-to-end corpus pipeline tests. The low-quality text and email address are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from repo_pulse.llm.queries import BYTE_TOKENIZER
from repo_pulse.llm.tokenizing import tokenizer_path
from repo_pulse.sources.tables import create_local_df
from tests.llm.corpora import to_multiset, documents, generate_text


def write_data_folder(spark, data_dir, rows, labels, items) -> str:
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_local_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_applies_all_stages_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    rng = Random(17)
    clean_rows = [(doc_id, generate_text(rng, 60)) for doc_id in range(60)]
    clean_rows += [
        (None, generate_text(rng, 60)),
        (60, None),
        (61, ""),
        (62, generate_text(rng, 3000)),
    ]
    low_quality_rows = [
        (doc_id, generate_text(rng, 60).replace(" ", "### "))
        for doc_id in range(100, 130)
    ]
    item = generate_text(rng, 25)
    message = generate_text(rng, 60)
    duplicate_rows = [
        clean_rows[1],
        (200, clean_rows[2][1]),
        (201, f"{clean_rows[3][1]} more"),
    ]
    injected_rows = [
        (202, f"{generate_text(rng, 40)} {item}"),
        (203, f"{message} vela@mail.example.com"),
    ]
    labels = [(n, 1) for n in range(50)] + [(n, 0) for n in range(100, 125)]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + duplicate_rows + injected_rows,
        labels,
        [(1, item)],
    )

    chunks = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
        .orderBy("piece")
        .collect()
    )
    tokens_by_doc = {}
    for chunk in chunks:
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4")
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == {doc_id: text or "" for doc_id, text in clean_rows} | {
        203: f"{message} [EMAIL]"
    }
    redacted_df = spark.read.parquet(str(tmp_path / "out/personal_data"))
    assert (
        redacted_df.schema == spark.read.parquet(f"{data_dir}/documents.parquet").schema
    )
    assert redacted_df.filter("n_chars != length(text)").isEmpty()

    failing_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert to_multiset(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    ) == to_multiset(chunks)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
