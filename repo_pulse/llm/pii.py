"""PII detection and redaction using validated regexes and a conditional random field (CRF).

Regexes detect strictly formatted PII. The CRF tagger uses word-shape features of each token and
its neighbours to detect national phone numbers, obfuscated emails, IPv6, names after titles, and
secrets. The tagger never changes or removes a regex match. Neither step requires a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from repo_pulse.llm.arrays import (
    changes,
    distinct,
    to_list_array,
    merged,
    concat_ranges,
)
from repo_pulse.llm.cluster import ship_package
from repo_pulse.llm.crf import Crf
from repo_pulse.llm.texts import Words, map_texts, iter_text_slices, select_texts
from repo_pulse.llm.word_shapes import FEATURE_COUNT, Tokens

PATTERN_KINDS = ("email", "ip", "card", "phone")
# Tagger labels are 1-based indices into this tuple. Label 0 is non-PII text.
KINDS = (*PATTERN_KINDS, "national_id", "name", "secret")
SLICE_BYTES = 1 << 20

# Match emails outwards from the "@", and IP addresses only from their first digit, to keep
# matching linear-time on long runs of letters or digits.
DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART_BYTES = bytes(
    byte for byte in range(128) if re.match(rb"[A-Za-z0-9._%+-]", bytes([byte]))
)
IP_PATTERN = re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
PII_SPAN_DTYPE = np.dtype(
    [("start", "i8"), ("kind", "i8"), ("end", "i8"), ("by_pattern", "?")], align=True
)


def train_tagger(examples: DataFrame, max_examples: int = 5000) -> Crf:
    """Train a CRF on short texts with ``spans`` (``kind``, ``start``, ``end`` in code points).

    Samples at most ``max_examples`` rows by hash. Null texts, null spans and spans with a null
    field are ignored, and each span is clipped to its own text. Raises ``ValueError`` for a kind
    not in ``KINDS``. A tagger trained on no examples adds no spans to the regex matches.
    """
    ordered_df = examples.select("text", "spans").orderBy(xxhash64("text", "spans"))
    valid_spans_expr = (
        "filter(spans, s -> s.kind IS NOT NULL AND s.start < s.end) AS spans"
    )
    sample = (
        ordered_df.limit(max_examples).selectExpr("text", valid_spans_expr).toArrow()
    )
    tokens = Tokens.of(sample["text"].combine_chunks())
    words = tokens.words
    starts, ends, text_offsets = (
        _to_code_point_offsets(words, offsets)
        for offsets in (words.starts, words.ends, words.text_offsets)
    )
    labels = np.zeros(len(starts), np.intp)
    for (text_start, text_end), spans in zip(
        pairwise(text_offsets), sample["spans"].to_pylist()
    ):
        for span in spans or []:
            if span["kind"] not in KINDS:
                raise ValueError(
                    f"the kind {span['kind']!r} is not one of {', '.join(KINDS)}"
                )
            start_idx = np.searchsorted(
                ends, text_start + max(span["start"], 0), "right"
            )
            end_idx = np.searchsorted(starts, min(text_start + span["end"], text_end))
            labels[start_idx:end_idx] = KINDS.index(span["kind"]) + 1
    return Crf.train(
        tokens.features, labels, tokens.chains, (FEATURE_COUNT, len(KINDS) + 1)
    )


def find_personal_data(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``).

    Spans are half-open code point ranges, sorted by start and then by ``KINDS`` order. Matches
    of different regexes may overlap; tagger spans never overlap any span. Null and empty texts
    have no spans. Texts are never truncated, rows with null or duplicate ids are processed
    normally, and extra columns are ignored.
    """

    def detect_pii(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, spans = _find_spans(batch["text"], tagger)
        offsets = np.searchsorted(spans["start"], words.text_offsets)
        text_starts = np.repeat(
            _to_code_point_offsets(words, words.text_offsets[:-1]), np.diff(offsets)
        )
        fields = {
            "kind": pa.array(KINDS).take(spans["kind"]),
            "start": _to_code_point_offsets(words, spans["start"]) - text_starts,
            "end": _to_code_point_offsets(words, spans["end"]) - text_starts,
            "by_pattern": spans["by_pattern"],
        }
        spans_column = to_list_array(
            pa.StructArray.from_arrays(fields.values(), fields), offsets
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "spans": spans_column})

    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
    return map_texts(select_texts(docs), detect_pii, schema, SLICE_BYTES)


def redact(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping or adjacent spans are merged and take the first span's kind. Null texts stay null,
    and all rows and other columns are preserved.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            _redact_texts(texts[rows], tagger)
            for rows in iter_text_slices(texts, SLICE_BYTES)
        ]
        return pa.concat_arrays(chunks or [texts])

    ship_package(docs.sparkSession)
    return docs.withColumn("text", redact_udf("text"))


def find_pattern_spans(text: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each regex's leftmost matches that pass validation."""
    prev_end = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        search_start = max(prev_end, text.rfind(b"@", prev_end, domain.start()))
        start = search_start + len(
            text[search_start : domain.start()].rstrip(LOCAL_PART_BYTES)
        )
        if start < domain.start():
            prev_end = domain.end()
            yield "email", start, prev_end
    for match in IP_PATTERN.finditer(text):
        octets = (octet.lstrip(b"0") for octet in match[0].split(b"."))
        if all(
            len(octet) < 3 or (len(octet) == 3 and octet <= b"255") for octet in octets
        ):
            yield "ip", *match.span()
    for match in CARD_PATTERN.finditer(text):
        digits = match[0].translate(None, b" -")
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in PHONE_PATTERN.finditer(text):
        if 9 <= len(match[0].translate(None, b"+ ().-")) <= 15:
            yield "phone", *match.span()


def _passes_luhn(digits: bytes) -> bool:
    values = [digit - ord("0") for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _find_spans(texts: pa.Array, tagger: Crf) -> tuple[Words, np.ndarray]:
    """Return the words and sorted PII spans, as byte offsets into the concatenated ``texts``."""
    words, features, chains, is_line_start = Tokens.of(texts)
    regex_spans = _matches(words)
    labels = tagger.decode(features, chains)
    first_idx = np.searchsorted(words.ends, regex_spans["start"], "right")
    labels[
        concat_ranges(
            first_idx, np.searchsorted(words.starts, regex_spans["end"]) - first_idx
        )
    ] = 0
    is_start = changes(labels) | is_line_start
    first_idx, last_idx = (
        np.flatnonzero(mask & (labels > 0))
        for mask in (is_start, np.roll(is_start, -1))
    )
    tagger_spans = np.zeros(len(first_idx), PII_SPAN_DTYPE)
    tagger_spans["start"], tagger_spans["end"] = (
        words.starts[first_idx],
        words.ends[last_idx],
    )
    tagger_spans["kind"] = labels[first_idx] - 1
    return words, np.sort(np.concatenate([regex_spans, tagger_spans]))


def _matches(words: Words) -> np.ndarray:
    data, offsets = words.data, words.text_offsets
    candidate_positions = np.flatnonzero(
        (data - np.uint8(ord("0")) < 10) | (data == ord("@"))
    )
    matches = [
        (offsets[row] + start, KINDS.index(kind), offsets[row] + end, True)
        for row in distinct(np.searchsorted(offsets, candidate_positions, "right") - 1)
        for kind, start, end in find_pattern_spans(
            data[offsets[row] : offsets[row + 1]].tobytes()
        )
    ]
    return np.array(matches, PII_SPAN_DTYPE)


def _to_code_point_offsets(words: Words, byte_offsets: np.ndarray) -> np.ndarray:
    continuation_bytes = np.flatnonzero((words.data & 0xC0) == 0x80)
    return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)


def _redact_texts(texts: pa.Array, tagger: Crf) -> pa.Array:
    words, spans = _find_spans(texts, tagger)
    offsets = np.searchsorted(spans["start"], words.text_offsets)
    has_pii, redacted_texts = np.diff(offsets) > 0, []
    for row in np.flatnonzero(has_pii):
        row_spans = spans[offsets[row] : offsets[row + 1]]
        parts = []
        cursor = words.text_offsets[row]
        starts, ends = merged(row_spans["start"], row_spans["end"])
        kinds = row_spans["kind"][np.searchsorted(row_spans["start"], starts)]
        for start, end, kind in zip(starts, ends, kinds):
            parts += (
                words.data[cursor:start].tobytes(),
                f"[{KINDS[kind].upper()}]".encode(),
            )
            cursor = end
        parts.append(words.data[cursor : words.text_offsets[row + 1]].tobytes())
        redacted_texts.append(b"".join(parts))
    return pc.replace_with_mask(texts, has_pii, pa.array(redacted_texts, texts.type))
