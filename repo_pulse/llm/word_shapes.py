"""Word shape features for sequence labelling, based on character classes rather than raw text."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from repo_pulse.llm.arrays import lengths_to_offsets, concat_ranges
from repo_pulse.llm.texts import Words

# Character classes. Unlisted ASCII characters are class 0, and non-ASCII characters are class 1.
CHAR_CLASSES = (
    "ghijklmnopqrstuvwxyz",
    "abcdef",
    string.ascii_uppercase,
    string.digits,
    "@",
    ".",
    "-",
    "+",
    ":",
    "()[]",
    "_/=",
)
LETTERS, DIGIT = 0b0111, 0b1000
# Keywords that precede PII or join its parts. Keywords in the same string share a feature.
CONTEXT_KEYWORDS = (
    "mr mrs ms dr prof mme",
    "token key api_key secret password bearer",
    "tel phone call fax mobile",
    "card visa",
    "ssn",
    "=",
    "[at] (at)",
    "[dot] (dot)",
    "version order invoice isbn commit sha",
)
OPENERS, CLOSERS = b"\"'<", b"\"'>.,;:!?"
MAX_TRIM_LENGTH = 3
# Each line is one chain. Longer lines are decoded in chunks; features still span chunk boundaries.
MAX_CHAIN_LENGTH = 512

SET_SIZE = 1 << len(CHAR_CLASSES)
ENDS_SIZE = (len(CHAR_CLASSES) + 1) ** 2
CUE_SIZE = len(CONTEXT_KEYWORDS) + 1
TEMPLATE_SIZES = (SET_SIZE, 16 * 64, 32 * 8, *[ENDS_SIZE] * 3, *[CUE_SIZE * 16] * 4)
FEATURE_COUNT = sum(TEMPLATE_SIZES)


def _build_char_class_table() -> np.ndarray:
    table = (np.arange(256) > 127).astype(np.uint16)
    for class_id, characters in enumerate(CHAR_CLASSES, start=1):
        table[list(characters.encode())] = class_id
    return table


CHAR_CLASS_TABLE = _build_char_class_table()
CHAR_CLASS_BITS = (1 << CHAR_CLASS_TABLE) >> 1
IS_OPENER, IS_CLOSER = (
    np.isin(np.arange(256), list(chars)) for chars in (OPENERS, CLOSERS)
)


class Tokens(NamedTuple):
    """Words with surrounding punctuation trimmed, their features, and the chain lengths."""

    words: Words
    features: np.ndarray
    chains: np.ndarray
    opens_line: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize the texts and extract features. Features never cross line boundaries."""
        words = _trim_punctuation(Words.of(texts))
        line_breaks = np.concatenate(
            [np.flatnonzero(words.data == ord("\n")), words.text_offsets]
        )
        is_line_start = np.zeros(len(words.starts) + 1, bool)
        is_line_start[np.searchsorted(words.starts, line_breaks)] = True
        line_starts = np.flatnonzero(is_line_start)
        pos_in_line = concat_ranges(
            np.zeros(len(line_starts) - 1, np.int64), np.diff(line_starts)
        )
        chain_lengths = np.diff(
            np.flatnonzero(pos_in_line % MAX_CHAIN_LENGTH == 0), append=len(pos_in_line)
        )
        return cls(
            words,
            _extract_features(words, is_line_start),
            chain_lengths,
            is_line_start[:-1],
        )


def _trim_punctuation(words: Words) -> Words:
    data = words.data
    starts = words.starts.copy()
    ends = words.ends.copy()
    starts += IS_OPENER[data[starts]] & (ends - starts > 1)
    to_trim = np.flatnonzero(IS_CLOSER[data[ends - 1]])
    for _ in range(MAX_TRIM_LENGTH):
        to_trim = to_trim[
            IS_CLOSER[data[ends[to_trim] - 1]] & (ends[to_trim] - starts[to_trim] > 1)
        ]
        ends[to_trim] -= 1
    return words._replace(starts=starts, ends=ends)


def _extract_features(words: Words, is_line_start: np.ndarray) -> np.ndarray:
    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~is_line_start[:-1]

    def lead(values: np.ndarray) -> np.ndarray:
        return np.roll(values, -1) * ~is_line_start[1:]

    data = words.data
    starts = words.starts
    ends = words.ends
    bits = CHAR_CLASS_BITS.take(np.append(data, np.uint8(0)))
    class_mask = np.bitwise_or.reduceat(bits, np.column_stack([starts, ends]).ravel())[
        ::2
    ]
    alphanumeric = class_mask & (LETTERS | DIGIT)
    length = np.minimum(ends - starts, 63).astype(np.uint16)
    edge_classes = (
        CHAR_CLASS_TABLE[data[starts]] * (len(CHAR_CLASSES) + 1)
        + CHAR_CLASS_TABLE[data[ends - 1]]
    )

    numeric_indices = np.flatnonzero(class_mask & DIGIT)
    counts = np.zeros(len(starts), np.uint16)
    sizes = (ends - starts)[numeric_indices]
    word_bits = bits[concat_ranges(starts[numeric_indices], sizes)]
    offsets = lengths_to_offsets(sizes)[:-1]
    num_digits, num_symbols = np.add.reduceat(
        [word_bits == DIGIT, word_bits > DIGIT], offsets, axis=1, dtype=int
    )
    counts[numeric_indices] = np.minimum(num_digits, 31) * 8 + np.minimum(
        num_symbols, 7
    )

    keyword_groups = _match_context_keywords(words)
    context_window = (
        keyword_groups,
        lag(keyword_groups),
        lag(lag(keyword_groups)),
        lead(keyword_groups),
    )
    templates = [
        class_mask,
        alphanumeric * 64 + length,
        counts,
        *(edge_classes, lag(edge_classes), lead(edge_classes)),
        *(group_ids * 16 + alphanumeric for group_ids in context_window),
    ]
    return np.stack(templates) + lengths_to_offsets(TEMPLATE_SIZES)[:-1, None].astype(
        np.uint16
    )


def _match_context_keywords(words: Words) -> np.ndarray:
    """Return each word's 1-based ``CONTEXT_KEYWORDS`` group, or 0. Compares words as uint64."""
    lowercased = np.append(words.data | 0x20, np.zeros(8, np.uint8))
    prefixes = np.ndarray(len(words.data), "<u8", lowercased, strides=(1,))[
        words.starts
    ]
    lengths = words.ends - words.starts
    keys = prefixes << (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    group_ids = np.zeros(len(keys), np.uint16)
    for group_id, keywords in enumerate(CONTEXT_KEYWORDS, start=1):
        for keyword in keywords.split():
            keyword_bytes = bytes(byte | 0x20 for byte in keyword.encode()).rjust(
                8, b"\0"
            )
            group_ids[keys == int.from_bytes(keyword_bytes, "little")] = group_id
    return group_ids * (lengths <= 8)
