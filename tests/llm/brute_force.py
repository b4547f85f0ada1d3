"""Pure Python reference implementations of the operators, for (doc_id, text) rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def mask_to_spans(mask: bytearray) -> tuple:
    return tuple(match.span() for match in re.finditer(b"\1+", mask))


def without_repeated_bytes(rows: list, size: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + size] for _, text in texts for i in range(len(text) - size + 1)
    )
    result = []
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                mask[i : i + size] = b"\1" * size
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        result.append((doc_id, len(text), mask_to_spans(mask), deduplicated))
    return result


def deduplicate_passages(rows: list, size: int) -> list[tuple]:
    texts = [(doc_id, tuple(WORD.findall(text or ""))) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in texts if row[0] is not None):
        for i in range(len(words) - size + 1):
            first_doc_ids.setdefault(words[i : i + size], doc_id)
    result = []
    for doc_id, words in texts:
        mask = bytearray(len(words))
        for i in range(len(words) - size + 1):
            if doc_id is not None and first_doc_ids[words[i : i + size]] < doc_id:
                mask[i : i + size] = b"\1" * size
        deduplicated = " ".join(
            word for word, is_duplicate in zip(words, mask) if not is_duplicate
        )
        result.append((doc_id, len(words), mask_to_spans(mask), deduplicated))
    return result


def shingles(text: str | None, size: int) -> set:
    words = tuple(WORD.findall((text or "").encode().lower().decode()))
    return {words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))}


def holds(text: str, item: str) -> bool:
    """Return whether any passage no longer than ``item`` has Jaccard similarity >= 0.75 with it."""
    words = tuple(text.split())
    item_shingles = shingles(item, 5)
    for start in range(len(words)):
        span_shingles = set()
        for end in range(start + 5, min(start + len(item.split()), len(words)) + 1):
            span_shingles.add(words[end - 5 : end])
            if 4 * len(item_shingles & span_shingles) >= 3 * len(
                item_shingles | span_shingles
            ):
                return True
    return False


def jaccard_groups(rows: list, threshold_pct: int, size: int) -> list[tuple]:
    sets = [shingles(text, size) for _, text in rows]
    postings = defaultdict(list)
    for i, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            postings[shingle].append(i)
    adjacency = []
    for i, shingle_set in enumerate(sets):
        overlaps = Counter(
            j for shingle in shingle_set for j in postings[shingle] if j != i
        )
        union_sizes = {
            j: len(shingle_set) + len(sets[j]) - n for j, n in overlaps.items()
        }
        adjacency.append(
            {
                j
                for j, n in overlaps.items()
                if 100 * n >= threshold_pct * union_sizes[j]
            }
        )
    component_ids = {}
    for i in range(len(rows)):
        if i not in component_ids:
            visited, frontier = set(), {i}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(adjacency[node] for node in frontier)) - visited
                )
            doc_ids = [rows[node][0] for node in visited if rows[node][0] is not None]
            component_ids |= dict.fromkeys(visited, min(doc_ids, default=None))
    return [
        (rows[i][0], len(sets[i]), component_ids[i], len(adjacency[i]))
        for i in range(len(rows))
    ]


def pattern_spans(text: str | None) -> list[tuple]:
    def is_valid_match(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        return {
            "email": lambda: True,
            "ip": lambda: all(int(octet) <= 255 for octet in value.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": lambda: 9 <= len(digits) <= 15,
        }[kind]()

    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k(rows: list, every: int, k: int) -> list[tuple]:
    vectors = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None and vector is not None
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    scores_by_query = defaultdict(list)
    for query_id, query in {row for row in vectors if row[0] % every == 0}:
        scores_by_query[query_id] += [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, scores in scores_by_query.items()
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1)
    ]
