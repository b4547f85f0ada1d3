"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

Items are bucketed by length, and each bucket uses a window close to its item length. Documents are
fingerprinted at a stride and items at every offset, so a verbatim copy always produces an exact
fingerprint match, and a lightly edited copy most likely produces a near match. Two fingerprints
within Hamming distance ``radius`` differ by at most a quarter of that in one of their four blocks
(multi-index hashing: Norouzi, Punjani and Fleet, CVPR 2012). Each item fingerprint is indexed under
all such variants of its blocks, so a join on the block key finds every pair within the radius. The
passage aligned with the item is then verified by exact weighted Jaccard similarity on shingles.
It is trimmed to the span from the first to the last shared shingle, so a truncated copy scores the
same regardless of the surrounding text.

The corpus is never shuffled: fingerprints are computed and looked up within the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    size,
    split,
    upper,
    xxhash64,
)

from repo_pulse.llm.cluster import stored
from repo_pulse.llm.texts import join_by_row, row_key, select_texts, wrap_rows
from repo_pulse.operators.frames import explode_literals, join_totals, union_all

SHINGLE_WORDS = 5
# Stride by window width. An item needs at least width + stride - 1 words to use a width.
STRIDES = {31: 8, 16: 6, 8: 5, 4: 2}
# Each fingerprint is the bitwise majority of this many hashes, cycling through the window's words.
SIMHASH_VOTES = 31
BLOCK_BITS = 16
BLOCKS = 64 // BLOCK_BITS
BLOCK_MASK = (1 << BLOCK_BITS) - 1


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.75,
    radius: int = 7,
    index_entries: int = 8_000_000,
) -> DataFrame:
    """Find the passages in ``docs`` that match a benchmark item.

    Returns ``doc_id``, ``row_key``, ``item_id``, ``start`` (word offset) and ``similarity`` for
    each match.

    ``benchmark`` has ``item_id`` and ``text``. Words are case-insensitive alphanumeric runs.
    Shingles are weighted by inverse item frequency, so shared instructions contribute little.

    Null or empty texts and items shorter than one shingle never match. Items with identical words
    are deduplicated, keeping the minimum id. Duplicate rows are reported once, ids may be null,
    texts are never truncated, and extra columns are ignored.

    The index is broadcast in shards of about ``index_entries`` eight-byte entries, with one corpus
    scan per shard. A smaller ``radius`` shrinks the index but lowers recall on edited copies.
    """
    if not 0 <= radius < 12:
        raise ValueError("radius must be 0 to 11")
    width_cases = " ".join(
        f"WHEN size(words) >= {w + stride - 1} THEN {w}"
        for w, stride in STRIDES.items()
    )
    items = (
        _with_words(benchmark.select("item_id", "text"))
        .filter(size("words") >= SHINGLE_WORDS)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .selectExpr(
            "*", "xxhash64(words) AS item", f"CASE {width_cases} END AS item_width"
        )
    )
    items = stored(items, "items")
    widths = [row[0] for row in items.select("item_width").distinct().collect()] or [
        max(STRIDES)
    ]
    item_windows = (
        _with_fingerprints(items, dict.fromkeys(widths, 1))
        .filter("width = item_width")
        .selectExpr(
            "item",
            "size(words) AS item_words",
            "width",
            "start AS offset",
            "fingerprint",
        )
    )
    item_windows = stored(item_windows, "item-windows")

    corpus = _with_words(select_texts(docs).select("*", row_key()))
    probes = _explode_blocks(
        _with_fingerprints(corpus, {width: STRIDES[width] for width in widths})
    )
    entry_count = item_windows.count() * BLOCKS * len(_get_bit_flip_masks(radius))
    shard_count = max(1, -(-entry_count // index_entries))
    shard_col = pmod(xxhash64("item", "offset"), shard_count)
    candidates = union_all(
        stored(
            _find_candidate_passages(
                probes, item_windows.filter(shard_col == shard), radius
            ),
            "candidates",
        )
        for shard in range(shard_count)
    )
    return _with_similarity(candidates, items).filter(
        col("similarity") >= min_similarity
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and maximum ``similarity`` per input row.

    See ``find_benchmark_passages`` for options and edge cases. Uncontaminated rows report zeros.
    """
    match_stats = (
        find_benchmark_passages(docs, benchmark, **options)
        .groupBy("doc_id", "row_key")
        .agg(
            expr("count(DISTINCT struct(item_id)) AS items"),
            expr("max(similarity) AS best"),
        )
    )
    doc_keys = select_texts(docs).select("doc_id", row_key())
    return join_by_row(doc_keys, match_stats, "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        "coalesce(best, 0) AS similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving all columns."""
    matched_keys = find_benchmark_passages(docs, benchmark, **options).select(
        "doc_id", "row_key"
    )
    return join_by_row(
        wrap_rows(docs), stored(matched_keys.distinct(), "found"), "anti"
    ).select("row.*")


def _with_words(df: DataFrame) -> DataFrame:
    # Uppercasing also maps sharp s (U+00DF) to "SS" and both lowercase sigmas to the same letter.
    words = regexp_extract_all(upper("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return df.withColumn("words", words).drop("text")


def _with_fingerprints(df: DataFrame, strides: Mapping[int, int]) -> DataFrame:
    """Add ``width``, ``start`` and the SimHash ``fingerprint`` of each window of ``words``.

    A tree of full adders counts all 64 bit positions in parallel. Each level sums its inputs three
    at a time and passes the carries to the next. The final carry is the bitwise majority.
    """
    passthrough_cols = [*df.columns, "width", "start"]
    window_structs = ", ".join(
        f"struct({width} AS width, {stride} AS stride, {(width - 1) | 1} AS wrap)"
        for width, stride in sorted(strides.items())
    )
    inputs = [f"vote{i}" for i in range(SIMHASH_VOTES)]
    hashes_expr = (
        "transform(coalesce(words, array()), word -> xxhash64(word)) AS hashes"
    )
    windows = (
        df.selectExpr("*", hashes_expr)
        .selectExpr("*", f"inline(array({window_structs}))")
        .filter("size(hashes) >= width")
        .selectExpr("*", "explode(sequence(0, size(hashes) - width, stride)) AS start")
        .selectExpr(
            *passthrough_cols, "wrap", "slice(hashes, start + 1, width) AS voters"
        )
        .selectExpr(
            *passthrough_cols,
            *(f"voters[{i} & wrap] AS {name}" for i, name in enumerate(inputs)),
        )
    )
    while len(inputs) > 1:
        carries = []
        while len(inputs) > 1:
            a, b, c, *inputs = inputs
            inputs.append(f"({a} ^ {b} ^ {c})")
            carries.append(f"({a} & {b}) | ({c} & ({a} ^ {b}))")
        inputs = [f"carry{i}" for i in range(len(carries))]
        windows = windows.selectExpr(
            *passthrough_cols, *map("{} AS {}".format, carries, inputs)
        )
    return windows.withColumnRenamed(inputs[0], "fingerprint")


def _explode_blocks(windows: DataFrame) -> DataFrame:
    """Emit one row per fingerprint block, keyed by block value, bit offset and window width."""
    bits_expr = f"(shiftright(fingerprint, place) & {BLOCK_MASK})"
    key_expr = f"{bits_expr} | shiftleft(place | shiftleft(width, 6), {BLOCK_BITS})"
    exploded = windows.withColumn("place", explode_literals(range(0, 64, BLOCK_BITS)))
    return exploded.withColumn("block", expr(key_expr))


def _get_bit_flip_masks(radius: int) -> list[int]:
    """Return all possible XORs of the closest blocks of two fingerprints within ``radius``."""
    return [
        mask for mask in range(1 << BLOCK_BITS) if mask.bit_count() <= radius // BLOCKS
    ]


def _build_block_index(windows: DataFrame, radius: int) -> DataFrame:
    """Build an inverted index from each ``block`` key to its fingerprints (``listed``)."""
    return (
        _explode_blocks(windows.select("width", "fingerprint").distinct())
        .withColumn("flip", explode_literals(_get_bit_flip_masks(radius)))
        .selectExpr("block ^ flip AS block", "fingerprint")
        .repartition("block")  # Map-side aggregation would not reduce the shuffle size.
        .groupBy("block")
        .agg(collect_list("fingerprint").alias("listed"))
    )


def _find_candidate_passages(
    probes: DataFrame, item_windows: DataFrame, radius: int
) -> DataFrame:
    """Return the passage aligned with the item for each fingerprint match within ``radius``.

    The index stores only fingerprints, and just the few matches are joined back to their items.
    A pair that matches in several blocks is deduplicated by keeping the first matching block.
    """
    first_match_cases = " ".join(
        f"WHEN bit_count(shiftright(difference, {shift}) & {BLOCK_MASK}) <= {radius // BLOCKS}"
        f" THEN {shift}"
        for shift in range(0, 64, BLOCK_BITS)
    )
    passage_expr = (
        "array_join(slice(words, first + 1, start - offset + item_words - first), ' ')"
    )
    item_lookup = item_windows.withColumnRenamed("fingerprint", "item_fingerprint")
    return (
        probes.join(broadcast(_build_block_index(item_windows, radius)), "block")
        .withColumn("item_fingerprint", explode("listed"))
        .withColumn("difference", expr("fingerprint ^ item_fingerprint"))
        .filter(
            f"bit_count(difference) <= {radius} AND place = CASE {first_match_cases} END"
        )
        .join(broadcast(item_lookup), ["width", "item_fingerprint"])
        .withColumn("first", expr("greatest(start - offset, 0)"))
        .selectExpr(
            "doc_id", "row_key", "item", "first AS start", f"{passage_expr} AS passage"
        )
    )


def _with_similarity(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Score each distinct (item, passage) pair once, however many documents contain it.

    Most candidates are false positives with no shared shingle, so they are dropped before grouping.
    """

    def build_shingles_expr(words_col: str) -> str:
        starts_expr = f"sequence(1, size({words_col}) - {SHINGLE_WORDS - 1})"
        shingle_expr = f"array_join(slice({words_col}, at, {SHINGLE_WORDS}), ' ')"
        return f"transform({starts_expr}, at -> {shingle_expr})"

    def build_first_match_expr(shingles: str) -> str:
        return f"int(array_position({shingles}, get(array_intersect({shingles}, wanted), 0)))"

    item_count = items.count()
    items = items.selectExpr(
        "item", "item_id", f"array_distinct({build_shingles_expr('words')}) AS wanted"
    )
    overlapping = candidates.join(items, "item").filter(
        "exists(wanted, s -> contains(passage, s))"
    )
    candidates = stored(overlapping.select(*candidates.columns).distinct(), "plausible")
    bound_exprs = (
        f"{build_first_match_expr('present')} AS head",
        f"{build_first_match_expr('reverse(present)')} AS tail",
    )
    trim_expr = "array_distinct(slice(present, head, size(present) - head - tail + 2))"
    shingle_counts = (
        items.select(explode("wanted").alias("shingle")).groupBy("shingle").count()
    )
    shingle_union = (
        candidates.select("item", "passage")
        .distinct()
        .withColumn("words", split("passage", " "))
        .filter(size("words") >= SHINGLE_WORDS)
        .selectExpr(
            "item",
            "passage",
            f"explode(array({build_shingles_expr('words')})) AS present",
        )
        .join(items, "item")
        .filter("arrays_overlap(wanted, present)")
        .selectExpr("*", *bound_exprs)
        .selectExpr(
            "item",
            "item_id",
            "passage",
            f"explode(concat(wanted, {trim_expr})) AS shingle",
        )
        .groupBy("item", "item_id", "passage", "shingle")
        .agg(expr("count(*) = 2 AS in_both"))
    )
    # Integer sums are order-independent, so a similarity at the threshold is reproducible.
    weight_expr = f"bigint(1e6 * ln(1 + {item_count} / coalesce(count, 1)))"
    similarities = (
        join_totals(shingle_union, shingle_counts, "shingle", "left")
        .groupBy("item", "item_id", "passage")
        .agg(
            expr(
                f"sum(if(in_both, {weight_expr}, 0)) / sum({weight_expr}) AS similarity"
            )
        )
    )
    scored = candidates.join(similarities, ["item", "passage"])
    return scored.select("doc_id", "row_key", "item_id", "start", "similarity")
