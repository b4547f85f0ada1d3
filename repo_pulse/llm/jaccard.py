"""An exact Jaccard self-join on word shingles, using the size-aware heavy-light method.

Follows Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees" (SIGMOD 2018),
applied to each set's prefix of rarest shingles: matching sets share two of those. Light sets
(short prefixes) enumerate their size-two subsets and join with other light sets on them. Heavy
sets scan the inverted lists of their prefix. The size boundary minimises the estimated cost.

Identical sets are deduplicated first. Similar sets are stored together in tiles of bounded size,
and subsets and inverted lists reference tiles rather than sets. A large near-duplicate group thus
yields a few tile pairs, each verified by one matrix product, without materialising document pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from repo_pulse.llm.arrays import (
    chunk_by_size,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    raw_bytes,
    runs,
)
from repo_pulse.llm.cluster import stored
from repo_pulse.llm.exchange import build_records
from repo_pulse.llm.shingle_sets import document_sets, with_prefixes
from repo_pulse.llm.texts import join_by_row, row_key, select_texts, wrap_rows
from repo_pulse.operators.components import connected_components
from repo_pulse.operators.frames import join_totals

SUBSET_SIZE = 2
MAX_LIGHT_PREFIX = 64
TILE_SETS = 256
TILE_SHINGLES = 1 << 18
SHINGLES_PER_PRODUCT = 8192
MEMBER_DTYPE = np.dtype([("set_id", "<i8"), ("n_shingles", "<i8"), ("copies", "<i8")])
TILE_SCHEMA = (
    "tile long, members binary, vocabulary binary, incidence binary, "
    "sets array<struct<prefix:array<long>,n_shingles:long,scan_cost:double>>"
)


def find_similarity_groups(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    boundary: int | None = None,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component)
    and ``n_links`` (links to other rows) for each row. Text is split on ASCII whitespace and A to Z
    are lowercased. A text shorter than one shingle forms one shingle. Shingles are 64-bit hashes.

    A null or blank text has no links and is its own component. Duplicate rows count as copies of
    each other, but sharing an id does not link rows. Rows with null ids link normally, but
    ``component_id`` is null only if the component has no other id. Texts are never truncated, and
    extra columns are ignored. ``boundary`` overrides the cost-based heavy-light boundary without
    changing the result.
    """
    groups = _compute_groups(docs, percent, shingle_words, boundary)
    return groups.selectExpr(
        "doc_id", "n_shingles", "head.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Keep the full row with the minimum id from each ``find_similarity_groups`` group.

    The rows to keep are selected with a semi join. Only those that occur several times with the
    same id and text then go through ``dropDuplicates``.
    """
    key_cols = ["row_key", "doc_id"]
    wrapped_docs = wrap_rows(docs)
    groups = _compute_groups(docs, percent, shingle_words, None)
    canonical = groups.filter("row_key = head.row_key AND doc_id <=> head.doc_id")
    canonical = stored(canonical.groupBy(*key_cols).count(), "heads")
    unique_rows = join_by_row(wrapped_docs, canonical.filter("count = 1"), "semi")
    duplicate_rows = join_by_row(
        wrapped_docs, stored(canonical.filter("count > 1"), "repeated-heads"), "semi"
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(key_cols)).select("row.*")


def choose_heavy_light_boundary(prefix_stats: Sequence[tuple[int, int, float]]) -> int:
    """Return the maximum light prefix length that minimises the estimated cost.

    ``prefix_stats`` holds (prefix length, set count, scan cost if heavy) tuples.
    """
    boundary, cost_delta, best_delta = 0, 0.0, 0.0
    for size, set_count, scan_cost in sorted(prefix_stats):
        cost_delta += set_count * size * (size - 1) / 2 - scan_cost
        if cost_delta <= best_delta:
            boundary, best_delta = size, cost_delta
    return boundary


class Tile(NamedTuple):
    """A block of sets stored as a bit-packed incidence matrix, with one row per sorted shingle."""

    members: np.ndarray
    vocabulary: np.ndarray
    incidence: np.ndarray

    @classmethod
    def read(cls, buffers: dict[str, bytes]) -> Tile:
        """Deserialise a tile from the raw bytes of its arrays."""
        vocabulary = np.frombuffer(buffers["vocabulary"], np.int64)
        incidence = np.frombuffer(buffers["incidence"], np.uint8).reshape(
            len(vocabulary), -1
        )
        return cls(
            np.frombuffer(buffers["members"], MEMBER_DTYPE), vocabulary, incidence
        )

    def links(self, other: Tile, percent: int) -> np.ndarray:
        """Return a boolean matrix of member pairs that meet the threshold, excluding self-pairs."""
        other_idx = np.searchsorted(other.vocabulary, self.vocabulary)
        shared_idx = np.flatnonzero(
            other.vocabulary.take(other_idx, mode="clip") == self.vocabulary
        )
        intersection = np.zeros((len(self.members), len(other.members)))
        for start in range(0, len(shared_idx), SHINGLES_PER_PRODUCT):
            chunk = shared_idx[start : start + SHINGLES_PER_PRODUCT]
            intersection += self._rows(chunk).T @ other._rows(other_idx[chunk])
        union = (
            self.members["n_shingles"][:, None]
            + other.members["n_shingles"]
            - intersection
        )
        is_distinct = self.members["set_id"][:, None] != other.members["set_id"]
        return (100 * intersection >= percent * union) & is_distinct

    def _rows(self, shingle_idx: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(
            self.incidence[shingle_idx], axis=1, count=len(self.members)
        )
        return bits.astype(np.float32)


def _compute_groups(
    docs: DataFrame, percent: int, shingle_words: int, boundary: int | None
) -> DataFrame:
    """Return each row's id, key, shingle count, link count and ``head``.

    ``head`` holds the id and key of the group's canonical row, which is the first in sort order.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be 1 to 100, and shingle_words positive")
    texts = select_texts(docs).select("*", row_key())
    doc_sets = stored(document_sets(texts, shingle_words, percent), "document-sets")
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    sets = (
        doc_sets.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("first_row"),
            first("shingles", ignorenulls=True).alias("shingles"),
        )
    )
    sets = stored(sets.withColumn("set_id", monotonically_increasing_id()), "sets")
    prefixed_sets = with_prefixes(
        sets.filter("shingles IS NOT NULL"), percent, SUBSET_SIZE
    )
    tiles = stored(_build_tiles(stored(prefixed_sets, "prefixes")), "tiles")
    links = stored(
        _verify_tile_pairs(
            _find_candidate_tile_pairs(tiles, percent, boundary), tiles, percent
        ),
        "links",
    )

    components = connected_components(links.selectExpr("set_id AS a", "root AS b"))
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    labelled = (
        sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(degrees, "set_id", "left")
        .selectExpr(
            "digest",
            "first_row",
            "coalesce(component, set_id) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    labelled = stored(labelled, "labelled")
    canonical = labelled.groupBy("component").agg(F.min("first_row").alias("head"))
    return doc_sets.join(
        join_totals(labelled, canonical, "component"), "digest", "left"
    ).select(
        "doc_id",
        "row_key",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("head", sort_key).alias("head"),
    )


def _build_tiles(sets: DataFrame) -> DataFrame:
    """Group sets into tiles by min-hash. Range partitioning splits even the largest group."""

    def tile_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_tile_batch, filter(len, batches))

    sort_cols = ("least", "greatest", "set_id")
    return (
        sets.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(tile_partition, TILE_SCHEMA)
    )


def _build_tile_batch(sets: pa.RecordBatch) -> pa.RecordBatch:
    (shingles, offsets), (prefixes, prefix_offsets), (frequencies, _) = (
        (data.view(np.int64), byte_offsets // 8)
        for data, byte_offsets in map(
            raw_bytes, sets.select(["shingles", "prefix", "frequencies"])
        )
    )
    members = build_records(
        MEMBER_DTYPE, **{name: sets[name].to_numpy() for name in MEMBER_DTYPE.names}
    )
    sizes = np.diff(offsets)
    local_counts = np.empty(len(prefixes))
    tiles = []
    padded_sizes = np.maximum(sizes, TILE_SHINGLES // TILE_SETS)
    for run_start, run_length in zip(*runs(sets["least"].to_numpy())):
        for chunk in chunk_by_size(
            padded_sizes[run_start : run_start + run_length], TILE_SHINGLES
        ):
            start = run_start + chunk.start
            end = run_start + chunk.stop
            vocabulary, shingle_idx, shingle_counts = np.unique(
                shingles[offsets[start] : offsets[end]],
                return_inverse=True,
                return_counts=True,
            )
            incidence = np.zeros((len(vocabulary), end - start), bool)
            incidence[shingle_idx, lengths_to_segment_ids(sizes[start:end])] = True
            tiles.append(
                Tile(members[start:end], vocabulary, np.packbits(incidence, axis=1))
            )
            span = slice(prefix_offsets[start], prefix_offsets[end])
            local_counts[span] = shingle_counts[
                np.searchsorted(vocabulary, prefixes[span])
            ]
    # An inverted list has about frequency / local_count tiles, and one scan is amortised over the
    # local_count sets in the tile that contain the shingle.
    scan_costs = np.add.reduceat(frequencies / local_counts**2, prefix_offsets[:-1])
    set_metadata = pa.StructArray.from_arrays(
        [to_list_array(prefixes, prefix_offsets), sets["n_shingles"], scan_costs],
        ["prefix", "n_shingles", "scan_cost"],
    )
    return pa.record_batch(
        {
            "tile": [int(tile.members["set_id"][0]) for tile in tiles],
            **{
                name: [getattr(tile, name).tobytes() for tile in tiles]
                for name in Tile._fields
            },
            "sets": to_list_array(
                set_metadata, lengths_to_offsets([len(tile.members) for tile in tiles])
            ),
        }
    )


def _find_candidate_tile_pairs(
    tiles: DataFrame, percent: int, boundary: int | None
) -> DataFrame:
    """Return the tile pairs ``a <= b`` that may contain a link, using the heavy-light join."""
    sets = tiles.selectExpr("tile", "inline(sets)").withColumn("size", F.size("prefix"))
    if boundary is None:
        sets_by_size = sets.filter(col("size") <= MAX_LIGHT_PREFIX).groupBy("size")
        boundary = choose_heavy_light_boundary(
            sets_by_size.agg(count("*"), F.sum("scan_cost")).collect()
        )
    # Sets small enough to match on a single shingle cannot use the subset join, so they are heavy.
    sets = sets.withColumn(
        "needed", expr(f"if({percent} * n_shingles > 100, {SUBSET_SIZE}, 1)")
    )
    is_light = (col("size") <= boundary) & (col("needed") == SUBSET_SIZE)

    subset_postings = (
        sets.filter(is_light)
        .selectExpr("tile", "prefix", "size", "posexplode(prefix) AS (place, rarer)")
        .selectExpr(
            "tile", "rarer", "explode(slice(prefix, place + 2, size)) AS commoner"
        )
        .groupBy(xxhash64("rarer", "commoner").alias("key"), "tile")
        .agg(count("*").alias("holders"))
    )
    shingle_postings = (
        sets.select("tile", when(~is_light, col("needed")), explode("prefix"))
        .toDF("tile", "needed", "key")
        .groupBy("key", "tile")
        .agg(count("*").alias("holders"), F.min("needed").alias("needed"))
    )
    shingle_postings = shingle_postings.withColumn("probes", col("needed").isNotNull())
    heavy_pairs = (
        _pair_tiles_by_key(shingle_postings)
        .groupBy("a", "b")
        .agg(expr("count(*) >= min(needed) AS enough"))
    )
    light_pairs = _pair_tiles_by_key(
        subset_postings.withColumn("probes", lit(True))
    ).select("a", "b")
    return heavy_pairs.filter("enough").select("a", "b").union(light_pairs).distinct()


def _pair_tiles_by_key(postings: DataFrame) -> DataFrame:
    """Self-join postings into tile pairs ``a <= b``, one row per shared key that either probes."""
    other_postings = postings.selectExpr(
        "key", "tile AS other", "probes AS other_probes"
    )
    return (
        postings.filter("probes")
        .join(other_postings, "key")
        .filter("tile < other OR NOT other_probes OR (tile = other AND holders > 1)")
        .selectExpr("*", "least(tile, other) AS a", "greatest(tile, other) AS b")
    )


def _verify_tile_pairs(pairs: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Return each linked set's link count and minimum reachable set id, per tile pair."""

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                left_tile = Tile.read(left.as_py())
                right_tile = Tile.read(right.as_py()) if right.is_valid else left_tile
                summaries = _summarise_links(
                    left_tile.members,
                    right_tile.members,
                    left_tile.links(right_tile, percent),
                )
                results += summaries if right.is_valid else summaries[:1]
            yield pa.record_batch(
                list(np.hstack(results)), ["set_id", "root", "n_links"]
            )

    def select_tiles(key_col: str, data_col: str) -> DataFrame:
        return tiles.select(
            col("tile").alias(key_col), struct(*Tile._fields).alias(data_col)
        )

    # Force sort-merge joins: tiles compress so well that size on disk understates broadcast cost.
    with_left = pairs.join(select_tiles("a", "left").hint("merge"), "a")
    joined = with_left.join(
        select_tiles("c", "right").hint("merge"), expr("b = c AND a != b"), "left"
    )
    return joined.select("left", "right").mapInArrow(
        verify_partition, "set_id long, root long, n_links long"
    )


def _summarise_links(
    left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> list[np.ndarray]:
    def get_min_neighbour_root(links: np.ndarray, roots: np.ndarray) -> np.ndarray:
        return np.where(links, roots, np.iinfo(np.int64).max).min(axis=1)

    left_roots = left["set_id"]
    right_roots = right["set_id"]
    while True:
        right_roots = np.minimum(
            right_roots, get_min_neighbour_root(adjacency.T, left_roots)
        )
        new_left_roots = np.minimum(
            left_roots, get_min_neighbour_root(adjacency, right_roots)
        )
        if (new_left_roots == left_roots).all():
            break
        left_roots = new_left_roots
    summaries = (
        np.stack([left["set_id"], left_roots, adjacency @ right["copies"]]),
        np.stack([right["set_id"], right_roots, left["copies"] @ adjacency]),
    )
    return [summary[:, summary[2] > 0] for summary in summaries]
