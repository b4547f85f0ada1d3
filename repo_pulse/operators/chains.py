"""Root lookup for parent chains of any length.

Pointer doubling alone would shuffle every node once for each doubling of the longest chain.
However, a node and its parent are usually close in time, so most links can be resolved within one
Arrow batch of neighbouring nodes. Only the few nodes where a chain enters another batch need
distributed pointer doubling. Locality affects only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from repo_pulse.sources.storage import Location, materialize, resolve_work_folder

# A walk starts at ``node`` and follows ``depth`` links to ``reached``, whose parent is ``next``.
WALK_SCHEMA = "scope bigint, node string, reached string, depth bigint, next string, cyclic boolean"


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Find the root of each node's parent chain.

    ``links`` has one row per ``scope`` and ``node``, with a nullable ``parent`` in the same scope
    and a ``position`` that is usually close to the parent's.

    Returns ``scope``, ``node``, ``root``, ``depth`` (the number of links followed) and ``is_cut``
    (whether the root references a missing parent). The last three are null if the chain leads to
    a cycle.
    """
    work_dir = resolve_work_folder(links.sparkSession, "chains")
    walks = materialize(_traverse_within_batches(links), work_dir / "walks")
    boundary_nodes = (
        walks.filter("next IS NOT NULL").selectExpr("scope", "next AS node").distinct()
    )
    boundary_walks = _traverse_to_roots(
        walks.join(boundary_nodes, ["scope", "node"], "left_semi"), work_dir
    )
    return _extend_walks(walks, boundary_walks).selectExpr(
        "scope",
        "node",
        "if(cyclic, NULL, reached) AS root",
        "if(cyclic, NULL, depth) AS depth",
        "if(cyclic, NULL, next IS NOT NULL) AS is_cut",
    )


def _traverse_within_batches(links: DataFrame) -> DataFrame:
    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_idx = (
                pc.index_in(batch["parent_key"], batch["key"]).fill_null(-1).to_numpy()
            )
            has_local_parent = parent_idx >= 0
            ancestor_idx = np.where(has_local_parent, parent_idx, np.arange(len(batch)))
            depth = has_local_parent.astype(np.int64)
            for _ in range(len(batch).bit_length()):
                depth = depth + depth[ancestor_idx]
                ancestor_idx = ancestor_idx[ancestor_idx]
            # A walk that can continue after more steps than there are nodes is in a cycle.
            is_cyclic = has_local_parent[ancestor_idx]
            yield pa.record_batch(
                {
                    "scope": batch["scope"],
                    "node": batch["node"],
                    "reached": batch["node"].take(ancestor_idx),
                    "depth": depth,
                    "next": batch["parent"].take(
                        pa.array(ancestor_idx, mask=is_cyclic)
                    ),
                    "cyclic": is_cyclic,
                }
            )

    # Range partitioning splits a large scope across tasks and keeps neighbouring nodes together.
    sort_cols = ["scope", "position", "node"]
    sorted_links = links.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    key_exprs = [
        "concat(scope, ':', node) AS key",
        "concat(scope, ':', parent) AS parent_key",
    ]
    return sorted_links.selectExpr("scope", "node", "parent", *key_exprs).mapInArrow(
        traverse_batches, WALK_SCHEMA
    )


def _traverse_to_roots(walks: DataFrame, work_dir: Location) -> DataFrame:
    """Extend walks to their roots by pointer doubling.

    ``walks`` must include the walk of every existing node that it references as ``next``.
    """
    walks = walks.withColumn("open", expr("next IS NOT NULL"))
    prev_open_count = None
    for iteration in count():
        walks = materialize(walks, work_dir / f"entries-{iteration}")
        open_count = walks.filter("open").count()
        # Each iteration finishes at least one walk if any can finish, so no progress means that
        # the remaining walks are cyclic.
        if open_count in (0, prev_open_count):
            break
        prev_open_count = open_count
        walks = _extend_walks(walks.filter("open"), walks).unionByName(
            walks.filter("NOT open")
        )
    return walks.withColumn("cyclic", expr("cyclic OR open"))


def _extend_walks(walks: DataFrame, next_walks: DataFrame) -> DataFrame:
    """Extend each walk by the walk that starts at its ``next`` node, if there is one."""
    next_walks = next_walks.selectExpr(
        "scope", "node AS entry", "struct(reached, depth, next, cyclic, open) AS onward"
    )
    # Finished walks use their own node as the join key to avoid skew on null.
    joined_df = walks.withColumn("entry", coalesce("next", "node")).join(
        next_walks, ["scope", "entry"], "left"
    )
    can_extend = expr("next IS NOT NULL AND onward IS NOT NULL")
    return joined_df.withColumn("goes_on", can_extend).selectExpr(
        "scope",
        "node",
        "if(goes_on, onward.reached, reached) AS reached",
        "if(goes_on, depth + 1 + onward.depth, depth) AS depth",
        "if(goes_on, onward.next, next) AS next",
        "if(goes_on, onward.cyclic, cyclic) AS cyclic",
        "goes_on AND onward.open AS open",
    )
