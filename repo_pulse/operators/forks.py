"""Lowest common ancestor search for parent chains of any length.

A node's *chain* is the node and all its ancestors. A *leaf segment* is the unbranched path from a
leaf up to, but excluding, the nearest fork. Each iteration prunes all leaf segments and moves any
pair endpoints on them to the forks. This at least halves the number of leaves, so the number of
iterations is logarithmic, and a trunk with side branches takes two. Only cycles are never pruned.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull, max_by

from repo_pulse.operators.chains import find_chain_roots
from repo_pulse.operators.components import connected_components
from repo_pulse.operators.frames import join_totals, union_all
from repo_pulse.sources.storage import Location, materialize, resolve_work_folder

PAIR_KEYS = ["scope", "pair"]


def measure_branches(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """Measure the path from each pair's ``tip`` to its lowest common ancestor with ``trunk``.

    ``links`` is the same as for ``find_chain_roots``, plus a ``value`` for each node. ``pairs``
    has one row per ``scope`` and ``pair``. Returns these two keys with ``length``, the number of
    nodes before the common ancestor, and ``least``, their minimum value. Pairs with no common
    ancestor in ``links`` are omitted.
    """
    work_dir = resolve_work_folder(links.sparkSession, "forks")
    leaf_segments = []
    traversals = []
    resolved_pairs = []
    for iteration in count():
        nodes = _with_chain_segments(links, work_dir / f"nodes-{iteration}")
        leaf_segments.append(nodes.filter("on_twig"))
        traversals.append(
            materialize(
                _advance_past_leaf_segments(pairs, nodes),
                work_dir / f"moves-{iteration}",
            )
        )
        resolved_pairs.append(traversals[-1].filter("has_met").select(*PAIR_KEYS))
        links = nodes.filter("NOT on_twig").select(*links.columns)
        pairs = (
            traversals[-1]
            .filter("NOT has_met")
            .select(*PAIR_KEYS, "trunk", "tip")
            .dropna()
        )
        if pairs.isEmpty():
            break
        if leaf_segments[-1].isEmpty():
            resolved_pairs.append(_find_same_cycle_pairs(pairs, links))
            break
    traversed_ranges = union_all(traversals).join(
        union_all(resolved_pairs), PAIR_KEYS, "left_semi"
    )
    lengths = traversed_ranges.selectExpr(
        *PAIR_KEYS, "greatest(until - since, 0) AS length"
    )
    block_minima = _compute_block_minima(
        traversed_ranges.filter("since < until"), union_all(leaf_segments)
    )
    return (
        union_all([lengths, block_minima])
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("length").alias("length"), F.min("value").alias("least"))
    )


def _with_chain_segments(links: DataFrame, work_dir: Location) -> DataFrame:
    """Add each node's unbranched segment (``stretch``) and offset from its child end (``place``).

    Also adds the segment's ``size``, whether it is a leaf segment (``on_twig``) and the parent
    node it attaches to (``base``).
    """
    children = links.filter("parent IS NOT NULL").groupBy(
        "scope", col("parent").alias("node")
    )
    children = children.agg(
        F.count("*").alias("children"), F.min("node").alias("child")
    )
    nodes = materialize(
        links.join(children, ["scope", "node"], "left"), work_dir / "children"
    )
    reversed_links = nodes.selectExpr(
        "scope", "node", "if(children = 1, child, NULL) AS parent", "position"
    )
    segment_nodes = nodes.join(
        find_chain_roots(reversed_links), ["scope", "node"]
    ).selectExpr(
        *links.columns,
        "children",
        "coalesce(root, node) AS stretch",
        "coalesce(depth, 0) AS place",
    )
    segment_nodes = materialize(segment_nodes, work_dir / "places")
    segments = segment_nodes.groupBy("scope", "stretch").agg(
        F.count("*").alias("size"),
        bool_or(isnull("children")).alias("on_twig"),
        max_by("parent", "place").alias("base"),
    )
    return materialize(
        join_totals(segment_nodes, segments, ["scope", "stretch"]), work_dir / "twigs"
    )


def _advance_past_leaf_segments(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Advance both endpoints of each pair past their leaf segments.

    The tip traverses the offsets [``since``, ``until``) of its segment (``stretch``).
    """
    for endpoint in ("trunk", "tip"):
        segment_expr = f"struct(stretch, place, size, on_twig, base) AS at_{endpoint}"
        pairs = pairs.join(
            nodes.selectExpr("scope", f"node AS {endpoint}", segment_expr),
            ["scope", endpoint],
        )
    has_converged = (
        "trunk = tip OR (at_tip.on_twig AND at_tip.stretch = at_trunk.stretch)"
    )
    return pairs.withColumn("has_met", expr(has_converged)).selectExpr(
        *PAIR_KEYS,
        "has_met",
        "if(at_trunk.on_twig, at_trunk.base, trunk) AS trunk",
        "if(at_tip.on_twig, at_tip.base, tip) AS tip",
        "at_tip.stretch",
        "at_tip.place AS since",
        "CASE WHEN has_met THEN at_trunk.place WHEN at_tip.on_twig THEN at_tip.size END AS until",
    )


def _find_same_cycle_pairs(pairs: DataFrame, cycle_links: DataFrame) -> DataFrame:
    def build_scoped_key(column: str) -> str:
        return f"concat(scope, ':', {column})"

    labels = connected_components(
        cycle_links.selectExpr(
            f"{build_scoped_key('node')} AS a", f"{build_scoped_key('parent')} AS b"
        )
    )
    for endpoint in ("trunk", "tip"):
        pairs = pairs.withColumn(endpoint, expr(build_scoped_key(endpoint))).join(
            labels.toDF(endpoint, f"{endpoint}_cycle"), endpoint
        )
    return pairs.filter("trunk_cycle = tip_cycle").select(*PAIR_KEYS)


def _compute_block_minima(ranges: DataFrame, leaf_segments: DataFrame) -> DataFrame:
    """Cover each range exactly with aligned blocks and return each block's minimum ``value``.

    A range needs at most two blocks of each power-of-two size, so a long-lived branch that is
    merged repeatedly is not traversed once per merge.
    """
    block_keys = ["scope", "stretch", "level", "block"]
    block_minima = (
        leaf_segments.join(ranges, ["scope", "stretch"], "left_semi")
        .selectExpr("*", "explode(sequence(0, length(bin(size)) - 1)) AS level")
        .withColumn("block", expr("shiftright(place, level)"))
        .groupBy(*block_keys)
        .agg(F.min("value").alias("value"))
    )
    return (
        ranges.selectExpr(
            "*", "explode(sequence(0, length(bin(until - since)) - 1)) AS level"
        )
        .selectExpr(
            "*", "-shiftright(-since, level) AS low", "shiftright(until, level) AS high"
        )
        .filter("low < high")
        .selectExpr("*", "explode(array_distinct(array(low, high - 1))) AS block")
        .join(block_minima, block_keys)
        .select(*PAIR_KEYS, "value")
    )
