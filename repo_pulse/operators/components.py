"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). In each iteration, every node merges into the node with the smallest hash among itself
and its neighbours. This removes a constant fraction of the nodes in expectation, regardless of the
graph's shape, so long chains take a logarithmic number of iterations and each iteration processes
less data than the previous one.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from repo_pulse.operators.frames import join_totals
from repo_pulse.sources.storage import materialize, resolve_work_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph with edges (``a``, ``b``).

    Returns ``node`` and ``component`` for every node with an edge to another node. Each
    component is labelled with one of its own nodes.
    """
    work_dir = resolve_work_folder(edges.sparkSession, "components")
    edges = materialize(_normalize_edges(edges), work_dir / "edges")
    merge_mappings = []
    for iteration in count():
        merge_mappings.append(
            materialize(
                _select_merge_targets(edges, iteration),
                work_dir / f"merges-{iteration}",
            )
        )
        edges = _relabel(
            _relabel(edges, "a", merge_mappings[-1]), "b", merge_mappings[-1]
        )
        edges = materialize(_normalize_edges(edges), work_dir / f"edges-{iteration}")
        if edges.isEmpty():
            break
    # Composing the mappings in reverse order keeps all but the final join small.
    labels = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        labels = _relabel(mapping, "component", labels)
    return labels.select("node", "component")


def with_components(links: DataFrame, member: str, tie: str) -> DataFrame:
    """Add a ``component`` label that groups members connected through shared ``tie`` values.

    Null ``tie`` values create no edges. Members that share a value are each linked to the
    smallest of them rather than pairwise, so a value with n members produces n edges.
    """
    work_dir = resolve_work_folder(links.sparkSession, "groups")
    links = materialize(links, work_dir / "links")
    representatives = links.groupBy(tie).agg(
        F.min(member).alias("a"), F.count("*").alias("members")
    )
    linked_members = join_totals(links, representatives.filter("members > 1"), tie)
    labels = connected_components(linked_members.select("a", col(member).alias("b")))
    labelled_df = _relabel(
        links.withColumn("component", col(member)), "component", labels
    )
    return materialize(labelled_df, work_dir / "grouped")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS choice",
        "explode(array(a, b)) AS node",
    )
    merge_target = expr(f"min_by(choice, xxhash64({seed}, choice)) AS component")
    return candidates.groupBy("node").agg(merge_target)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    labels = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined_df = df.join(labels, column, "left")
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")
