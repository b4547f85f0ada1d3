"""Brute-force reference implementations of the graph algorithms."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, including the node itself."""
    node_components: dict[Hashable, frozenset] = {}
    for a, b in edges:
        merged = node_components.get(a, frozenset([a])) | node_components.get(
            b, frozenset([b])
        )
        node_components.update(dict.fromkeys(merged, merged))
    return node_components


def find_chain_root(parents: Mapping[tuple, str | None], start: tuple) -> tuple:
    """Return the root and depth of a (scope, node), and whether the root's parent is missing."""
    scope, node = start
    for depth in range(len(parents)):
        parent = parents[scope, node]
        if (scope, parent) not in parents:
            return node, depth, parent is not None
        node = parent
    return None, None, None


def branch(
    parents: Mapping[tuple, str | None], scope: int, trunk: str, tip: str
) -> list | None:
    """Return the path from ``tip`` to its merge base with ``trunk`` (exclusive), if one exists."""

    def get_ancestry(node: str | None) -> list[str]:
        nodes = []
        while (scope, node) in parents and node not in nodes:
            nodes.append(node)
            node = parents[scope, node]
        return nodes

    trunk_nodes = set(get_ancestry(trunk))
    tip_path = get_ancestry(tip)
    return next(
        (tip_path[:i] for i, node in enumerate(tip_path) if node in trunk_nodes), None
    )
