"""Pointer doubling returns the same results as sequential pointer traversal."""

from __future__ import annotations

import pytest

from tests.support import collect_sorted_rows
from tillhouse.operators.links import expand_hierarchy, traverse_chains

# A cycle with a node leading into it, a self-loop, and a dangling reference.
CYCLIC_AND_ORPHAN_LINKS = {500: 501, 501: 502, 502: 500, 503: 500, 504: 504, 505: 999}


def follow(start: int, pointers: dict[int, int | None]) -> list[int]:
    path = [start]
    while pointers.get(path[-1]) not in (None, *path):
        path.append(pointers[path[-1]])
    return path


def make_parent_chain(length: int) -> dict[int, int | None]:
    return {
        0: None,
        **{node: node - 1 for node in range(1, length)},
        **CYCLIC_AND_ORPHAN_LINKS,
    }


@pytest.mark.parametrize("depth", [1, 2, 8, 9, 130])
def test_expand_hierarchy_excludes_only_unrooted_nodes_at_any_depth(table, depth):
    parents = make_parent_chain(depth)
    nodes_df = table(
        "id int, parent int, name string",
        *[(node, parent, f"n{node}") for node, parent in parents.items()],
    )
    expected = [
        (
            node,
            f"n{node}",
            node,
            " > ".join(f"n{ancestor}" for ancestor in reversed(follow(node, parents)))[
                :500
            ],
        )
        for node in range(depth)
    ]
    assert (
        collect_sorted_rows(expand_hierarchy(nodes_df, "id", "parent", "name"))
        == expected
    )


@pytest.mark.parametrize("length", [1, 4, 5, 70])
def test_traversal_stops_at_terminal_node_or_before_revisiting_node(table, length):
    successors = make_parent_chain(length)
    starts = sorted({length - 1, length // 2, *CYCLIC_AND_ORPHAN_LINKS})
    expected = [
        (start, hop, node)
        for start in starts
        for hop, node in enumerate(follow(start, successors), start=1)
    ]
    links_df = table("id int, next int", *successors.items())
    assert (
        collect_sorted_rows(
            traverse_chains(table("id int", *zip(starts)), links_df, "id", "next")
        )
        == expected
    )
