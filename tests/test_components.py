"""Test incremental updates to connected components as edges are added."""

from collections import defaultdict

from meterhouse.operators.components import connected_components, extend_components
from tests.support import table


def get_component_members(labels):
    members = defaultdict(list)
    for node, component in labels.rows.select("node", "component").collect():
        members[component].append(node)
    assert all(component in nodes for component, nodes in members.items())
    return sorted(map(sorted, members.values()))


def test_new_edges_merge_components_and_add_nodes(spark):
    def make_edges(*pairs):
        return table(spark, list(pairs), "a long, b long")

    existing = connected_components(make_edges((1, 2), (3, 4), (5, 6)))
    extended = extend_components(
        existing, make_edges((2, 7), (7, 3), (7, 3), (8, 9), (6, 5))
    )
    assert get_component_members(extended) == [[1, 2, 3, 4, 7], [5, 6], [8, 9]]
    assert get_component_members(extend_components(existing, make_edges((2, 1)))) == [
        [1, 2],
        [3, 4],
        [5, 6],
    ]
