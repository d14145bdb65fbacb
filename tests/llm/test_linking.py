import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.execution import materialize
from starloom.llm import linking
from tests.helpers import to_multiset, create_df

SIZE = 30


def brute_force_components(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


@given(st.lists(st.tuples(st.integers(0, SIZE - 1), st.integers(0, SIZE - 1))))
@settings(deadline=None, database=None)
def test_local_algorithms_label_components_with_min_node_id(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    adjacency = np.zeros((SIZE, SIZE), bool)
    adjacency[left, right] = adjacency[right, left] = True
    expected = brute_force_components(SIZE, edges)
    assert linking.find_component_roots(SIZE, left, right).tolist() == expected
    assert (
        linking.flood_fill_components(
            SIZE, lambda node, candidates: adjacency[node, candidates]
        ).tolist()
        == expected
    )


def test_chain_across_partitions_forms_single_component(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINK_BYTES_PER_TASK", 1)
    edges_df = materialize(
        create_df(spark, linking.LINKS, [(n, n + 1) for n in range(40)]).repartition(4)
    )
    assert to_multiset(linking.find_components(edges_df)) == to_multiset(
        (n, 0) for n in range(1, 41)
    )
