import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from starloom.operators.baskets import find_frequent_pairs
from starloom.operators.components import connected_components
from tests.helpers import to_multiset, create_df


def brute_force_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def test_connected_components_on_long_path_with_random_ids(spark):
    edges = list(pairwise(random.Random(4).sample(range(1000), 300)))
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert to_multiset(components_df) == to_multiset(brute_force_components(edges))


def test_connected_components_with_hubs_self_loops_and_duplicate_edges(cluster_like):
    rng = random.Random(5)
    edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(45)] + [
        (7, 7),
        (500, 500),
        (1, 2),
        (2, 1),
    ]
    edges += [(150, neighbor) for neighbor in range(120, 180)]
    components_df = connected_components(
        create_df(cluster_like, "a bigint, b bigint", edges), "a", "b"
    )
    assert to_multiset(components_df) == to_multiset(brute_force_components(edges))


@pytest.mark.parametrize("block_items", [2, 256])
def test_frequent_pairs_match_brute_force_counts(any_spark, block_items):
    rng = random.Random(6)
    orders = [None, 0, 0, 0, 0, 1, 1, *range(25)]
    products = [None, *"aaaaabcdefghijklmnopq"]
    rows = [(rng.choice(orders), rng.choice(products)) for _ in range(220)]
    baskets = defaultdict(set)
    for basket, item in rows:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    assert to_multiset(
        find_frequent_pairs(
            create_df(any_spark, "o int, p string", rows), "o", "p", block_items
        )
    ) == to_multiset(expected)


def test_frequent_pairs_include_basket_with_billions_of_pairs(spark):
    large_basket_df = spark.range(100_000).selectExpr("0 AS o", "id AS p")
    items_df = large_basket_df.union(
        create_df(spark, "o int, p bigint", [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)])
    )
    pairs_df = find_frequent_pairs(items_df, "o", "p").select(
        "item_a", "item_b", "together"
    )
    assert to_multiset(pairs_df) == to_multiset([(5, 6, 3), (5, 7, 2), (6, 7, 2)])
