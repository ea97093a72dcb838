"""Triangles, suggestions, communities and route offers against brute force on random graphs with a hub."""

import random
from collections import Counter

import pytest

from graphyard.operators import paths
from graphyard.operators.edges import crowded_ends, join_end
from graphyard.session import store
from tests.helpers import as_map, bytes_moved, graph, weighted


def random_edges(seed, n=40, m=160):
    """Edges between numbered vertices; vertex 0 is a hub, and some ends are no vertices."""
    rng = random.Random(seed)
    edges = [(rng.randrange(n + 3), rng.randrange(n + 3)) for _ in range(m)]
    return edges + [(i, 0) for i in range(n)] + [(0, i) for i in range(0, n, 2)]


def social(spark, seed, n=40):
    edges = random_edges(seed, n)
    g = graph(spark, [(i,) for i in range(n)], edges + [(None, 1)], "id long", "src long, dst long")
    return g, {(a, b) for a, b in edges if a != b and a < n and b < n}


def test_offers_lead_to_the_cheapest_costs(spark):
    rng = random.Random(4)
    edges = [(a, b, rng.randrange(20)) for a, b in random_edges(4)]
    g = weighted(spark, [*edges, *edges[:5], (1, 2, None)], range(40))
    costs, want, current, k = {0: (0, [0])}, Counter(), {0: (0, [0])}, 0
    while current:
        k += 1
        offers = [(k, a, b, current[a][0] + w, (*current[a][1], b)) for a, b, w in [*edges, *edges[:5]]
                  if a in current and b < 40 and (b not in costs or current[a][0] + w < costs[b][0])]
        want.update(offers)
        current = {}
        for _, _, b, cost, path in offers:
            current[b] = min(current.get(b, (cost, list(path))), (cost, list(path)))
        costs |= current
    got = Counter((r["round"], r.src, r.dst, r.cost, tuple(r.path)) for r in paths.route_offers(g, 0).collect())
    assert got == want
    assert {i: c for i, c in as_map(paths.shortest_costs(g, 0), value="cost").items() if c is not None} == {i: c for i, (c, _) in costs.items()}


def test_offers_of_a_lone_source_and_of_a_negative_cycle(spark):
    assert paths.route_offers(weighted(spark, [(2, 1, 5)]), 1).count() == 0
    with pytest.raises(paths.NegativeCycleError):
        paths.route_offers(weighted(spark, [(1, 2, 1), (2, 3, -4), (3, 2, 2)]), 1)


def test_a_hub_is_joined_where_its_edges_are(spark):
    edges = store(spark.createDataFrame([(i, 7) for i in range(100)] + [(7, i) for i in range(5)], "src long, dst long"))
    assert [r.dst for r in crowded_ends(edges, "dst").collect()] == [7]
    values = spark.createDataFrame([(7, "hub"), (1, "one")], "id long, name string")
    assert Counter(r.name for r in join_end(edges, "dst", values, "left").collect()) == {"hub": 100, "one": 1, None: 4}
    assert join_end(edges, "dst", values).count() == 101


def test_hubs_are_found_without_shuffling_all_ids(spark):
    edges = store(spark.range(300_000).selectExpr("id AS src", "IF(id % 2 = 0, 7, id * 1000003) AS dst"))
    found = []
    assert bytes_moved(spark, lambda: found.extend(crowded_ends(edges, "dst").collect())) < 300_000
    assert [r.dst for r in found] == [7]
    assert crowded_ends(edges, "src") is None
