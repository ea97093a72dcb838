"""Hop counts, cheapest costs and cheapest routes, against hand-worked and brute-force answers."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from graphyard.graph import Graph
from graphyard.operators import labels, paths
from graphyard.operators.edges import EdgeIndex
from graphyard.operators.fixpoint import NegativeCycleError
from tests.helpers import as_map, graph, rows_read, weighted

F2_EDGES = [(1, 2, 4), (1, 3, 2), (2, 3, 5), (2, 4, 10), (3, 5, 3), (5, 4, 4), (4, 6, 11)]
F2_LABELS = [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F")]


def test_weighted_graph_costs_and_routes(spark):
    g = weighted(spark, F2_EDGES)
    costs = as_map(paths.shortest_costs(g, 1), value="cost")
    assert costs == {1: 0, 2: 4, 3: 2, 4: 9, 5: 5, 6: 20}
    routes = as_map(paths.shortest_paths(g, 1))
    assert {k: (r.cost, r.path) for k, r in routes.items()} == {
        1: (0, [1]), 2: (4, [1, 2]), 3: (2, [1, 3]), 4: (9, [1, 3, 5, 4]),
        5: (5, [1, 3, 5]), 6: (20, [1, 3, 5, 4, 6])}


def test_report_lines(spark):
    g = weighted(spark, F2_EDGES)
    names = spark.createDataFrame(F2_LABELS, "id long, label string")
    cost = as_map(labels.cost_lines(paths.shortest_costs(g, 1), names, 1), value="line")
    assert cost[6] == "Minimum cost to get from A to F is 20"
    route = as_map(labels.path_lines(paths.shortest_paths(g, 1), names, 1), value="line")
    assert route[6] == "Minimum cost to get from A to F is [A, C, E, D, F] with cost 20"
    labelled = as_map(labels.label_paths(paths.shortest_paths(g, 1), names), value="path_labels")
    assert labelled[4] == ["A", "C", "E", "D"]


def test_unreachable_vertex_has_null_cost_and_empty_path(spark):
    g = weighted(spark, F2_EDGES, ids=[1, 2, 3, 4, 5, 6, 7])
    routes = as_map(paths.shortest_paths(g, 1))
    assert routes[7].cost is None and routes[7].path == []
    names = spark.createDataFrame(F2_LABELS + [(7, None)], "id long, label string")
    line = as_map(labels.cost_lines(paths.shortest_costs(g, 1), names, 1), value="line")[7]
    assert line == "Minimum cost to get from A to null is unreachable"


def test_costs_beyond_32_bits(spark):
    g = weighted(spark, [(1, 2, 2000000000), (2, 3, 2000000000)])
    assert as_map(paths.shortest_costs(g, 1), value="cost")[3] == 4000000000


def test_missing_endpoint_is_ignored(spark):
    g = weighted(spark, F2_EDGES + [(9, 6, 1)], ids=[1, 2, 3, 4, 5, 6]).linked()
    assert as_map(paths.shortest_costs(g, 1), value="cost")[6] == 20


def test_ties_prefer_fewest_hops_then_smallest_ids(spark):
    square = [(1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 4, 1)]
    assert as_map(paths.shortest_paths(weighted(spark, square), 1))[4].path == [1, 2, 4]
    g = weighted(spark, square + [(1, 4, 2)])
    assert as_map(paths.shortest_paths(g, 1))[4].path == [1, 4]


def test_negative_edge_and_zero_cycle(spark):
    g = weighted(spark, [(1, 2, 5), (1, 3, 2), (2, 3, -4)])
    r = as_map(paths.shortest_paths(g, 1))[3]
    assert (r.cost, r.path) == (1, [1, 2, 3])
    z = weighted(spark, [(1, 2, 0), (2, 1, 0)])
    assert as_map(paths.shortest_costs(z, 1), value="cost") == {1: 0, 2: 0}


def test_negative_cycle_raises(spark):
    g = weighted(spark, [(1, 2, 1), (2, 1, -2)])
    with pytest.raises(NegativeCycleError):
        paths.shortest_costs(g, 1)
    with pytest.raises(NegativeCycleError):
        paths.shortest_paths(g, 1)
    assert paths.has_negative_cycle(g, 1)
    assert not paths.has_negative_cycle(weighted(spark, F2_EDGES), 1)


def test_unknown_source_raises(spark):
    with pytest.raises(ValueError):
        paths.shortest_costs(weighted(spark, F2_EDGES), 42)


def _dijkstra(n, edges, source):
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    best = {source: (0, 0, (source,))}
    heap = [(0, 0, (source,))]
    while heap:
        c, h, p = heapq.heappop(heap)
        v = p[-1]
        if best.get(v) != (c, h, p):
            continue
        for d, w in adj.get(v, []):
            cand = (c + w, h + 1, p + (d,))
            if d not in best or cand < best[d]:
                best[d] = cand
                heapq.heappush(heap, cand)
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_dijkstra(spark, seed):
    rnd = random.Random(seed)
    n = 25
    edges = [(rnd.randrange(n), rnd.randrange(n), rnd.choice([0, 1, 1, 2, 3, 5, 8]))
             for _ in range(70)]
    edges += edges[:5]  # parallel edges
    g = weighted(spark, edges, ids=list(range(n)))
    want = _dijkstra(n, edges, 0)
    got = as_map(paths.shortest_paths(g, 0))
    for v in range(n):
        if v in want:
            c, _, p = want[v]
            assert (got[v].cost, tuple(got[v].path)) == (c, p)
        else:
            assert got[v].cost is None and got[v].path == []
    hops = as_map(paths.hop_counts(g, 0), value="hops")
    unweighted = _dijkstra(n, [(s, d, 1) for s, d, _ in edges], 0)
    assert hops == {v: (unweighted[v][0] if v in unweighted else None) for v in range(n)}


def test_multi_source_and_reverse_costs(spark):
    g = weighted(spark, F2_EDGES)
    sources = spark.createDataFrame([(1,), (5,)], "id long")
    got = sorted(tuple(r) for r in paths.multi_source_costs(g, sources).collect())
    assert got == [(1, 1, 0), (1, 2, 4), (1, 3, 2), (1, 4, 9), (1, 5, 5), (1, 6, 20),
                   (5, 4, 4), (5, 5, 0), (5, 6, 15)]
    back = as_map(paths.costs_to_target(g, 4), value="cost")
    assert back == {1: 9, 2: 10, 3: 7, 4: 0, 5: 4, 6: None}


def test_seed_and_relax(spark):
    g = weighted(spark, F2_EDGES)
    seeded = as_map(paths.seed_source(g.vertices, 1, with_path=True))
    assert (seeded[1].cost, seeded[1].path) == (0, [1])
    assert (seeded[2].cost, seeded[2].path) == (None, [])
    state = g.vertices.join(paths.seed_source(g.vertices, 1), "id")
    relaxed = sorted(tuple(r) for r in paths.relax_edges(g.with_vertices(state)).collect())
    assert relaxed == [(1, 2, 4), (1, 3, 2)]
    assert as_map(paths.unreachable(g, 3).select("id", F.lit(1).alias("x")), value="x").keys() == {1, 2}


def test_hot_sources_are_spread_and_give_the_same_answers(spark):
    rnd = random.Random(7)
    n = 40
    # Vertices 0 and 1 hold most of the out-edges, so the edge index splits them off.
    edges = [(0, d, rnd.choice([1, 2, 3])) for d in range(1, n)]
    edges += [(1, d, rnd.choice([0, 1, 4])) for d in range(2, n)]
    edges += [(rnd.randrange(2, n), rnd.randrange(n), rnd.choice([1, 5])) for _ in range(15)]
    g = weighted(spark, edges, ids=list(range(n)))
    index = EdgeIndex(g.edges.select("src", "dst", "weight"))
    assert index.heavy_count == 2 and index.edge_count == len(edges)
    assert sorted(r["src"] for r in index.heavy_keys.collect()) == [0, 1]
    want = _dijkstra(n, edges, 0)
    got = as_map(paths.shortest_paths(g, 0))
    assert {v: (got[v].cost, tuple(got[v].path)) for v in range(n)} == \
        {v: (want[v][0], want[v][2]) for v in range(n)}
    costs = as_map(paths.shortest_costs(g, 0), value="cost")
    assert costs == {v: want[v][0] for v in range(n)}


def test_small_negative_cycle_in_a_large_graph_is_found_early(spark):
    chain = spark.range(10_000).selectExpr("id", "id + 1 AS dst", "1L AS weight")
    cycle = [(0, 20_000, 1), (20_000, 20_001, 1), (20_001, 20_002, 1), (20_002, 20_000, -3)]
    edges = chain.toDF("src", "dst", "weight").union(spark.createDataFrame(cycle, "src long, dst long, weight long"))
    ids = spark.range(10_001).union(spark.range(20_000, 20_003))
    with pytest.raises(NegativeCycleError):
        paths.shortest_costs(Graph(ids, edges), 0)


def test_negative_edges_off_any_cycle_are_no_error(spark):
    edges = [(i, i + 1, -1 if i % 2 else 2) for i in range(1, 20)] + [(3, 2, 1)]
    costs = as_map(paths.shortest_costs(weighted(spark, edges), 1), value="cost")
    assert (costs[2], costs[3], costs[20]) == (-1, 1, 8)  # ten steps of -1 and nine of 2


def test_limited_rounds_and_falling_costs(spark):
    g = weighted(spark, [(1, 3, 9), (1, 2, 1), (2, 3, 1), (3, 4, 1)])
    assert as_map(paths.shortest_costs(g, 1, max_iter=1), value="cost") == {1: 0, 2: 1, 3: 9, 4: None}
    assert as_map(paths.shortest_paths(g, 1, max_iter=2))[4].path == [1, 3, 4]
    falls = {tuple(r) for r in paths.costs_by_length(g, 1).collect()}
    assert falls == {(1, 0, 0), (2, 1, 1), (3, 1, 9), (3, 2, 2), (4, 2, 10), (4, 3, 3)}


def test_relaxing_edges_extends_routes(spark):
    g = graph(spark, [(1, 0, [1]), (2, 5, [1, 2]), (3, None, [])], [(1, 2, 3), (2, 3, 1), (1, 9, 1)],
              "id long, cost long, path array<long>", "src long, dst long, weight long")
    rows = {tuple(map(str, r)) for r in paths.relax_edges(g, path="path").collect()}
    assert rows == {("1", "2", "3", "[1, 2]"), ("2", "3", "6", "[1, 2, 3]")}


def test_costs_from_several_sources_match_single_searches(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(60), rnd.randrange(60), rnd.choice([0, 1, 4, 3_000_000_000])) for _ in range(200)]
    edges += [*edges[:5], (0, 61, -7), (3, 99, 1), (99, 4, 0)]  # 60 and 61 lead nowhere, and 99 is no vertex
    g = weighted(spark, edges, ids=list(range(62)))
    known = [e for e in edges if 99 not in e[:2]]
    got = {tuple(r) for r in paths.multi_source_costs(g, spark.createDataFrame([(0,), (3,), (60,)], "id long")).collect()}
    assert got == {(s, v, cost[0]) for s in (0, 3, 60) for v, cost in _dijkstra(62, known, s).items()}


def test_later_rounds_read_no_edges_as_rows(spark):
    # Twelve vertices in a circle, with 10,000 edges from each to the next.
    g = Graph(spark.range(12), spark.range(120_000).selectExpr("id % 12 AS src", "(id + 1) % 12 AS dst"))
    hops = {}
    read = rows_read(spark, lambda: hops.update(as_map(paths.hop_counts(g, 0), value="hops")))
    assert hops == {i: i for i in range(12)}
    assert read < 1_200_000  # twelve rounds over all edges would read more
