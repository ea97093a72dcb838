"""PageRank at fixed settings, the shared-round grid, tuning and convergence."""

import numpy as np
import pytest

from graphyard.graph import Graph, property_graph
from graphyard.operators.edges import numbered
from graphyard.operators.spreading import Spreader
from graphyard.operators.topk import top_k_sum
from tests.helpers import bytes_moved, close, graph

PEOPLE = [("a", "Alice", 34), ("b", "Bob", 36), ("c", "Charlie", 30), ("d", "David", 29),
          ("e", "Esther", 32), ("f", "Fanny", 36), ("g", "Gabby", 60)]
RELATIONS = [("a", "b", "friend"), ("b", "c", "follow"), ("c", "b", "follow"), ("f", "c", "follow"),
             ("e", "f", "follow"), ("e", "d", "friend"), ("d", "a", "friend"), ("a", "e", "friend")]


def social(spark):
    return property_graph(spark.createDataFrame(PEOPLE, "id string, name string, age int"),
                          spark.createDataFrame(RELATIONS, "src string, dst string, relationship string"))


def _power(n, edges, d, k):
    out = np.zeros(n)
    for s, _ in edges:
        out[s] += 1
    r = np.ones(n)
    for _ in range(k):
        nxt = np.full(n, 1 - d)
        for s, t in edges:
            nxt[t] += d * r[s] / out[s]
        r = nxt
    return r * n / r.sum()


def test_top_k_sum(spark):
    df = spark.createDataFrame([(i, float(i % 13)) for i in range(40)], "id long, pagerank double")
    assert top_k_sum(df, "pagerank", 3).first().score == 36.0
    small = spark.createDataFrame([(1, 2.0), (2, 3.0)], "id long, pagerank double")
    assert top_k_sum(small, "pagerank", 10).first().score == 5.0


def test_ranks_are_mixed_without_joining_vectors(spark):
    spreader = Spreader(Graph(spark.range(6), spark.createDataFrame([(0, 1), (1, 2), (2, 0), (3, 0)], "src long, dst long")))
    vectors = [spreader.constant(1.0)]
    for _ in range(3):
        vectors.append(spreader.spread(vectors[-1]))
    best = spreader.largest(vectors, [[0.0, 1.0, 0.0, 0.0], [1.0, 0.0, 0.0, 2.0]], 6)
    for found in (best, spreader.mixed(vectors, [[1.0] * 4])):
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["value"] for r in best.where("mix = 0").collect()) == [0.0, 0.0, 0.0, 1.0, 1.0, 2.0]
    assert spreader.totals(vectors).tolist() == [6.0, 4.0, 4.0, 4.0]


def test_unused_vectors_are_not_read(spark):
    spreader = Spreader(Graph(spark.range(3), spark.createDataFrame([(0, 1), (1, 2)], "src long, dst long")))
    vectors = [spreader.constant(float(i)) for i in range(4)]
    found = spreader.mixed(vectors, [[0.0, 1.0, 0.0, 0.0], [0.0, 1.0, 2.0, 0.0]])
    assert {f.split("/")[-2] for f in found.inputFiles() if "_vector_" in f} == {f.split("/")[-2] for v in vectors[1:3] for f in v.inputFiles()}
    assert sorted(tuple(r) for r in found.collect()) == [(i, 1.0, 5.0) for i in range(3)]


def test_ids_that_look_like_the_same_number_stay_apart(spark):
    ids = ["7", "07", " 7", "7 ", "7\n", "+7", "7.0", "-7", "0", "", "9223372036854775807", "9223372036854775808", "99999999999999999999", "\u0667"]
    vertices, edges = numbered(graph(spark, [(i,) for i in ids], [(i, j) for i in ids for j in [i, "7"]] + [("8", "7"), (None, "7")], "id string", "src string, dst string"))
    name = {r["number"]: r["id"] for r in vertices.collect()}
    assert sorted((name[r["src"]], name[r["dst"]]) for r in edges.collect()) == sorted((i, j) for i in ids for j in [i, "7"])


def test_numbers_as_ids_are_shuffled_as_numbers(spark):
    def name(i):
        return f"CAST(1000000000000000000 + abs(xxhash64({i})) % 1000000000000000000 AS string)"
    g = Graph(spark.range(20_000).selectExpr(f"{name('id')} AS id"), spark.range(80_000).selectExpr(f"{name('id % 20000')} AS src", f"{name('id * 7 % 20000')} AS dst"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        moved = bytes_moved(spark, lambda: numbered(g)[1].count())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert moved < 3_900_000
