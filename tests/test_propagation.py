"""Maximum and minimum spreading, one-round operators and the user-level Pregel loop."""

from pyspark.sql import functions as F

from graphyard.graph import Graph
from graphyard.operators import fixpoint, messages, propagation
from graphyard.session import store_measured
from tests.helpers import as_map, graph

VALUED = "id long, value int"
EDGES = "src long, dst long, weight int"


def _valued(spark, values, edges):
    return graph(spark, values, [(s, d, 1) for s, d in edges], VALUED, EDGES)


def test_valued_graph_reaches_nine_everywhere(spark):
    g = _valued(spark, [(1, 9), (2, 1), (3, 6), (4, 8)], [(1, 2), (2, 3), (2, 4), (3, 4), (3, 1)])
    assert as_map(propagation.propagate_max(g), value="value") == {1: 9, 2: 9, 3: 9, 4: 9}
    assert propagation.graph_max(g.vertices).first().max_value == 9


def test_two_messages_to_one_vertex(spark):
    g = _valued(spark, [(1, 9), (2, 7), (3, 1)], [(1, 3), (2, 3)])
    assert as_map(propagation.propagate_max(g), value="value") == {1: 9, 2: 7, 3: 9}


def test_nulls_send_nothing_and_accept_anything(spark):
    # Made-up values: vertex 2 has no value, vertex 4 is unreachable and NULL.
    g = _valued(spark, [(1, 5), (2, None), (3, 2), (4, None)], [(1, 2), (2, 3), (3, 3)])
    assert as_map(propagation.propagate_max(g), value="value") == {1: 5, 2: 5, 3: 5, 4: None}
    assert as_map(propagation.propagate_min(g), value="value") == {1: 5, 2: 5, 3: 2, 4: None}


def test_reachable_max_follows_edges_backwards(spark):
    g = _valued(spark, [(1, 1), (2, 5), (3, 3)], [(1, 2), (2, 3)])
    assert as_map(propagation.reachable_max(g), value="value") == {1: 5, 2: 5, 3: 3}


def test_one_round_operators(spark):
    g = _valued(spark, [(1, 9), (2, 1), (3, 6), (4, None)], [(1, 2), (1, 2), (2, 3), (3, 4), (4, 1)])
    dom = sorted(tuple(r) for r in propagation.dominating_edges(g).collect())
    assert dom == [(1, 2, 9), (1, 2, 9), (3, 4, 6)]
    send = F.when(F.col("src.value").isNotNull()
                  & (F.col("dst.value").isNull() | (F.col("src.value") > F.col("dst.value"))),
                  F.col("src.value"))
    msgs = messages.aggregate_messages(g, send, F.max)
    assert as_map(msgs, value="msg") == {2: 9, 4: 6}
    upd = messages.update_vertices(g, msgs, {"value": F.greatest("value", "msg")})
    assert as_map(upd.vertices, value="value") == {1: 9, 2: 9, 3: 6, 4: 6}


def test_pregel_with_a_callers_minimum_rule(spark):
    g = _valued(spark, [(1, 3), (2, 8), (3, None), (4, 1)], [(1, 2), (2, 3), (3, 1), (4, 4)])
    send = F.when(F.col("src.value").isNotNull()
                  & (F.col("dst.value").isNull() | (F.col("src.value") < F.col("dst.value"))),
                  F.col("src.value"))
    out = messages.pregel(g, {"value": F.col("value")}, send, F.min,
                          {"value": F.least("value", "msg")})
    assert as_map(out, value="value") == {1: 3, 2: 3, 3: 3, 4: 1}


def test_pregel_stops_at_the_cap(spark):
    g = _valued(spark, [(1, 1), (2, 9), (3, 9), (4, 9)], [(1, 2), (2, 3), (3, 4)])
    send = F.when(F.col("src.value") < F.col("dst.value"), F.col("src.value"))
    out = messages.pregel(g, {"value": F.col("value")}, send, F.min,
                          {"value": F.least("value", "msg")}, max_iter=2)
    assert as_map(out, value="value") == {1: 1, 2: 1, 3: 1, 4: 9}


def test_triplets_drop_edges_with_missing_endpoints(spark):
    g = _valued(spark, [(1, 1), (2, 2)], [(1, 2), (1, 9), (9, 2)])
    t = messages.triplets(g).select("src.id", "dst.id").collect()
    assert [tuple(r) for r in t] == [(1, 2)]
    assert isinstance(g, Graph)


def test_late_rounds_write_only_what_changed(spark, monkeypatch):
    """A chain of 12 beside 300 vertices that keep their labels."""
    written = []

    def recorded(df, metrics, *args, **kwargs):
        table, values = store_measured(df, metrics, *args, **kwargs)
        written.append(values)
        return table, values

    chain = [(i, i + 1) for i in range(12)]
    g = graph(spark, [(i, 100 - i) for i in range(13)] + [(i, 500) for i in range(20, 320)], chain, "id long, value int", "src long, dst long")
    monkeypatch.setattr(fixpoint, "store_measured", recorded)
    found = as_map(propagation.propagate_max(g), value="value")
    assert found == {i: 100 for i in range(13)} | {i: 500 for i in range(20, 320)}
    assert [rows for _, rows in written][0] == 313 and max(rows for _, rows in written[1:]) <= 13
