"""Structure reports on one small graph, with rows worked out by hand."""

import pytest
from pyspark.sql import functions as F

from graphyard.operators import structure
from tests.helpers import graph

# 1 and 2 link to each other, 2 twice; 3 links to itself; 4 has no edges; 9 is not a vertex.
EDGES = [(1, 2), (2, 1), (2, 1), (1, 3), (3, 3), (1, 9), (9, 2), (None, 1), (2, None)]


@pytest.fixture
def small(spark):
    return graph(spark, [(i, f"v{i}") for i in range(1, 5)], EDGES, "id long, name string", "src long, dst long")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_degrees_count_edges_between_vertices(small):
    want = [(1, 2, 2), (2, 1, 2), (3, 2, 1), (4, 0, 0)]
    assert rows(structure.degrees(small)) == want
    assert rows(structure.degrees(small.linked())) == want


def test_sinks_have_no_edge_to_a_vertex(small):
    assert rows(structure.sinks(small)) == [(4, "v4")]


def test_missing_vertices_are_filled_in(small):
    filled = structure.fill_missing_vertices(small, {"name": F.lit("new")}).vertices
    assert rows(filled) == [(1, "v1"), (2, "v2"), (3, "v3"), (4, "v4"), (9, "new")]


def test_self_parallel_and_mutual_edges(small):
    assert rows(structure.self_loops(small)) == [(3, 1)]
    assert rows(structure.parallel_edges(small)) == [(2, 1, 2)]
    assert rows(structure.mutual_pairs(small)) == [(1, 2)]


def test_dangling_edges_say_what_is_missing(spark, small):
    counts = spark.createDataFrame([(1, 9, 1), (9, 2, 3), (8, 9, 1), (1, 2, 5)], "src long, dst long, lines long")
    assert rows(structure.dangling_edges(small.vertices, counts)) == [(1, 9, 1, "dst"), (8, 9, 1, "both"), (9, 2, 3, "src")]


def test_followers_include_vertices_without_any(small):
    assert rows(structure.distinct_in_neighbours(small.linked())) == [(1, 1), (2, 1), (3, 1), (4, 0)]


def test_summary(small):
    assert rows(structure.summary(small.linked(), "small")) == [("small", 4, 5, 4, 1, 1)]
