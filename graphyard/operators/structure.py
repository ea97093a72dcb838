"""Structural reports on a graph: degrees, missing and dangling vertices, odd edges, mutual
pairs and a size summary. Edges are counted before they are joined with the vertices, so that a hub's
edges don't meet in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphyard.graph import Graph
from graphyard.operators.edges import linked_pairs


def degrees(g: Graph, pairs: DataFrame | None = None) -> DataFrame:
    """``id, in_degree, out_degree`` for every vertex, counting parallel edges each time; a
    self-loop adds one to both. Edges to or from non-vertices are not counted. ``pairs`` saves counting the
    edges again, see :func:`graphyard.operators.edges.linked_pairs`."""
    pairs = linked_pairs(g) if pairs is None else pairs
    out_deg = pairs.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("out_degree"))
    in_deg = pairs.groupBy(F.col("dst").alias("id")).agg(F.sum("n").alias("in_degree"))
    return (g.vertices.select("id").join(in_deg, "id", "left").join(out_deg, "id", "left")
            .select("id", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def sinks(g: Graph) -> DataFrame:
    """Vertices (all columns) without an out-edge to a vertex."""
    linked = g.linked()
    return g.vertices.join(linked.edges.select(F.col("src").alias("id")), "id", "left_anti")


def endpoints(edges: DataFrame) -> DataFrame:
    """Distinct non-NULL ids named by ``src`` or ``dst``."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def fill_missing_vertices(g: Graph, defaults: Mapping[str, Column]) -> Graph:
    """Add one vertex per distinct edge endpoint missing from the vertex table, with the
    ``defaults`` for its attributes (NULL for attributes not listed)."""
    missing = endpoints(g.edges).join(g.vertices.select("id"), "id", "left_anti")
    schema = g.vertices.schema
    cols = [F.col("id")] + [
        (defaults[f.name] if f.name in defaults else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields if f.name != "id"]
    added = missing.select(*cols)
    return g.with_vertices(g.vertices.unionByName(added))


def self_loops(g: Graph) -> DataFrame:
    """``id, lines``: vertices with edges to themselves and the number of such edges."""
    return (g.edges.where(F.col("src") == F.col("dst"))
            .groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("lines")))


def parallel_edges(g: Graph) -> DataFrame:
    """``src, dst, lines``: pairs of vertices joined by two or more edges."""
    repeated = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > 1)
    return g.with_edges(repeated).linked().edges


def dangling_edges(vertices: DataFrame, edge_counts: DataFrame) -> DataFrame:
    """Edge pairs (``src, dst, lines``) whose source or target is not a vertex, with
    ``missing``: ``src``, ``dst`` or ``both``."""
    ids = vertices.select("id")
    marked = (edge_counts
              .join(ids.select(F.col("id").alias("src"), F.lit(True).alias("_has_src")), "src", "left")
              .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("_has_dst")), "dst", "left"))
    has_src = F.col("_has_src").isNotNull()
    has_dst = F.col("_has_dst").isNotNull()
    missing = (F.when(~has_src & ~has_dst, "both").when(~has_src, "src").when(~has_dst, "dst"))
    return (marked.select("src", "dst", "lines", missing.alias("missing"))
            .where(F.col("missing").isNotNull()))


def mutual_pairs(g: Graph) -> DataFrame:
    """``person_a, person_b``: unordered pairs of distinct vertices with an edge each way,
    ``person_a`` the smaller id. One aggregation over ordered pairs, no self-join."""
    e = g.edges.where(F.col("src") != F.col("dst"))
    forward = F.col("src") < F.col("dst")
    return (e.select(F.least("src", "dst").alias("person_a"), F.greatest("src", "dst").alias("person_b"),
                     forward.alias("forward"))
            .groupBy("person_a", "person_b")
            .agg(F.max("forward").alias("f"), F.min("forward").alias("b"))
            .where(F.col("f") & ~F.col("b"))
            .select("person_a", "person_b"))


def distinct_in_neighbours(g: Graph) -> DataFrame:
    """``id, followers``: the number of distinct other vertices with an edge to each vertex."""
    counts = (linked_pairs(g).where(F.col("src") != F.col("dst"))
              .groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers")))
    return g.vertices.select("id").join(counts, "id", "left").select("id", F.coalesce("followers", F.lit(0)).alias("followers"))


def summary(g: Graph, name: str) -> DataFrame:
    """One row: ``graph, vertices, edges, distinct_pairs, self_loops, sinks``.

    Each figure is a one-row aggregate; they are stacked as ``(metric, n)`` rows and folded
    into one row with conditional aggregates, so no cross join is needed.
    """
    pairs = linked_pairs(g)
    of_pairs = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("edges"), F.count(F.lit(1)).alias("distinct_pairs"),
                         F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).alias("self_loops"))
    senders = pairs.select(F.col("src").alias("id")).distinct()
    figures = [
        g.vertices.agg(F.lit("vertices").alias("metric"), F.count(F.lit(1)).alias("n")),
        of_pairs.unpivot([], ["edges", "distinct_pairs", "self_loops"], "metric", "n"),
        g.vertices.join(senders, "id", "left_anti").agg(F.lit("sinks").alias("metric"), F.count(F.lit(1)).alias("n")),
    ]
    stacked = figures[0]
    for f in figures[1:]:
        stacked = stacked.unionByName(f)
    names = ["vertices", "edges", "distinct_pairs", "self_loops", "sinks"]
    return stacked.agg(F.lit(name).alias("graph"), *[
        F.max(F.when(F.col("metric") == m, F.col("n"))).cast("bigint").alias(m) for m in names])
