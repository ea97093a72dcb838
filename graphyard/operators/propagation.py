"""Spreading the largest (or smallest) vertex value along edges.

``propagate_max`` gives each vertex the largest non-NULL value over itself and every vertex
with a directed path to it: the fixed point of repeatedly sending a value to out-neighbours
holding a smaller one. Only vertices whose value rose in the previous round send again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphyard.graph import Graph, check_vertex_ids
from graphyard.operators.edges import EdgeIndex
from graphyard.operators.fixpoint import propagate
from graphyard.operators.messages import flat_triplets


def dominating_edges(g: Graph, value: str = "value") -> DataFrame:
    """One round of maximum spreading as a table: ``src, dst, value`` for each edge whose source
    value is not NULL and above the destination's (or the destination's is NULL)."""
    t = flat_triplets(g, (value,))
    s, d = F.col(f"src_{value}"), F.col(f"dst_{value}")
    return t.where(s.isNotNull() & (d.isNull() | (s > d))).select("src", "dst", s.alias(value))


def _spread(g: Graph, value: str, order: str, max_iter: int | None) -> DataFrame:
    check_vertex_ids(g)
    g = g.linked()
    index = EdgeIndex(g.edges.select("src", "dst"))
    state = g.vertices.select("id", F.col(value).alias("label"))
    out = propagate(index, state, lambda: F.col("label"), order=order, max_iter=max_iter)
    return out.select("id", F.col("label").cast(g.vertices.schema[value].dataType).alias(value))


def propagate_max(g: Graph, value: str = "value", max_iter: int | None = None) -> DataFrame:
    """``id, value``: the largest non-NULL value over the vertex and all vertices reaching it, over
    at most ``max_iter`` edges if given."""
    return _spread(g, value, "max", max_iter)


def propagate_min(g: Graph, value: str = "value", max_iter: int | None = None) -> DataFrame:
    """``id, value``: the smallest non-NULL value over the vertex and all vertices reaching it, over
    at most ``max_iter`` edges if given."""
    return _spread(g, value, "min", max_iter)


def reachable_max(g: Graph, value: str = "value") -> DataFrame:
    """``id, value``: the largest non-NULL value over the vertex and all vertices it reaches."""
    return propagate_max(g.reversed(), value)


def graph_max(vertices: DataFrame, value: str = "value") -> DataFrame:
    """One row, ``max_value``: the largest non-NULL value. Spreading the maximum cannot
    change it, so no propagation is needed to report it."""
    return vertices.agg(F.max(value).alias("max_value"))
