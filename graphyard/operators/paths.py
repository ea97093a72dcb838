"""Single- and multi-source traversal: hop counts, cheapest costs and cheapest routes.

Hops, and costs where no cycle can have a negative weight, are found by :class:`graphyard.operators.distances.CostBlocks`.
The others are :func:`graphyard.operators.fixpoint.propagate` with a different label:

* cost: a 64-bit sum of weights (Bellman-Ford, so zero and negative weights are allowed);
* route: ``(cost, hops, path)``, compared in that order, so among cheapest routes the one with
  fewest edges wins, then the smallest id sequence. Extending a route by one edge preserves
  this order, so the per-vertex minimum of the offers is the overall best route.

Vertex ids must be unique and not NULL; otherwise a ``ValueError`` is raised.

Labels are kept only for reached vertices, so the state grows with what the search has found.
Unreached vertices get NULL (or an empty path) when the result is joined back to the vertices.

A reachable cycle of negative weight makes costs undefined. Route labels detect it as soon as
an improved route passes through its own end. Cost labels carry the vertex before them where a
negative edge could lie on a cycle. A label is replaced only by a strictly smaller cost, so vertices
that lead to each other in a circle lie on a negative cycle. The search looks for such circles
after 8, 16, 32, ... rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphyard.graph import Graph, check_vertex_ids
from graphyard.operators.distances import CostBlocks
from graphyard.operators.edges import EdgeIndex, crowded_ends, join_end
from graphyard.operators.fixpoint import NegativeCycleError, propagate
from graphyard.session import store, store_measured

NEGATIVE_CYCLE = "a cycle of negative total weight is reachable from the source"
FEW_SOURCES = 64  # up to so many, each vertex has a place for its cost from every source


def smallest_id(vertices: DataFrame) -> DataFrame:
    """One-row table holding the smallest vertex id, the default source."""
    return vertices.agg(F.min("id").alias("id"))


def source_rows(vertices: DataFrame, source) -> DataFrame:
    """The source as a one-row ``id`` table, checked to be a vertex.

    ``source`` is an id value or a one-row DataFrame with an ``id`` column.
    """
    if isinstance(source, DataFrame):
        src = source.select("id")
    else:
        src = vertices.sparkSession.createDataFrame([(source,)], vertices.select("id").schema)
    found = src.join(vertices.select("id"), "id", "left_semi").limit(2).count()
    if found != 1:
        raise ValueError("the source is not a vertex of the graph")
    return src


def seed_source(vertices: DataFrame, source, with_path: bool = False) -> DataFrame:
    """Starting state: the source has cost 0 (and path ``[source]``), every other vertex cost
    NULL (and an empty path)."""
    src = source_rows(vertices, source).select(F.col("id").alias("_source"))
    joined = vertices.select("id").join(F.broadcast(src), F.col("id") == F.col("_source"), "left")
    is_source = F.col("_source").isNotNull()
    cols = ["id", F.when(is_source, F.lit(0)).cast("bigint").alias("cost")]
    if with_path:
        id_type = vertices.schema["id"].dataType
        cols.append(F.when(is_source, F.array(F.col("id")))
                    .otherwise(F.array().cast(f"array<{id_type.simpleString()}>")).alias("path"))
    return joined.select(*cols)


def relax_edges(g: Graph, cost: str = "cost", weight: str = "weight", path: str | None = None) -> DataFrame:
    """One Bellman-Ford round as a table: edges from a reached source that would lower the
    destination's current ``cost``, with the offered cost ``src cost + weight`` (64-bit). With
    ``path``, the vertex column holding each route, also the source's route extended by ``dst``."""
    state = g.vertices.select("id", F.col(cost).cast("bigint").alias("c"))
    senders = state if path is None else g.vertices.select("id", F.col(cost).cast("bigint").alias("c"), F.col(path).alias("src_path"))
    extended = [] if path is None else [F.array_append("src_path", F.col("dst")).alias("path")]
    e = g.edges.where(F.col(weight).isNotNull())
    offered = (e.join(senders.withColumnRenamed("id", "src").withColumnRenamed("c", "src_cost"), "src")
               .where(F.col("src_cost").isNotNull())
               .withColumn("offer", F.col("src_cost") + F.col(weight).cast("bigint")))
    return (offered.join(state.withColumnRenamed("id", "dst").withColumnRenamed("c", "dst_cost"), "dst")
            .where(F.col("dst_cost").isNull() | (F.col("dst_cost") > F.col("offer")))
            .select("src", "dst", F.col("offer").alias("cost"), *extended))


def _cost_label(weight: str):
    return lambda: F.col("label") + F.col(weight)


def _route_label(weight: str):
    return lambda: F.struct(
        (F.col("label.cost") + F.col(weight)).alias("cost"),
        (F.col("label.hops") + F.lit(1)).alias("hops"),
        F.array_append(F.col("label.path"), F.col("dst")).alias("path"),
    )


def _seed(src: DataFrame, label: Column, group: str | None = None) -> DataFrame:
    cols = ([F.col("id").alias(group)] if group else []) + ["id", label.alias("label")]
    return src.select(*cols)


def _vertex_count(g: Graph) -> int:
    return g.vertices.count()


def hop_counts(g: Graph, source) -> DataFrame:
    """``id, hops``: the fewest edges from ``source`` to each vertex (NULL if unreachable)."""
    check_vertex_ids(g)
    start = source_rows(g.vertices, source).first()["id"]
    steps = g.with_edges(g.edges.select("src", "dst", F.lit(1).cast("bigint").alias("step")))
    reached = CostBlocks(steps, "step", [start]).costs()
    return (g.vertices.select("id").join(reached, "id", "left")
            .select("id", F.col("label").cast("int").alias("hops")))


def _cycle_possible(edges: DataFrame, weight: str) -> bool:
    """Whether some edge of negative weight can be followed by another edge."""
    ends = edges.where(F.col(weight) < 0).select(F.col("dst").alias("id"))
    return not ends.join(edges.select(F.col("src").alias("id")), "id", "left_semi").isEmpty()


def _leads_back(links: DataFrame, keys: list[str], vertices: int) -> bool:
    """Whether following ``links`` (``keys``, ``via``) from some vertex never ends.

    Every round doubles the length of all links. Those that run past a start drop out, and what is
    left once they are longer than there are vertices must go in a circle.
    """
    group = keys[:-1]
    for _ in range(vertices.bit_length()):
        onward = links.select(*group, F.col("id").alias("via"), F.col("via").alias("next"))
        links = store(links.join(onward, [*group, "via"]).select(*keys, F.col("next").alias("via")), tag="links")
        if links.isEmpty():
            return False
    return True


def reached_costs(g: Graph, sources: DataFrame, weight: str = "weight",
                  index: EdgeIndex | None = None, group: str | None = None,
                  max_iter: int | None = None, trace: list[DataFrame] | None = None) -> DataFrame:
    """Cheapest costs from each row of ``sources`` (``id``) to the vertices it reaches.

    With ``group``, the result has a column of that name holding the source of each row, and
    all sources run in the same rounds. Raises :class:`NegativeCycleError` on a reachable cycle
    of negative weight. ``max_iter`` limits the edges of a route; ``trace`` receives the labels
    that each round has changed.
    """
    check_vertex_ids(g)
    if index is None and max_iter is None and trace is None and not _cycle_possible(g.edges, weight):
        starts = [r["id"] for r in sources.select("id").distinct().limit(FEW_SOURCES + 1).collect()]
        if len(starts) <= FEW_SOURCES:
            found = CostBlocks(g, weight, starts).costs()
            return found.select(*([F.col("source").alias(group)] if group else []), "id", "label")
    g = g.linked()
    idx = index or EdgeIndex(g.edges.select("src", "dst", weight))
    n = max(_vertex_count(g), 1)
    groups = [group] if group else []
    limits = {"group": groups, "max_rounds": n, "on_limit": NegativeCycleError, "limit_message": NEGATIVE_CYCLE,
              "max_iter": max_iter, "trace": trace}
    zero = F.lit(0).cast("bigint")
    if max_iter is not None or not _cycle_possible(idx.edges(), weight):
        return propagate(idx, _seed(sources, zero, group), _cost_label(weight), **limits)

    def inspect(state: DataFrame) -> None:
        links = state.where(F.col("label.via").isNotNull()).select(*groups, "id", F.col("label.via").alias("via"))
        if _leads_back(links, [*groups, "id"], n):
            raise NegativeCycleError(NEGATIVE_CYCLE)

    unled = F.lit(None).cast(g.vertices.schema["id"].dataType)
    seed = _seed(sources, F.struct(zero.alias("cost"), unled.alias("via")), group)
    extend = lambda: F.struct((F.col("label.cost") + F.col(weight)).alias("cost"), F.col("src").alias("via"))
    found = propagate(idx, seed, extend, rank=lambda label: label["cost"], inspect=inspect, **limits)
    if trace is not None:
        trace[:] = [t.withColumn("label", F.col("label.cost")) for t in trace]
    return found.withColumn("label", F.col("label.cost"))


def shortest_costs(g: Graph, source, weight: str = "weight", max_iter: int | None = None) -> DataFrame:
    """``id, cost``: the cheapest total ``weight`` from ``source``; NULL when unreachable.
    Edges with a NULL weight are skipped. With ``max_iter``, only routes of at most so many
    edges count, and negative cycles are no error."""
    g = g.with_edges(g.edges.where(F.col(weight).isNotNull())
                     .withColumn(weight, F.col(weight).cast("bigint")))
    src = source_rows(g.vertices, source)
    reached = reached_costs(g, src, weight, max_iter=max_iter)
    return (g.vertices.select("id").join(reached, "id", "left")
            .select("id", F.col("label").alias("cost")))


def costs_by_length(g: Graph, source, weight: str = "weight") -> DataFrame:
    """``id, routes, cost``: the cheapest cost over at most ``routes`` edges, for every number of
    edges at which it falls. The source has cost 0 over 0 edges."""
    g = g.with_edges(g.edges.where(F.col(weight).isNotNull())
                     .withColumn(weight, F.col(weight).cast("bigint")))
    src, falls = source_rows(g.vertices, source), []
    reached_costs(g, src, weight, trace=falls)
    found = src.select("id", F.lit(0).alias("routes"), F.lit(0).cast("bigint").alias("cost"))
    for edges, labels in enumerate(falls, 1):
        found = found.unionByName(labels.select("id", F.lit(edges).alias("routes"), F.col("label").alias("cost")))
    return found


def shortest_paths(g: Graph, source, weight: str = "weight", max_iter: int | None = None) -> DataFrame:
    """``id, cost, path``: a cheapest route from ``source`` including both ends; among equally
    cheap routes the one with fewest edges, then the smallest id sequence. Unreached vertices
    have cost NULL and an empty path. ``max_iter`` limits the number of edges of a route."""
    check_vertex_ids(g)
    g = g.linked()
    g = g.with_edges(g.edges.where(F.col(weight).isNotNull())
                     .withColumn(weight, F.col(weight).cast("bigint")))
    src = source_rows(g.vertices, source)
    idx = EdgeIndex(g.edges.select("src", "dst", weight))
    seed = _seed(src, F.struct(F.lit(0).cast("bigint").alias("cost"), F.lit(0).alias("hops"),
                               F.array(F.col("id")).alias("path")))
    # An improved route that visits its own end again went round a negative cycle.
    loops = F.array_position(F.col("label.path"), F.col("id")) < F.size(F.col("label.path"))
    reached = propagate(idx, seed, _route_label(weight), order="min",
                        max_rounds=max(_vertex_count(g), 1), alarm=loops if max_iter is None else None, max_iter=max_iter,
                        on_limit=NegativeCycleError, limit_message=NEGATIVE_CYCLE)
    id_type = g.vertices.schema["id"].dataType.simpleString()
    return (g.vertices.select("id").join(reached, "id", "left")
            .select("id", F.col("label.cost").alias("cost"),
                    F.coalesce(F.col("label.path"), F.array().cast(f"array<{id_type}>")).alias("path")))


def route_offers(g: Graph, source, weight: str = "weight") -> DataFrame:
    """``round, src, dst, cost, path``: every edge that offers its destination a cheaper route while cheapest routes
    spread from ``source``, round by round, with the route it offers.

    Round ``k`` starts from each vertex's cheapest route of fewer than ``k`` edges; ties go to the fewest edges, then the
    smallest id sequence. An edge makes an offer if its route is cheaper than the destination's, or
    the destination has none. Parallel edges offer each for themselves. Only a vertex whose route became cheaper in the round
    before can have a new offer to make. Edges with a NULL weight are skipped. Raises
    :class:`NegativeCycleError` when a cycle of negative weight is reachable.
    """
    check_vertex_ids(g)
    g = g.linked()
    g = g.with_edges(g.edges.where(F.col(weight).isNotNull()).select("src", "dst", F.col(weight).cast("bigint").alias(weight)))
    index = EdgeIndex(g.edges)
    hubs = crowded_ends(index.edges(), "dst")
    zero = F.lit(0).cast("bigint").alias("cost")
    senders = store(source_rows(g.vertices, source).select("id", zero, F.array("id").alias("path")), tag="routes")
    costs, log = senders.select("id", "cost"), []
    while True:
        offers = index.join_sources(senders).select("src", "dst", (F.col("cost") + F.col(weight)).alias("cost"), "path")
        known = join_end(offers, "dst", costs.withColumnRenamed("cost", "known"), "left", hubs, search=False)
        # A cheaper route through its own end has gone round a cycle of negative weight.
        cheaper, (found, loops) = store_measured(
            known.where(F.col("known").isNull() | (F.col("cost") < F.col("known"))),
            [F.count(F.lit(1)), F.count(F.when(F.array_contains("path", F.col("dst")), 1))], tag="offers")
        if loops:
            raise NegativeCycleError(NEGATIVE_CYCLE)
        if not found:
            break
        cheaper = cheaper.select(F.lit(len(log) + 1).alias("round"), "src", "dst", "cost", F.array_append("path", F.col("dst")).alias("path"))
        log.append(cheaper)
        best = cheaper.groupBy(F.col("dst").alias("id")).agg(F.min(F.struct("cost", "path")).alias("best"))
        senders = store(best.select("id", "best.cost", "best.path"), tag="routes")
        costs = store(costs.join(senders.select("id", F.col("cost").alias("new")), "id", "full_outer")
                      .select("id", F.coalesce("new", "cost").alias("cost")), tag="costs")
    offered = log[0] if log else cheaper.select(F.lit(0).alias("round"), "src", "dst", "cost", "path")
    for more in log[1:]:
        offered = offered.unionByName(more)
    return offered


def multi_source_costs(g: Graph, sources: DataFrame, weight: str = "weight") -> DataFrame:
    """``source, id, cost`` for every source and every vertex it reaches (cost 0 for itself).

    All sources advance together; the state holds one row per reached (source, vertex) pair.
    ``sources`` is a small table of vertex ids (its size bounds the state per vertex).
    """
    g = g.with_edges(g.edges.where(F.col(weight).isNotNull())
                     .withColumn(weight, F.col(weight).cast("bigint")))
    srcs = sources.select("id").join(g.vertices.select("id"), "id", "left_semi")
    reached = reached_costs(g, srcs, weight, group="source")
    return reached.select("source", "id", F.col("label").alias("cost"))


def costs_to_target(g: Graph, target, weight: str = "weight") -> DataFrame:
    """``id, cost``: the cheapest route from every vertex to ``target`` (against edge
    direction); NULL when the target cannot be reached."""
    return shortest_costs(g.reversed(), target, weight)


def has_negative_cycle(g: Graph, source, weight: str = "weight") -> bool:
    """True when a cycle of negative total weight contains a vertex reachable from ``source``."""
    try:
        shortest_costs(g, source, weight).count()
    except NegativeCycleError:
        return True
    return False


def unreachable(g: Graph, source) -> DataFrame:
    """Vertices (all their columns) that no directed path from ``source`` reaches."""
    hops = hop_counts(g, source)
    return g.vertices.join(hops.where(F.col("hops").isNotNull()).select("id"), "id", "left_anti")


__all__ = ["seed_source", "relax_edges", "hop_counts", "shortest_costs", "shortest_paths",
           "multi_source_costs", "costs_to_target", "has_negative_cycle", "unreachable",
           "smallest_id", "NegativeCycleError", "Sequence"]
