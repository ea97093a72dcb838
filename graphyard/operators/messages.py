"""Message passing over a property graph: triplets, message aggregation, vertex updates and a
user-level Pregel loop.

User rules are Spark Column expressions, never Python callbacks, so no row leaves the JVM:

* ``send``: a Column over the struct columns ``src``, ``edge`` and ``dst`` of a triplet; a NULL
  result sends nothing.
* ``merge``: an aggregate function such as ``F.min``, applied to the messages of one vertex.
* ``update``: a mapping from state column to a Column over the vertex's columns and ``msg``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphyard.graph import Graph, check_vertex_ids
from graphyard.operators.edges import EdgeIndex, crowded_ends, join_end
from graphyard.session import store, store_measured


def triplets(g: Graph, active: DataFrame | None = None) -> DataFrame:
    """Every edge whose endpoints are both vertices, as struct columns ``src``, ``edge`` and
    ``dst``; ``active`` (a table with ``id``) keeps only edges leaving those vertices."""
    edges = g.edges
    if active is not None:
        edges = edges.join(active.select(F.col("id").alias("src")), "src", "left_semi")
    v_cols = g.vertices.columns
    src = g.vertices.select(F.col("id").alias("_s"), F.struct(*v_cols).alias("src"))
    dst = g.vertices.select(F.col("id").alias("_d"), F.struct(*v_cols).alias("dst"))
    return (edges.select(F.col("src").alias("_s"), F.col("dst").alias("_d"),
                         F.struct(*edges.columns).alias("edge"))
            .join(src, "_s").join(dst, "_d")
            .select("src", "edge", "dst"))


def flat_triplets(g: Graph, prefix_cols: tuple[str, ...] | None = None) -> DataFrame:
    """Triplets with flat columns: the edge columns, then ``src_<attr>`` and ``dst_<attr>`` for
    each vertex attribute other than ``id``."""
    attrs = [c for c in g.vertices.columns if c != "id"] if prefix_cols is None else list(prefix_cols)
    src = g.vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = g.vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    out = g.edges.join(src, "src").join(dst, "dst")
    return out.select(*g.edges.columns, *[f"src_{a}" for a in attrs], *[f"dst_{a}" for a in attrs])


def aggregate_messages(g: Graph, send: Column, merge: Callable[[Column], Column],
                       active: DataFrame | None = None) -> DataFrame:
    """``id, msg``: each edge sends ``send`` (NULL sends nothing) to its destination, and the
    messages of each destination are reduced with ``merge``. Aggregation is partial per task,
    so a vertex receiving a large share of all messages does not overload one task."""
    return _merged(triplets(g, active), send, merge)


def _merged(sent: DataFrame, send: Column, merge: Callable[[Column], Column]) -> DataFrame:
    return (sent.select(F.col("dst.id").alias("id"), send.alias("msg"))
            .where(F.col("msg").isNotNull())
            .groupBy("id").agg(merge(F.col("msg")).alias("msg")))


def update_vertices(g: Graph, messages: DataFrame, update: Mapping[str, Column], keep: Sequence[str] = ()) -> Graph:
    """Fold each vertex's message into its state; a vertex without a message keeps its state.

    ``update`` maps state columns to expressions over the vertex columns and ``msg``. The vertices also get the
    columns ``keep`` of the messages, NULL where there is none.
    """
    joined = g.vertices.join(messages.select("id", "msg", *keep), "id", "left")
    has_msg = F.col("msg").isNotNull()
    cols = [
        (F.when(has_msg, update[c]).otherwise(F.col(c)).alias(c) if c in update else F.col(c))
        for c in g.vertices.columns
    ]
    return g.with_vertices(joined.select(*cols, *keep))


def pregel(g: Graph, initial: Mapping[str, Column], send: Column,
           merge: Callable[[Column], Column], update: Mapping[str, Column],
           max_iter: int | None = None) -> DataFrame:
    """Repeat message rounds until no message is sent or ``max_iter`` rounds have run.

    ``initial`` sets the starting state columns. In the first round every edge may send; later
    only edges leaving a vertex that received a message in the round before. Messages are
    computed from the previous round's state. Edges are stored bucketed by source like the vertices, so a round
    moves only the messages' triplets, to their destinations. Every round's state is stored. Returns the final
    vertex table.
    """
    check_vertex_ids(g)
    names = [c for c in g.vertices.columns if c not in initial]
    cols = [*names, *initial]
    index = EdgeIndex(g.edges)
    hubs = crowded_ends(index.edges(), "dst")
    state = store(g.vertices.select(*names, *[col.alias(name) for name, col in initial.items()], F.lit(True).alias("_sends")),
                  ["id"], index.partitions, tag="vertices", repartition=True)
    rounds = 0
    while max_iter is None or rounds < max_iter:
        rounds += 1
        senders = index.join_sources(state.where("_sends").select("id", F.struct(*cols).alias("_src")))
        both = join_end(senders, "dst", state.select("id", F.struct(*cols).alias("_dst")), crowded=hubs, search=False)
        sent = both.select(F.col("_src").alias("src"), F.struct(*index.columns).alias("edge"), F.col("_dst").alias("dst"))
        messages = _merged(sent, send, merge).withColumn("_sends", F.lit(True))
        updated = update_vertices(Graph(state.drop("_sends"), g.edges), messages, update, ["_sends"]).vertices
        state, (count,) = store_measured(updated.withColumn("_sends", F.coalesce("_sends", F.lit(False))),
                                         [F.count(F.when(F.col("_sends"), 1))], ["id"], index.partitions, tag="vertices")
        if not count:
            break
    return state.select(*cols)
