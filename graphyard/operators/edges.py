"""An edge table laid out for repeated joins with a per-vertex state on the edge source.

Every round of an iterative graph algorithm joins the current vertex state to the edges on
``src``. Shuffling the whole edge table each round would dominate the cost, so the index
writes the edges once as a table bucketed by source; the per-round state is bucketed the same
way, so the join reads both sides in place and no edge is shuffled again.

Bucketing by source alone would put every edge of a hub into one task. Sources whose
out-degree exceeds an even share of one partition (``edges / partitions``) are therefore
split off: their edges are spread round-robin over all partitions, and the state rows of those
sources are broadcast to them. The number of such heavy sources is at most the number of
partitions, since their degrees add up to no more than the edge count, so the broadcast side
has a proven bound however large the graph grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from graphyard.graph import Graph
from graphyard.session import store, store_measured


def shuffle_partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def crowded_ends(edges: DataFrame, end: str) -> DataFrame | None:
    """The ids that stand at ``end`` of more than one partition's share of ``edges``, a stored table: at most as many
    as there are partitions. None if there are none."""
    partitions = shuffle_partitions(edges.sparkSession)
    # Counted by parts of the ids first, so that only edges in a part with enough of them for a hub are shuffled by id.
    part = F.pmod(F.xxhash64(end), F.lit(16 * partitions))
    counts = dict(edges.groupBy(part).count().collect())
    most = max(sum(counts.values()) // partitions, 1)
    full = [p for p, n in counts.items() if n > most]
    if not full:
        return None
    crowded, (n,) = store_measured(edges.where(part.isin(full)).groupBy(end).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select(end),
                                   [F.count(F.lit(1))], tag="crowded_ends")
    return crowded if n else None


def join_end(edges: DataFrame, end: str, table: DataFrame, how: str = "inner", crowded: DataFrame | None = None,
             search: bool = True) -> DataFrame:
    """``edges`` with the columns of ``table`` (unique ``id``) for the vertex at ``end``; ``how`` is inner or left.

    Joined plainly, all edges of a hub would lie in one task. So the rows of ``crowded`` ids, by default found with
    :func:`crowded_ends`, are broadcast to where their edges are. Without ``search``, None means that there are none.
    """
    values = table.withColumnRenamed("id", end)
    crowded = crowded_ends(edges, end) if crowded is None and search else crowded
    columns = edges.columns + [c for c in values.columns if c != end]
    if crowded is None:
        return edges.join(values, end, how).select(*columns)
    few = edges.join(F.broadcast(crowded), end, "left_anti").join(values, end, how)
    many = edges.join(F.broadcast(crowded), end, "left_semi").join(F.broadcast(values.join(F.broadcast(crowded), end, "left_semi")), end, how)
    return few.select(*columns).unionByName(many.select(*columns))


def between_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """The rows of ``edges``, a stored table, whose two ends are ``vertices``. Hubs are spread over all tasks."""
    ids = vertices.select("id")
    from_vertex = store(join_end(edges, "src", ids), tag="known_sources")
    return store(join_end(from_vertex, "dst", ids), tag="known_edges")


def short_id(table: DataFrame, column: str) -> Column:
    """``column`` in a form that takes fewer bytes in a shuffle and is equal for equal ids only: text that is just how a positive
    64-bit number is written becomes that number. Other text and other types stay as they are."""
    text = F.col(column)
    if table.schema[column].dataType != StringType():
        return text
    # Text of other forms is never cast: numbers out of range would be slow to refuse, and a cast ignores white space.
    is_number = text.rlike(r"^[1-9][0-9]{0,18}\z") & ((F.length(text) < 19) | (text <= str(2 ** 63 - 1)))
    parts = F.struct(F.when(is_number, text.cast("bigint")).alias("number"), F.when(~is_number, text).alias("text"))
    return F.when(text.isNotNull(), parts).alias(column)


def numbered(g: Graph, parts: int | None = None, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The vertices of ``g``, stored as ``id, number``, and ``src, dst`` of its edges between vertices as such numbers, with
    the edge columns ``keep``.

    Numbers order vertices like their ids. They are no more than a few bytes in a shuffle, so it pays to use them where edges are
    shuffled often. Their lowest 33 bits count from 0 in each of at most ``parts`` ranges of ids. Hubs are spread over all tasks.
    """
    ids = g.vertices.select("id")
    edges = g.edges.select(short_id(g.edges, "src"), short_id(g.edges, "dst"), *keep)
    ranges = ids.repartitionByRange(parts or shuffle_partitions(ids.sparkSession), "id").sortWithinPartitions("id")
    vertices = store(ranges.select("id", F.monotonically_increasing_id().alias("number")), tag="numbered_vertices")
    short = vertices.select(short_id(vertices, "id"), "number")
    crowded = crowded_ends(edges, "dst")
    known = join_end(edges, "src", short.withColumnRenamed("number", "a")).select("dst", "a", *keep)
    known = join_end(known, "dst", short.withColumnRenamed("number", "b"), crowded=crowded, search=False)
    return vertices, known.select(F.col("a").alias("src"), F.col("b").alias("dst"), *keep)


def linked_pairs(g: Graph, by: Sequence[str] = ()) -> DataFrame:
    """``src, dst, n``, stored: how many edges lead from each vertex to each other, per value of the columns ``by``.

    Edges are counted where they are before they meet the vertices, so parallel ones are joined once.
    """
    pairs = store(g.edges.groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("n")), tag="pairs")
    return pairs if g.is_linked else between_vertices(pairs, g.vertices)


class EdgeIndex:
    """Edges bucketed by their source key, with heavy sources spread out.

    ``keys`` are the edge columns that identify the source side: ``("src",)`` normally, or a
    group column plus ``src`` when several graphs over the same vertices are run at once.
    """

    def __init__(self, edges: DataFrame, keys: Sequence[str] = ("src",),
                 partitions: int | None = None):
        spark = edges.sparkSession
        self.keys = list(keys)
        self.partitions = partitions or shuffle_partitions(spark)
        self.columns = edges.columns
        degrees, (total,) = store_measured(
            edges.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("out_edges")),
            [F.coalesce(F.sum("out_edges"), F.lit(0))], tag="degrees")
        self.edge_count = int(total)
        threshold = max(self.edge_count // self.partitions, 1)
        # At most `partitions` sources can each hold more than 1/partitions of all edges.
        self.heavy_keys, (heavy,) = store_measured(
            degrees.where(F.col("out_edges") > threshold).select(*self.keys),
            [F.count(F.lit(1))], tag="heavy")
        self.heavy_count = int(heavy)
        if self.heavy_count:
            light = edges.join(F.broadcast(self.heavy_keys), self.keys, "left_anti")
            spread = edges.join(F.broadcast(self.heavy_keys), self.keys, "left_semi")
            self.heavy = store(spread.repartition(self.partitions), tag="heavy_edges")
        else:
            light = edges
            self.heavy = None
        self.light = store(light, self.keys, self.partitions, tag="edges", repartition=True)

    def edges(self) -> DataFrame:
        """All edges, as stored."""
        light = self.light.select(*self.columns)
        return light if self.heavy is None else light.unionByName(self.heavy.select(*self.columns))

    def join_sources(self, state: DataFrame, on: Sequence[str] = ("id",)) -> DataFrame:
        """Inner join of the edges with ``state`` where edge ``keys`` equal state ``on``.

        Returns the edge columns plus the state columns that are not join keys.
        """
        on = list(on)
        renamed = state
        for k, o in zip(self.keys, on):
            if k != o:
                renamed = renamed.withColumnRenamed(o, k)
        state_cols = [c for c in renamed.columns if c not in self.keys]
        # The state is read in place when it is bucketed like the edges. It grows with the
        # graph, so it is never broadcast, and merged by key, which can spill.
        light = (self.light.join(renamed.hint("merge"), self.keys, "inner")
                 .select(*self.columns, *state_cols))
        if self.heavy is None:
            return light
        hot_state = renamed.join(F.broadcast(self.heavy_keys), self.keys, "left_semi")
        hot = self.heavy.join(F.broadcast(hot_state), self.keys, "inner")
        return light.unionByName(hot.select(*self.columns, *state_cols))
