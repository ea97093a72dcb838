"""The directed property graph: a vertex table and an edge table.

A graph is nothing more than two DataFrames. Vertices carry an ``id`` column and any
attributes; edges carry ``src`` and ``dst`` columns of the same type and any attributes.
Nothing is deduplicated: parallel edges and self-loops are edges like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame
    is_linked: bool = False  # every edge is known to join two vertices

    @property
    def id_type(self) -> T.DataType:
        return self.vertices.schema["id"].dataType

    def with_vertices(self, vertices: DataFrame) -> Graph:
        return Graph(vertices, self.edges)

    def with_edges(self, edges: DataFrame) -> Graph:
        """The same graph with its edges filtered or given other columns."""
        return Graph(self.vertices, edges, self.is_linked)

    def reversed(self) -> Graph:
        """The same graph with every edge pointing the other way."""
        cols = [c for c in self.edges.columns if c not in ("src", "dst")]
        flipped = self.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *cols)
        return Graph(self.vertices, flipped, self.is_linked)

    def linked(self) -> Graph:
        """Keep only the edges whose two endpoints are both vertices."""
        if self.is_linked:
            return self
        ids = self.vertices.select("id")
        edges = (
            self.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select(*self.edges.columns)
        )
        return Graph(self.vertices, edges, True)


def _require(df: DataFrame, columns: dict[str, T.DataType | None], what: str) -> None:
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in columns.items():
        if name not in fields:
            raise ValueError(f"{what} table lacks column {name!r}; it has {sorted(fields)}")
        if dtype is not None and fields[name] != dtype:
            raise TypeError(f"{what} column {name!r} is {fields[name].simpleString()}, "
                            f"expected {dtype.simpleString()}")


def property_graph(vertices: DataFrame, edges: DataFrame,
                   vertex_schema: T.StructType | None = None,
                   edge_schema: T.StructType | None = None) -> Graph:
    """Pair a typed vertex table with a typed edge table, keeping every row and attribute.

    ``id``, ``src`` and ``dst`` must exist and share one type. When schemas are given, every
    listed column must be present with exactly that type.
    """
    _require(vertices, {"id": None}, "vertex")
    id_type = vertices.schema["id"].dataType
    _require(edges, {"src": id_type, "dst": id_type}, "edge")
    if vertex_schema is not None:
        _require(vertices, {f.name: f.dataType for f in vertex_schema.fields}, "vertex")
    if edge_schema is not None:
        _require(edges, {f.name: f.dataType for f in edge_schema.fields}, "edge")
    return Graph(vertices, edges)


def tagged_union(g: Graph) -> DataFrame:
    """Both tables of a graph as one, each row tagged ``vertex`` or ``edge``."""
    v_cols = g.vertices.columns
    e_cols = g.edges.columns
    vs = g.vertices.select(F.lit("vertex").alias("kind"), *v_cols)
    es = g.edges.select(F.lit("edge").alias("kind"), *e_cols)
    return vs.unionByName(es, allowMissingColumns=True)


def check_vertex_ids(g: Graph) -> None:
    """Raise if a vertex id is NULL or listed twice; iterative algorithms need unique ids."""
    bad = (
        g.vertices.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("id").isNull() | (F.col("n") > 1))
        .limit(1).collect()
    )
    if bad:
        raise ValueError(f"vertex ids must be unique and not NULL; offending id: {bad[0]['id']!r}")
