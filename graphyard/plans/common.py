"""Helpers shared by the jobs: writing result tables and picking sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphyard.graph import Graph
from graphyard.operators.edges import linked_pairs
from graphyard.operators.paths import hop_counts
from graphyard.operators.structure import degrees


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as parquet to a folder that must not exist yet, and return it read back.

    Reading the written table back cuts the lineage: later steps and the caller start from the
    stored files instead of recomputing the job.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def write_text(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column as plain text files, one line per row."""
    lines.select("line").write.mode("errorifexists").text(folder)


def smallest(vertices: DataFrame, column: str = "id"):
    """The smallest value of ``column``, e.g. the default source vertex."""
    return vertices.agg(F.min(column)).first()[0]


def most_linked(in_degrees: DataFrame):
    """The vertex with the most incoming edges; ties go to the smallest id."""
    row = (in_degrees.orderBy(F.col("in_degree").desc(), F.col("id").asc()).limit(1).first())
    return None if row is None else row["id"]


def hops_from_hub(g: Graph) -> DataFrame:
    """``id, hops``: the fewest edges from the vertex with the most incoming edges to each vertex."""
    pairs = linked_pairs(g)
    hub = most_linked(degrees(g, pairs))
    if hub is None:
        return g.vertices.select("id", F.lit(None).cast("int").alias("hops"))
    return hop_counts(Graph(g.vertices, pairs, is_linked=True), hub)
