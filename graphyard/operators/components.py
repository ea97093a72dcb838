"""Connected components: groups of vertices joined by edges in either direction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphyard.session import store, store_measured


def _hung(pairs: DataFrame, least: DataFrame) -> DataFrame:
    """For each pair, its ``b`` under the ``least`` neighbour of its ``a``."""
    return pairs.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (``src``, ``dst``) with the smallest id of its component:
    ``id``, ``component``. NULL endpoints are ignored; an empty table gives no rows.

    Alternates two steps until nothing changes: hang each vertex's larger neighbours under its
    smallest neighbour, then hang the smaller ones there too. Every component becomes a star
    around its smallest id, in a number of rounds that grows with the logarithm of its size.
    Minima are combined before the shuffle, so a hub costs each task one row. They are stored before
    they are joined: adaptive execution can split a hub's rows in a join of tables, but not under an aggregate.
    """
    pairs = edges.filter("src IS NOT NULL AND dst IS NOT NULL")
    kind = pairs.schema["src"].dataType
    ends = pairs.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()
    mark = [F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))]
    loops = ends.filter("a = b").select("a")
    stars, seen = store_measured(ends.filter("a != b"), mark, tag="component_edges")
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = store(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), tag="least_neighbours")
        large = store(_hung(both.filter("b > a"), least).distinct(), tag="component_edges")
        least = store(large.groupBy("a").agg(F.min("b").alias("least")), tag="least_neighbours")
        small = _hung(large, least).unionByName(least.withColumnRenamed("least", "b")).distinct()
        before = seen
        stars, seen = store_measured(small, mark, tag="component_edges")
        if seen == before:
            break
    roots = stars.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
    labels = stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
    alone = loops.join(labels, loops["a"] == labels["id"], "left_anti").select(F.col("a").alias("id"), F.col("a").alias("component"))
    return labels.unionByName(alone).select(F.col("id").cast(kind), F.col("component").cast(kind))
