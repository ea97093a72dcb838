"""Cheapest costs from a few sources, with the vertices in blocks.

The costs of a block are one array with a row for each source, and the edges from one block to another are arrays
of positions. In each round, a block's vertices whose costs have just fallen offer what their out-edges lead to at
those costs. Of all offers that one block has for a vertex of another, only the cheapest is sent, as a position and a
cost. So a round shuffles no ids, and edges are never sorted or joined again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphyard.graph import Graph
from graphyard.operators.edges import numbered, shuffle_partitions
from graphyard.operators.spreading import BLOCK_EDGES, BLOCK_VERTICES, POSITION, pack
from graphyard.session import store, store_measured

UNREACHED = np.iinfo("int64").max
STATE = "block int, costs binary, fresh binary"


def _table(row, sources: int) -> tuple[np.ndarray, np.ndarray]:
    """The costs of a block and whether each has just fallen, with a row for each source."""
    return np.frombuffer(row["costs"], "int64").reshape(sources, -1), np.frombuffer(row["fresh"], "bool").reshape(sources, -1)


def _offer(state: pd.DataFrame, edges: pd.DataFrame, sources: int) -> pd.DataFrame:
    rows = []
    if len(edges):
        costs, fresh = _table(state.iloc[0], sources)
        active = np.flatnonzero(fresh.any(axis=1))
        for target, *cell in edges[["target", "sources", "n", "starts", "ends"]].itertuples(index=False) if len(active) else ():
            start, weight, cuts, ends = (np.frombuffer(x, kind) for x, kind in zip(cell, ("int32", "int64", "int32", "int32")))
            for s in active:
                sends = fresh[s][start]
                if sends.any():
                    best = np.minimum.reduceat(np.where(sends, costs[s][start] + weight * sends, UNREACHED), cuts)
                    found = np.flatnonzero(best != UNREACHED)
                    rows.append((target, s, ends[found].tobytes(), best[found].tobytes()))
    return pd.DataFrame(rows, columns=["block", "source", "places", "offers"])


def _accept(state: pd.DataFrame, offers: pd.DataFrame, sources: int) -> pd.DataFrame:
    old, _ = _table(state.iloc[0], sources)
    new = old.copy()
    for s, places, costs in offers[["source", "places", "offers"]].itertuples(index=False):
        at = np.frombuffer(places, "int32")
        new[s, at] = np.minimum(new[s, at], np.frombuffer(costs, "int64"))
    fresh = new < old
    return pd.DataFrame({"block": state["block"], "costs": [new.tobytes()], "fresh": [fresh.tobytes()], "changed": [int(fresh.sum())]})


class CostBlocks:
    """The vertices of ``g`` and its edges with their ``weight`` (64-bit, not NULL) in blocks, for searches from ``sources``, a
    list of vertex ids. Edges to or from ids that are no vertices are left out."""

    def __init__(self, g: Graph, weight: str, sources: list):
        spark = g.vertices.sparkSession
        self.partitions, self.sources = shuffle_partitions(spark), sources
        blocks = max(spark.sparkContext.defaultParallelism, -(-g.vertices.count() * len(sources) // BLOCK_VERTICES), -(-g.edges.count() // BLOCK_EDGES))
        self.vertices, known = numbered(g, blocks, [weight])
        block = F.shiftright("src", 33).cast("int").alias("block")
        # Of parallel edges only the cheapest matters.
        cheapest = (known.select(block, F.col("src").alias("a"), F.col("dst").alias("b"), F.col(weight).alias("n"))
                    .repartition(self.partitions, "block").groupBy("block", "a", "b").agg(F.min("n").alias("n")))
        self.edges = store(cheapest.groupBy("block").applyInPandas(
            lambda edges: pack(edges, "int64"), "block int, target int, sources binary, n binary, starts binary, ends binary"),
            ["block"], self.partitions, tag="edge_blocks")

    def costs(self) -> DataFrame:
        """``source, id, label``: the cheapest cost from each source to each vertex that it reaches. No cycle of negative
        weight may be reachable."""
        count, block = len(self.sources), F.shiftright("number", 33).cast("int").alias("block")
        rows = self.vertices.where(F.col("id").isin(self.sources)).collect()
        starts = [(self.sources.index(r["id"]), r["number"] >> 33, r["number"] & POSITION) for r in rows]

        def begin(batches):
            for batch in batches:
                for at, size in zip(batch["block"], batch["size"]):
                    costs = np.full((count, size), UNREACHED)
                    for s, b, place in starts:
                        if b == at:
                            costs[s, place] = 0
                    yield pd.DataFrame({"block": [at], "costs": [costs.tobytes()], "fresh": [(costs == 0).tobytes()]})

        sizes = self.vertices.groupBy(block).agg(F.count(F.lit(1)).alias("size"))
        state, changed = store(sizes.mapInPandas(begin, STATE), ["block"], self.partitions, tag="costs", repartition=True), len(starts)
        while changed:
            offers = state.groupBy("block").cogroup(self.edges.groupBy("block")).applyInPandas(
                lambda a, b: _offer(a, b, count), "block int, source int, places binary, offers binary")
            state, (changed,) = store_measured(
                state.groupBy("block").cogroup(offers.groupBy("block")).applyInPandas(lambda a, b: _accept(a, b, count), STATE + ", changed long"),
                [F.sum("changed")], ["block"], self.partitions, tag="costs", columns=["block", "costs", "fresh"])

        def name(values, vertices):
            costs, _ = _table(values.iloc[0], count)
            at = (vertices["number"] & POSITION).to_numpy()
            found = [(s, np.flatnonzero(costs[s][at] != UNREACHED)) for s in range(count)]
            return pd.concat([pd.DataFrame({"s": s, "id": vertices["id"].iloc[rows], "label": costs[s][at[rows]]}) for s, rows in found])

        kind = self.vertices.schema["id"].dataType.simpleString()
        named = state.groupBy("block").cogroup(self.vertices.withColumn("block", block).groupBy("block")).applyInPandas(
            name, f"s int, id {kind}, label long")
        ids = self.vertices.sparkSession.createDataFrame(list(enumerate(self.sources)), f"s int, source {kind}")
        return named.join(F.broadcast(ids), "s").select("source", "id", "label")
