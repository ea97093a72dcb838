"""Passing values along edges again and again, with the vertices in blocks.

Each vertex divides its value evenly among its out-edges, and each gets the sum of what its in-edges bring. The ids
never change between rounds, so they are not sent: vertices are numbered within blocks, the values of a block are one
array, and the edges from one block to another are arrays of positions. A block sends every other block one array,
with one sum for each vertex that it leads to. So a round shuffles eight bytes (or four) for such a vertex, however many
edges lead there from the block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from graphyard.graph import Graph
from graphyard.operators.edges import numbered, shuffle_partitions
from graphyard.session import store

BLOCK_VERTICES, BLOCK_EDGES = 1 << 20, 1 << 22  # about how many a block holds at most
POSITION = (1 << 33) - 1  # the low bits of a vertex's number; those above are its block


def pack(edges: pd.DataFrame, kind: str = "int32") -> pd.DataFrame:
    """The edges (``a, b, n``) that leave one block as one row of arrays for each block that they lead to; ``n`` gets the type ``kind``."""
    edges = edges.sort_values(["b", "a"])
    a, b, n = (edges[c].to_numpy() for c in ("a", "b", "n"))
    to, rows = b >> 33, []
    cuts = np.flatnonzero(np.diff(to, prepend=-1, append=-1))
    for i, j in zip(cuts, cuts[1:]):
        starts = np.flatnonzero(np.diff(b[i:j], prepend=-1))
        rows.append((edges["block"].iloc[0], to[i], (a[i:j] & POSITION).astype("int32").tobytes(), n[i:j].astype(kind).tobytes(),
                     starts.astype("int32").tobytes(), (b[i:j][starts] & POSITION).astype("int32").tobytes()))
    return pd.DataFrame(rows, columns=["block", "target", "sources", "n", "starts", "ends"])


def _send(values: pd.DataFrame, edges: pd.DataFrame, held: str, kind: str) -> pd.DataFrame:
    rows = []
    if len(edges):
        own = np.frombuffer(values["v"].iloc[0], held).astype("float64")
        cells = [[np.frombuffer(x, "int32") for x in cell] for cell in edges[["sources", "n", "starts"]].itertuples(index=False)]
        out = sum(np.bincount(sources, n, len(own)) for sources, n, _ in cells)
        share = own / np.maximum(out, 1)
        for target, (sources, n, starts) in zip(edges["target"], cells):
            rows.append((target, edges["block"].iloc[0], np.add.reduceat(share[sources] * n, starts).astype(kind).tobytes()))
    return pd.DataFrame(rows, columns=["block", "sender", "sums"])


def _land(sent: pd.DataFrame, places: pd.DataFrame, kind: str) -> pd.DataFrame:
    total = np.zeros(int(places["size"].max()))
    ends = dict(zip(places["sender"], places["ends"]))
    for sender, sums in sorted(zip(sent["sender"], sent["sums"])):
        total[np.frombuffer(ends[sender], "int32")] += np.frombuffer(sums, kind)
    return pd.DataFrame({"block": places["block"].iloc[:1], "v": [total.astype(kind).tobytes()]})


def in_order(values: pd.DataFrame) -> list[np.ndarray]:
    """The vectors of one block, in their order."""
    return [np.frombuffer(v) for v in values.sort_values("place")["v"]]


def mix(weights: Sequence[float], parts: Sequence[np.ndarray]) -> np.ndarray:
    return sum(x * p for x, p in zip(weights, parts) if x)


class Spreader:
    """The vertices and edges of ``g`` in blocks. Edges to or from ids that are no vertices are left out."""

    def __init__(self, g: Graph):
        spark = g.vertices.sparkSession
        self.partitions = shuffle_partitions(spark)
        self.size = g.vertices.count()
        blocks = max(spark.sparkContext.defaultParallelism, -(-self.size // BLOCK_VERTICES), -(-g.edges.count() // BLOCK_EDGES))
        self.vertices, known = numbered(g, blocks)
        block = F.shiftright("src", 33).cast("int").alias("block")
        counted = known.select(block, F.col("src").alias("a"), F.col("dst").alias("b")).repartition(self.partitions, "block").groupBy("block", "a", "b").agg(F.count(F.lit(1)).alias("n"))
        self.edges = store(counted.groupBy("block").applyInPandas(lambda edges: pack(edges), "block int, target int, sources binary, n binary, starts binary, ends binary"),
                           ["block"], self.partitions, tag="edge_blocks")
        self.sizes = store(self.vertices.groupBy(F.shiftright("number", 33).cast("int").alias("block")).agg(F.count(F.lit(1)).cast("int").alias("size")),
                           ["block"], self.partitions, tag="block_sizes")
        places = self.edges.select(F.col("target").alias("block"), F.col("block").alias("sender"), "ends", F.lit(0).alias("size"))
        own = self.sizes.select("block", F.lit(-1).alias("sender"), F.lit(None).cast("binary").alias("ends"), "size")
        self.places = store(places.unionByName(own), ["block"], self.partitions, tag="edge_ends", repartition=True)

    def constant(self, value: float) -> DataFrame:
        """The vector ``block, v`` with the same value for every vertex."""
        def fill(rows):
            for sizes in rows:
                yield pd.DataFrame({"block": sizes["block"], "v": [np.full(n, value).tobytes() for n in sizes["size"]]})
        return self.keep(self.sizes.mapInPandas(fill, "block int, v binary"))

    def keep(self, vector: DataFrame) -> DataFrame:
        return store(vector, ["block"], self.partitions, tag="vector")

    def spread(self, vector: DataFrame, held: str = "float64", kind: str = "float64") -> DataFrame:
        """What every vertex gets when each passes on its value in ``vector``. That has numbers of the type ``held``; those sent
        and returned have the type ``kind``."""
        sent = vector.groupBy("block").cogroup(self.edges.select("block", "target", "sources", "n", "starts").groupBy("block")).applyInPandas(
            lambda a, b: _send(a, b, held, kind), "block int, sender int, sums binary")
        return self.keep(sent.groupBy("block").cogroup(self.places.groupBy("block")).applyInPandas(lambda a, b: _land(a, b, kind), "block int, v binary"))

    def side_by_side(self, vectors: Sequence[DataFrame]) -> DataFrame:
        """``block, v0, v1, ...``: the blocks of several vectors."""
        first, *others = [v.select("block", F.col("v").alias(f"v{i}")) for i, v in enumerate(vectors)]
        for v in others:
            first = first.join(v.hint("merge"), "block")
        return first

    def together(self, vectors: Sequence[DataFrame]) -> DataFrame:
        """``block, v, place``: the blocks of several vectors, each with the place of its vector among them."""
        return reduce(DataFrame.union, [v.select("block", "v", F.lit(i).alias("place")) for i, v in enumerate(vectors)])

    def by_block(self, vectors: Sequence[DataFrame]) -> GroupedData:
        """:meth:`together`, grouped by block. Each block is sent and sorted once; joined, it would be copied for each further vector."""
        return self.together(vectors).repartition(self.partitions, "block").groupBy("block")

    def totals(self, vectors: Sequence[DataFrame]) -> np.ndarray:
        """The sum of each of the ``vectors``."""
        def add(batches):
            for batch in batches:
                yield pd.DataFrame({"place": batch["place"], "total": [np.frombuffer(v).sum() for v in batch["v"]]})

        found = self.together(vectors).mapInPandas(add, "place int, total double").groupBy("place").agg(F.sum("total")).orderBy("place").collect()
        return np.array([total for _, total in found] or [0.0] * len(vectors))

    def largest(self, vectors: Sequence[DataFrame], weights: Sequence[Sequence[float]], k: int) -> DataFrame:
        """``mix, value``: for each list of ``weights`` the ``k`` largest values that each block has in the sum of the weighted
        ``vectors``."""
        def pick(values):
            parts = in_order(values)
            best = [np.sort(mix(w, parts))[-k:] for w in weights]
            return pd.DataFrame({"mix": np.repeat(np.arange(len(best)), [len(b) for b in best]), "value": np.concatenate(best)})

        return self.by_block(vectors).applyInPandas(pick, "mix int, value double")

    def mixed(self, vectors: Sequence[DataFrame], weights: Sequence[Sequence[float]]) -> DataFrame:
        """``id, r0, r1, ...``: for each list of ``weights`` the sum of the weighted ``vectors``. Those without weight are not read."""
        used = [i for i in range(len(vectors)) if any(w[i] for w in weights)]
        vectors, weights = [vectors[i] for i in used], [[w[i] for i in used] for w in weights]
        names = [f"r{i}" for i in range(len(weights))]

        def name(values, vertices):
            parts, at = in_order(values), (vertices["number"] & POSITION).to_numpy()
            return pd.DataFrame({"id": vertices["id"]} | {c: mix(w, parts)[at] for c, w in zip(names, weights)})

        vertices = self.vertices.withColumn("block", F.shiftright("number", 33).cast("int"))
        kind = self.vertices.schema["id"].dataType.simpleString()
        return self.by_block(vectors).cogroup(vertices.groupBy("block")).applyInPandas(
            name, ", ".join([f"id {kind}", *(f"{c} double" for c in names)]))
