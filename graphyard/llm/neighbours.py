"""Nearest neighbours by inner product over low-dimensional stable projections.

1. The vectors are stretched to one length by an added component, after which the largest inner
   product is the smallest Euclidean distance.
2. Gaussian, that is 2-stable, projections map them to ``DIMS`` dimensions. The squared projected
   distance of a pair, divided by its squared distance, follows a chi-square distribution.
3. A kd-tree over the projected points hands out a query's candidates, nearest leaves first. A
   candidate is verified on the original vectors only while the chi-square test lets the search go on.
4. The search stops at the projected distance within which a vector as near as the worst answer
   so far would have come by with probability ``CERTAINTY``.

The table is dealt into blocks of bounded size with a tree each. Queries are dealt into blocks
too, and every pair of blocks is a group of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphyard.llm.text import read
from graphyard.session import store

DIMS = 24  # projected dimensions; even, for the closed form of the chi-square distribution
LEAF = 256
CERTAINTY = 0.9
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 16_384
BATCH = 256  # queries searched side by side


def chi_square(x: float, dims: int = DIMS) -> float:
    """The chi-square distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dims // 2))


def stopping_ratio(certainty: float = CERTAINTY, dims: int = DIMS) -> float:
    """The ratio of squared projected to squared true distance that a pair stays under with
    probability ``certainty``."""
    low, high = 0.0, 100.0 * dims
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, dims) < certainty else (low, middle)
    return high


class Tree:
    """A kd-tree: points in leaves, each with the box that holds them."""

    def __init__(self, points: np.ndarray):
        self.leaves: list[np.ndarray] = []
        boxes, open_parts = [], [np.arange(len(points))]
        while open_parts:
            part = open_parts.pop()
            low, high = points[part].min(axis=0), points[part].max(axis=0)
            if len(part) <= LEAF:
                self.leaves.append(part)
                boxes.append((low, high))
                continue
            axis, middle = int((high - low).argmax()), len(part) // 2
            order = part[np.argpartition(points[part, axis], middle)]
            open_parts += [order[:middle], order[middle:]]
        self.low, self.high = (np.array(b) for b in zip(*boxes))

    def nearness(self, queries: np.ndarray) -> np.ndarray:
        """The squared distance of each query to each leaf's box."""
        out = np.zeros((len(queries), len(self.leaves)))
        for q, low, high in zip(queries.T, self.low.T, self.high.T):
            out += (np.maximum(low - q[:, None], 0) + np.maximum(q[:, None] - high, 0)) ** 2
        return out


class Block:
    """An indexed part of the table. ``verified`` counts the pairs compared on the original vectors."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int, largest: float, seed: int = 7):
        # Of equal vectors, only the k + 1 smallest ids can be among the answers.
        _, member = np.unique(x, axis=0, return_inverse=True)
        order = np.lexsort((ids, member.reshape(-1)))
        groups = member.reshape(-1)[order]
        order = order[np.arange(len(order)) - np.searchsorted(groups, groups) <= k]
        self.ids, self.x, self.k, self.largest, self.verified = ids[order], x[order], k, largest, 0
        self.planes = np.random.default_rng(seed).standard_normal((x.shape[1] + 1, DIMS))
        lift = np.sqrt(np.maximum(largest**2 - (self.x * self.x).sum(axis=1), 0))
        points = np.column_stack([self.x, lift]) @ self.planes
        self.tree, self.ratio = Tree(points), stopping_ratio()
        # The product of a query's and a point's sides is their squared projected distance.
        self.sides = np.column_stack([points, np.ones(len(points)), (points * points).sum(axis=1)]).astype(np.float32)

    def search(self, ids: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's nearest rows: its position, their ids and scores."""
        # A query's own length doesn't change its ranking: it gets the common one.
        stretch = self.largest / np.sqrt((q * q).sum(axis=1))
        flat = (q * stretch[:, None]) @ self.planes[:-1]
        sides = np.column_stack([-2 * flat, (flat * flat).sum(axis=1), np.ones(len(flat))]).astype(np.float32)
        near = self.tree.nearness(flat)
        turn = near.argsort(axis=1).argsort(axis=1)
        asks, found, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        worst, begin, end = np.full(len(q), -np.inf), 0, 1
        while begin < len(self.tree.leaves):
            reach = self.ratio * np.maximum(2 * self.largest**2 - 2 * worst * stretch, 1e-9 * self.largest**2)
            due = (turn >= begin) & (turn < end) & (near <= reach[:, None])
            if not due.any():  # leaves come nearest first, so no later one is within reach
                break
            parts = [(asks, found, scores)]
            for leaf in np.flatnonzero(due.any(axis=0)):
                rows, part = np.flatnonzero(due[:, leaf]), self.tree.leaves[leaf]
                within = (sides[rows] @ self.sides[part].T <= reach[rows, None].astype(np.float32)).ravel().nonzero()[0]
                at, to = rows[within // len(part)], part[within % len(part)]
                self.verified += len(at)
                score = np.einsum("ij,ij->i", q.take(at, axis=0), self.x.take(to, axis=0))
                good = np.flatnonzero(score >= worst[at])
                good = good[self.ids[to[good]] != ids[at[good]]]
                parts.append((at[good], self.ids[to[good]], score[good]))
            asks, found, scores = (np.concatenate(p) for p in zip(*parts))
            order = np.lexsort((found, -scores, asks))
            place = np.arange(len(order)) - np.searchsorted(asks[order], asks[order])
            order, place = order[place < self.k], place[place < self.k]
            asks, found, scores = asks[order], found[order], scores[order]
            worst[asks[place == self.k - 1]] = scores[place == self.k - 1]
            begin, end = end, 4 * end
        return asks, found, scores


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int, largest: float) -> pd.DataFrame:
    """Each query's ``k`` nearest rows of one block."""
    block = Block(rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()), k, largest)
    ids, q, out = queries["vec_id"].to_numpy(), np.stack(queries["vector"].to_numpy()), []
    for start in range(0, len(q), BATCH):
        asking = ids[start:start + BATCH]
        asks, found, scores = block.search(asking, q[start:start + BATCH])
        out.append(pd.DataFrame({"query_id": asking[asks], "vec_id": found, "score": scores}))
    return pd.concat(out)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, its ``k`` nearest other rows by inner product:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``. Equal scores rank by smaller id.

    Vectors that are NULL, zero, or hold NULL or non-finite components take no part, nor do rows
    without an id. All vectors must have one length. With fewer than ``k`` candidates, all are
    returned. Rows that repeat with their id count as one candidate each. An empty table gives
    no rows.
    """
    usable = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector_col, lambda v: v != 0)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    table = store(vectors.filter(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(vector_col, lambda v: v.cast("double")).alias("vector"), is_query.alias("asks"))
        .withColumn("length", length), tag="vectors")
    n, asking, largest = table.agg(F.count("*"), F.count_if("asks"), F.max("length")).first()
    blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-(asking or 0) // BLOCK_QUERIES) or 1
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    rows = table.select("vec_id", "vector", deal(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asks = table.filter("asks").select("vec_id", "vector", deal(query_blocks).alias("query_block"), every(blocks).alias("block"))

    def search(queries: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or part.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(queries, part, k, largest)

    keys = ["block", "query_block"]
    found = asks.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
