"""Rows in a global order: dense numbers, running totals and list ranking.

None of this needs all rows, or all rows of a key, in one task. Sorting is by range, running totals are
taken in blocks of bounded size, and a linked list is contracted block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphyard.session import store

BLOCK = 4096


def numbered(rows: DataFrame, order: Sequence[str], name: str = "at") -> DataFrame:
    """``rows``, stored, with their place from 0 in the order of the columns ``order``, NULLs first; without
    any, in the order in which they come.

    Only the number of rows of each partition reaches the driver.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order) if order else rows
    kept = store(ordered.withColumn("_row", F.monotonically_increasing_id()), tag="numbered")
    part = F.shiftright("_row", 33)  # a row's number holds its partition above the lower 33 bits
    sizes = sorted(tuple(r) for r in kept.groupBy(part.alias("part")).agg(F.count("*")).collect())
    shifts, before = [], 0
    for p, n in sizes:
        shifts.append((p, before - (p << 33)))
        before += n
    shifts = spark.createDataFrame(shifts, "_part long, _shift long")
    return (kept.withColumn("_part", part).join(F.broadcast(shifts), "_part")
            .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias(name)))


def positions(rows: DataFrame, key: str, order: Sequence[str], name: str = "position") -> DataFrame:
    """``rows`` with their place from 0 among those of the same ``key``, in the order of ``order``."""
    placed = numbered(rows, [key, *order], "_at")
    first = store(placed.groupBy(key).agg(F.min("_at").alias("_first")), tag="first_rows")
    return placed.join(first, key).select(*rows.columns, (F.col("_at") - F.col("_first")).alias(name))


def running(rows: DataFrame, at: str, totals: dict[str, str], size: int, keys: Sequence[str] = (),
            total: Callable[[str], Column] = F.sum, add: Callable[[Column, Column], Column] = lambda a, b: a + b,
            block: int = BLOCK) -> DataFrame:
    """``rows`` with running totals, each row's own value included.

    ``totals`` maps new columns to the columns they add up in the order of ``at``, a number from 0 to
    below ``size`` that is unique among the rows of ``keys``. Totals are taken within blocks of ``at``, then
    over the blocks in the same way. ``total`` and ``add`` may be any associative aggregate with its operator.
    """
    part = f"{at}_block"
    within = Window.partitionBy(*keys, part).orderBy(at)
    out = rows.withColumn(part, F.expr(f"{at} div {block}"))
    if size <= block:
        return out.withColumns({new: total(old).over(within) for new, old in totals.items()}).drop(part)
    blocks = store(out.groupBy(*keys, part).agg(*[total(old).alias(f"{new}_own") for new, old in totals.items()]), tag="block_totals")
    before = running(blocks, part, {f"{new}_before": f"{new}_own" for new in totals}, -(-size // block), keys, total, add, block)
    before = store(before.select(*keys, (F.col(part) + 1).alias(part), *[f"{new}_before" for new in totals]), tag="block_totals")
    summed = out.withColumns({new: total(old).over(within) for new, old in totals.items()}).join(before, [*keys, part], "left")
    both = {new: F.when(F.col(f"{new}_before").isNull(), F.col(new)).otherwise(add(F.col(new), F.col(f"{new}_before"))) for new in totals}
    return summed.withColumns(both).drop(part, *[f"{new}_before" for new in totals])


def _contract(part: pd.DataFrame) -> pd.DataFrame:
    """Join the runs of links within one block; see :func:`list_positions`."""
    ids, after, length = (part[c].to_numpy() for c in ("id", "next", "length"))
    order = np.argsort(ids)
    found = order[np.minimum(np.searchsorted(ids, after, sorter=order), len(ids) - 1)]
    inside = ids[found] == after
    rows = np.arange(len(ids))
    first, before = rows.copy(), np.zeros(len(ids), dtype=np.int64)
    first[found[inside]], before[found[inside]] = rows[inside], length[inside]
    while (first[first] != first).any():
        before, first = before + before[first], first[first]
    ends = np.full(len(ids), -1)
    ends[first[~inside]] = rows[~inside]  # where each run leaves the block
    is_first = first == rows
    return pd.DataFrame({"id": ids, "first": ids[first], "before": before,
                         "next": np.where(is_first, after[ends], -1), "length": np.where(is_first, before[ends] + length[ends], 0)})


def _jumped(links: DataFrame) -> DataFrame:
    """Positions by pointer jumping: every round doubles the reach of all links."""
    while not links.filter("next >= 0").isEmpty():
        onward = links.select(F.col("id").alias("next"), F.col("next").alias("_next"), F.col("length").alias("_length"))
        links = store(links.join(onward, "next", "left").select(
            "id", F.coalesce("_next", F.lit(-1)).alias("next"), (F.col("length") + F.coalesce("_length", F.lit(0))).alias("length")), tag="jumps")
    whole = links.agg(F.max("length")).first()[0]
    return links.select("id", (F.lit(whole) - F.col("length")).alias("position"))


def list_positions(links: DataFrame, block: int = 2 * BLOCK) -> DataFrame:
    """``id, position``: the place from 0 of each element of a linked list.

    ``links`` has ``id``, the numbers from 0 on without gaps, ``next`` (-1 at the end) and ``length``, the step
    to the next element. Elements are taken in blocks of neighbouring ids. In each block, runs of elements
    that follow one another shrink to their first element, and the list of these is ranked in the same way.
    Where ids say little about the order, runs are short; then the rest is ranked by pointer jumping.
    """
    runs = store(links.groupBy(F.floor(F.col("id") / block)).applyInPandas(
        _contract, "id long, first long, before long, next long, length long"), tag="list_runs")
    n, left = runs.agg(F.count("*"), F.count_if(F.col("id") == F.col("first"))).first()
    firsts = runs.filter("id = first").select("id", "next", "length")
    if left <= 1:
        return runs.select("id", F.col("before").alias("position"))
    if left > n // 2:
        found = _jumped(firsts)
    else:
        names = store(numbered(firsts, ["id"], "name"), tag="list_names")
        onward = names.select(F.col("id").alias("next"), F.col("name").alias("_next"))
        shorter = names.join(onward, "next", "left").select(F.col("name").alias("id"), F.coalesce("_next", F.lit(-1)).alias("next"), "length")
        found = list_positions(shorter, block).withColumnRenamed("id", "name").join(names, "name").select("id", "position")
    found = store(found.withColumnRenamed("id", "first"), tag="list_positions")
    return runs.join(found, "first").select("id", (F.col("position") + F.col("before")).alias("position"))
