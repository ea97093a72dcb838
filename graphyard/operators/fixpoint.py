"""Monotone label propagation to a fixed point, the shared loop of the traversal algorithms.

Maximum and minimum spreading, breadth-first hop counts and Bellman-Ford costs and routes all
have the same shape. Every vertex holds a label (a value, a cost, a route); in each round the
vertices whose label changed in the round before offer an extended label along their
out-edges; each vertex keeps the best offer if it beats its label; the loop ends when nothing
changes. Only changed vertices send, so late rounds touch few edges.

A round is one join of the changed vertices with the edge index (both bucketed by vertex, so
neither is shuffled), one aggregation by destination (with map-side partial aggregation, so a
hub that receives a large share of all edges costs one row per task before the shuffle), and
one join of the per-destination offers with the state. Every round's labels are written as a
bucketed table under the checkpoint folder, which cuts the lineage and keeps them partitioned;
the count of changed labels comes out of that write.

A round that changes many labels writes the whole state. Once few change, the state stays as it is and a
round writes only the labels replaced since, until these have become many again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphyard.operators.edges import EdgeIndex
from graphyard.session import store, store_measured


FEW = 8  # only replaced labels are written while they are less than one in so many


class NegativeCycleError(RuntimeError):
    """A cycle of negative total weight is reachable, so cheapest costs are undefined."""


class NoConvergenceError(RuntimeError):
    """The loop still changed labels after its round limit."""


def current(base: DataFrame, recent: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``label`` of the state that ``base`` and the labels replaced since make up."""
    if recent is None:
        return base.select(*keys, "label")
    return (base.select(*keys, F.col("label").alias("old")).hint("merge").join(recent.select(*keys, F.col("label").alias("new")), keys, "full_outer")
            .select(*keys, F.coalesce("new", "old").alias("label")))


def propagate(index: EdgeIndex, state: DataFrame, extend: Callable[[], Column],
              order: str = "min", group: Sequence[str] = (), senders: DataFrame | None = None,
              max_rounds: int | None = None, alarm: Column | None = None,
              on_limit: type[Exception] = NoConvergenceError,
              limit_message: str = "labels still change after the round limit",
              rank: Callable[[Column], Column] = lambda label: label,
              inspect: Callable[[DataFrame], None] | None = None, max_iter: int | None = None,
              trace: list[DataFrame] | None = None) -> DataFrame:
    """Spread labels along the indexed edges until no label improves.

    ``state`` has the ``group`` columns, ``id`` and ``label``; a NULL label sends nothing and
    accepts any offer. ``senders`` are the rows that send in the first round (by default every
    row with a label). ``extend`` builds the offered label from the sender's ``label``, the
    edge columns and ``dst``. ``alarm``, a boolean over the new state (``id``, ``label``,
    ``changed``), aborts with :class:`NegativeCycleError` when any row sets it. Returns the
    final state: ``group``, ``id``, ``label``.

    An offer replaces a label only if its ``rank`` (by default the label itself) is better.
    ``inspect`` is called with the state after 8, 16, 32, ... rounds and may raise. ``max_iter``
    ends the loop after so many rounds with the labels found by then. ``trace`` receives the
    labels that each round has changed.
    """
    group = list(group)
    keys = group + ["id"]
    better = (lambda new, old: new < old) if order == "min" else (lambda new, old: new > old)
    merge = F.min if order == "min" else F.max

    on = [("id" if k == "src" else k) for k in index.keys]
    base = store(state.select(*keys, "label"), on, index.partitions, tag="labels", repartition=True)
    frontier = senders if senders is not None else base.where(F.col("label").isNotNull())
    frontier = frontier.select(*keys, "label")
    held = changing = base.count()  # rows of the base, and rows that the last round changed
    recent, replaced = None, 0  # the labels that differ from the base, and how many these are
    rounds = 0
    while max_iter is None or rounds < max_iter:
        if max_rounds is not None and rounds >= max_rounds:
            raise on_limit(limit_message)
        rounds += 1
        joined = index.join_sources(frontier, on=on)
        offers = (
            joined.select(*group, F.col("dst").alias("id"), extend().alias("offer"))
            .where(F.col("offer").isNotNull())
            .groupBy(*keys).agg(merge("offer").alias("offer"))
        )
        few = (replaced + changing) * FEW < held
        if few:
            touched = offers if recent is None else recent.select(*keys, F.col("label").alias("new")).hint("merge").join(offers, keys, "full_outer")
            merged = touched.join(base.select(*keys, F.col("label").alias("old")).hint("merge"), keys, "left")
            if recent is not None:
                merged = merged.withColumn("old", F.coalesce("new", "old"))
        else:
            merged = current(base, recent, keys).withColumnRenamed("label", "old").hint("merge").join(offers, keys, "full_outer")
        improved = F.col("offer").isNotNull() & (F.col("old").isNull() | better(rank(F.col("offer")), rank(F.col("old"))))
        if few:
            merged = merged.where(improved if recent is None else improved | F.col("new").isNotNull())
        labels = merged.select(*keys, F.when(improved, F.col("offer")).otherwise(F.col("old")).alias("label"), improved.alias("changed"))
        aggs = [F.count(F.when(F.col("changed"), 1)), F.count(F.lit(1))]
        if alarm is not None:
            aggs.append(F.count(F.when(F.col("changed") & alarm, 1)))
        labels, (changing, rows, *alarms) = store_measured(labels, aggs, on, index.partitions, tag="labels")
        if any(alarms):
            raise NegativeCycleError("a cycle of negative total weight is reachable")
        if few:
            recent, replaced = labels, rows
        else:
            base, held, recent, replaced = labels, rows, None, 0
        if not changing:
            break
        frontier = labels.where(F.col("changed")).select(*keys, "label")
        if trace is not None:
            trace.append(frontier)
        if inspect is not None and rounds >= 8 and rounds & (rounds - 1) == 0:
            inspect(current(base, recent, keys))
    return current(base, recent, keys)
