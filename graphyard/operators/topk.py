"""Top-k selection and the top-k score sum used to tune PageRank.

Without groups, ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those reach the final merge, so no full sort happens. Per group,
a ``row_number() <= k`` filter lets Spark insert a partial group limit before the shuffle, so
each task also sends at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, score: str, k: int = 10, by: Sequence[str] = (),
          tie: Sequence[str] = ("id",)) -> DataFrame:
    """The ``k`` rows with the highest ``score`` (NULL scores last), overall or per ``by`` group.
    Ties are broken by the ``tie`` columns in ascending order."""
    order = [F.col(score).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tie]
    if not by:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn("_position", F.row_number().over(w))
            .where(F.col("_position") <= k).drop("_position"))


def top_k_sum(df: DataFrame, score: str, k: int = 10, by: Sequence[str] = (),
              tie: Sequence[str] = ("id",)) -> DataFrame:
    """The sum of the ``k`` largest scores, overall (one row) or per group, as ``score``.
    Which of several tied rows is taken does not change the sum."""
    top = top_k(df, score, k, by, tie)
    return top.groupBy(*by).agg(F.sum(score).alias("score"))
