"""Attaching vertex labels to traversal results and rendering them as report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_vertices(df: DataFrame, labels: DataFrame, id_col: str = "id",
                   label_col: str = "label") -> DataFrame:
    """``df`` plus ``label``, looked up by id; an unknown id gives NULL. ``labels`` must have
    one row per id."""
    lookup = labels.select(F.col("id").alias(id_col), F.col(label_col).alias("label"))
    return df.join(lookup, id_col, "left")


def label_paths(paths: DataFrame, labels: DataFrame, label_col: str = "label") -> DataFrame:
    """``paths`` (``id, path``) plus ``path_labels``: the label of each path element, in order,
    NULL for an unknown or NULL label; an empty path gives an empty list.

    Path elements are exploded with their positions, labelled by an equi-join and folded back
    per vertex, so labels never need to fit in memory anywhere.
    """
    elements = paths.select("id", F.posexplode("path").alias("pos", "element"))
    lookup = labels.select(F.col("id").alias("element"), F.col(label_col).alias("_label"))
    folded = (elements.join(lookup, "element", "left")
              .groupBy("id")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "_label"))).alias("_parts"))
              .select("id", F.transform("_parts", lambda p: p["_label"]).alias("path_labels")))
    return (paths.join(folded, "id", "left")
            .withColumn("path_labels",
                        F.coalesce("path_labels", F.array().cast("array<string>"))))


def _source_label(labels: DataFrame, source, label_col: str) -> str | None:
    rows = labels.where(F.col("id") == F.lit(source)).select(label_col).limit(1).collect()
    return rows[0][0] if rows else None


def cost_lines(costs: DataFrame, labels: DataFrame, source, label_col: str = "label") -> DataFrame:
    """``id, line``: 'Minimum cost to get from S to L is C', C being 'unreachable' for a NULL
    cost and a NULL label printing as 'null'."""
    s = _source_label(labels, source, label_col)
    c = F.coalesce(F.col("cost").cast("string"), F.lit("unreachable"))
    return (label_vertices(costs, labels, label_col=label_col)
            .select("id", F.format_string("Minimum cost to get from %s to %s is %s",
                                          F.lit(s).cast("string"), F.col("label"), c).alias("line")))


def path_lines(paths: DataFrame, labels: DataFrame, source, label_col: str = "label") -> DataFrame:
    """``id, line``: 'Minimum cost to get from S to L is [P] with cost C', P the route's labels
    joined by ', '."""
    s = _source_label(labels, source, label_col)
    labelled = label_vertices(label_paths(paths, labels, label_col), labels, label_col=label_col)
    c = F.coalesce(F.col("cost").cast("string"), F.lit("unreachable"))
    route = F.array_join("path_labels", ", ", "null")
    return labelled.select(
        "id", F.format_string("Minimum cost to get from %s to %s is [%s] with cost %s",
                              F.lit(s).cast("string"), F.col("label"), route, c).alias("line"))
