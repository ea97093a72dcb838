"""Raw tab-separated vertex and edge lines.

An article (vertex) file has one ``id<TAB>title`` line per article and a link (edge) file one
``source<TAB>target`` line per link. Lines are taken exactly as they come: nothing is trimmed,
unquoted or cast, so ``'007'`` and ``'7'`` are different ids and spaces around an id are part of
it. Only one trailing carriage return (from a CRLF file) is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.functions.text import field, has_tab, strip_cr, tab_fields


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table of raw lines with one string column ``line``.

    ``fmt='parquet'`` reads a table that already has a ``line`` column; ``fmt='text'`` reads
    plain text files, one row per line.
    """
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", "line")
    return spark.read.parquet(path).select("line")


def _split(lines: DataFrame, first: str, second: str) -> DataFrame:
    fields = tab_fields(strip_cr(F.col("line")))
    return lines.select(field(fields, 0).alias(first), field(fields, 1).alias(second))


def read_vertices(lines: DataFrame) -> DataFrame:
    """``id, name`` from vertex lines: one row per line, blank and repeated lines included.

    ``id`` is the text before the first tab (the whole line without one); ``name`` the text
    between the first and second tab, NULL when the line has no tab.
    """
    return _split(lines, "id", "name")


def read_edges(lines: DataFrame) -> DataFrame:
    """``src, dst`` from edge lines, keeping duplicates; further fields are ignored."""
    return _split(lines, "src", "dst")


def parse_with_line(lines: DataFrame) -> DataFrame:
    """Each raw line with its cleaned first two fields and whether it had a tab at all."""
    clean = strip_cr(F.col("line"))
    fields = tab_fields(clean)
    return lines.select(
        "line",
        field(fields, 0).alias("first"),
        field(fields, 1).alias("second"),
        has_tab(clean).alias("tabbed"),
    )
