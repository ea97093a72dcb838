"""Turning raw line files into clean article and link tables, setting bad lines aside.

Batch and streaming ingestion share these definitions, so a table maintained from a stream
ends up equal to the one built in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphyard.sources.lines import parse_with_line


def article_reject_rule() -> Column:
    """True for a parsed article line that names no article: its id field is empty."""
    return F.col("first") == ""


def link_reject_reason() -> Column:
    """Why a parsed link line cannot form a link, NULL when it can."""
    return (F.when(~F.col("tabbed"), F.lit("one_field"))
            .when((F.col("first") == "") | (F.col("second") == ""), F.lit("empty_id")))


def split_articles(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted ``id, name`` rows (one per line) and rejected raw ``line`` rows."""
    parsed = parse_with_line(lines)
    accepted = parsed.where(~article_reject_rule()).select(
        F.col("first").alias("id"), F.col("second").alias("name"))
    rejects = parsed.where(article_reject_rule()).select("line")
    return accepted, rejects


def split_links(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted ``src, dst`` rows (one per line) and rejected ``line, reason`` rows."""
    parsed = parse_with_line(lines).withColumn("reason", link_reject_reason())
    accepted = parsed.where(F.col("reason").isNull()).select(
        F.col("first").alias("src"), F.col("second").alias("dst"))
    rejects = parsed.where(F.col("reason").isNotNull()).select("line", "reason")
    return accepted, rejects


def dedupe_articles(accepted: DataFrame) -> DataFrame:
    """One row per id; the name is the smallest non-NULL name by code point.

    ``min`` ignores NULLs and compares strings as UTF-8 bytes, which orders them by code point.
    The aggregation is partial per task, so an id listed many times costs one row per task.
    """
    return accepted.groupBy("id").agg(F.min("name").alias("name"))


def count_links(accepted: DataFrame) -> DataFrame:
    """One row per distinct ``(src, dst)`` with the number of lines giving it."""
    return accepted.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("lines"))


def ingest_articles(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean article table and the quarantined lines."""
    accepted, rejects = split_articles(lines)
    return dedupe_articles(accepted), rejects


def ingest_links(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The link table with line counts and the quarantined lines with reasons."""
    accepted, rejects = split_links(lines)
    return count_links(accepted), rejects
