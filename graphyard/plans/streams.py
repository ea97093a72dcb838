"""Streaming ingestion jobs over a folder of stored line tables.

Each job streams one table of the folder to the end (an available-now trigger), then returns
the maintained table. The pattern with a wildcard finds a table stored as one file or as a folder. Running it again with the same ``out_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphyard.session import output_dir
from graphyard.streaming import ingest


def article_stream_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The article table maintained from a stream of article lines."""
    out = output_dir(spark, "article_stream_ingest", out_dir)
    q = ingest.start_article_stream(spark, folder, out, pattern="article_lines.parque[t]")
    ingest.run_to_end(q)
    return ingest.article_table(spark, out)


def link_stream_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The link table (lines per pair) maintained from a stream of link lines."""
    out = output_dir(spark, "link_stream_ingest", out_dir)
    q = ingest.start_link_stream(spark, folder, out, pattern="link_lines.parque[t]")
    ingest.run_to_end(q)
    return ingest.link_table(spark, out)


def streaming_in_degrees(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Running count of link lines per target id, maintained from a stream of link lines."""
    out = output_dir(spark, "streaming_in_degrees", out_dir)
    q = ingest.start_link_stream(spark, folder, out, pattern="link_lines.parque[t]")
    ingest.run_to_end(q)
    return ingest.in_degree_table(spark, out)
