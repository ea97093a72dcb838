"""Maintaining the article, link and in-degree tables from line files arriving as a stream.

Arriving lines are parsed with the batch rules (:mod:`graphyard.sources.ingest`) and aggregated by key in the
stream itself. So Spark's state store holds one row per key, and its checkpoint records together which files
have been read and what came of them: a restarted stream neither loses nor repeats a line. After each
micro-batch the whole table is written to a new folder, and readers get the last one that is complete. The
aggregates don't depend on the order of arrival: the smallest title of an article, the number of lines of a link.

State that outgrows the executors' memory needs the RocksDB state store, a setting of the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphyard.sources.ingest import article_reject_rule, link_reject_reason
from graphyard.sources.lines import parse_with_line

LINE_SCHEMA = "line string"
ARTICLES = "id string, rejected string, name string, lines long"
LINKS = "src string, dst string, rejected string, reason string, lines long"
VERSIONS = "batch long, folder string"


def line_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet tables of raw lines in ``folder`` whose names match ``pattern``, as a stream. A table
    is a file or, if the pattern has a wildcard, a folder of part files as well."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{pattern}")


def _start(table: DataFrame, table_dir: str, available_now: bool) -> StreamingQuery:
    """Write the aggregated stream ``table`` after every micro-batch."""
    versions = f"{table_dir}/versions"
    table.sparkSession.createDataFrame([], VERSIONS).write.mode("ignore").parquet(versions)

    def write(rows: DataFrame, batch: int) -> None:
        folder = f"{table_dir}/data/{batch}-{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        rows.sparkSession.createDataFrame([(batch, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(versions)

    writer = table.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", f"{table_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _latest(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    last = spark.read.schema(VERSIONS).parquet(f"{table_dir}/versions").orderBy(F.desc("batch"), "folder").first()
    return spark.read.schema(schema).parquet(last["folder"]) if last else spark.createDataFrame([], schema)


def start_article_stream(spark: SparkSession, source: str, table_dir: str, pattern: str = "*.parquet",
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ingesting article lines from ``source`` into the table at ``table_dir``."""
    bad = article_reject_rule()
    lines = parse_with_line(line_stream(spark, source, pattern, files_per_batch)).select(
        F.when(~bad, F.col("first")).alias("id"), F.when(bad, F.col("line")).alias("rejected"), F.when(~bad, F.col("second")).alias("name"))
    table = lines.groupBy("id", "rejected").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("lines"))
    return _start(table, table_dir, available_now)


def start_link_stream(spark: SparkSession, source: str, table_dir: str, pattern: str = "*.parquet",
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ingesting link lines from ``source`` into the table at ``table_dir``."""
    parsed = parse_with_line(line_stream(spark, source, pattern, files_per_batch)).withColumn("reason", link_reject_reason())
    good = F.col("reason").isNull()
    lines = parsed.select(F.when(good, F.col("first")).alias("src"), F.when(good, F.col("second")).alias("dst"),
                          F.when(~good, F.col("line")).alias("rejected"), "reason")
    return _start(lines.groupBy("src", "dst", "rejected", "reason").agg(F.count(F.lit(1)).alias("lines")), table_dir, available_now)


def article_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The article table so far: one row per id with its smallest title."""
    return _latest(spark, table_dir, ARTICLES).where("id IS NOT NULL").select("id", "name")


def link_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The link table so far: one row per (src, dst) with its number of lines."""
    return _latest(spark, table_dir, LINKS).where("reason IS NULL").select("src", "dst", "lines")


def in_degree_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running count of accepted link lines per target id."""
    return link_table(spark, table_dir).groupBy(F.col("dst").alias("id")).agg(F.sum("lines").alias("lines"))


def _each_line(rejects: DataFrame, *columns: str) -> DataFrame:
    once = rejects.withColumnRenamed("rejected", "line").select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "lines")))
    return once.select(*columns)


def link_stream_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines set aside so far with the reason, each as often as it came."""
    return _each_line(_latest(spark, table_dir, LINKS).where("reason IS NOT NULL"), "line", "reason")


def article_stream_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines set aside so far, each as often as it came."""
    return _each_line(_latest(spark, table_dir, ARTICLES).where("id IS NULL"), "line")


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an available-now stream has consumed everything, then surface errors. Raises
    :class:`TimeoutError` if it is still running after ``timeout_s`` seconds."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"the stream had not reached the end of its input after {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
