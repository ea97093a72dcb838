"""Column helpers for document text shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def fold(doc_id: Column, folds: int) -> Column:
    """The cross-validation fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(labels: DataFrame, label: str, learns: Column, limit: int) -> DataFrame:
    """At most ``limit`` labelled ids with their ``label`` (0 or 1) among the rows where ``learns``
    holds: the ones with the smallest hashes, so the choice is random and repeatable. Rows
    without an id or label are passed over; of an id that repeats, the largest label counts."""
    known = labels.filter(learns & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    return (known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
