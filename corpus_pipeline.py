"""Turn raw documents into packed training sequences.

Each stage works on what the one before has kept, as a stored table:

1. ``quality``: documents that the quality classifier rejects go.
2. ``toxicity``: documents that the toxicity classifier rejects go.
3. ``exact_copies``: of documents with equal text, the one with the largest id stays.
4. ``near_copies``: of documents that share 80 % of their runs of five words, the one with the
   smallest id stays.
5. ``packing``: the rest is encoded and packed into sequences of 1024 tokens.

All stages but the last return the columns of ``documents``. They tell documents apart by
``doc_id``: of rows that repeat it with the same text, the two deduplicating stages keep one. Documents without
words, with a NULL text or without an id pass the filters as their scores say.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.llm import exact_dedup, packing, quality, similar, toxicity
from graphyard.llm.text import read
from graphyard.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents to which the classifier gives at least an even chance of good quality."""
    trees = quality.fit(docs, read(spark, sf_dir, "labels"))
    return docs.filter(quality.quality(F.col("text"), trees, spark) >= 0.5)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents to which the classifier gives less than an even chance of being toxic."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), model, spark)["score"] < 0.5)


def _kept(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of the ``ids``; of equal rows, one."""
    kept = docs.join(ids.select(F.col("doc_id").alias("_kept")).distinct(), F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    repeated = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _kept(docs, exact_dedup.duplicate_groups(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return _kept(docs, similar.similar_documents(docs).filter("doc_id <=> component_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and where they lie in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [("quality", keep_good), ("toxicity", keep_clean), ("exact_copies", drop_copies), ("near_copies", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; each one's result is stored."""
    docs, out = read(spark, sf_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
