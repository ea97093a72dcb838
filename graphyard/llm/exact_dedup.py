"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed size. The distinct blocks are sorted and numbered, so a
block's number names its content. Adjacent names of a document are then paired, the distinct
pairs are numbered in the same way, and so on until each document has one name. Two documents
end with the same name at the same level exactly if their texts are equal: names come from
sorting the contents themselves, so there are no collisions.

A document finds the name of its blocks through a 128-bit fingerprint instead of the text, which
therefore is shuffled once. The fingerprint is checked to be different for all distinct blocks;
if it isn't, another seed is taken.

Everything here is DataFrame operations. Copies meet only as partial aggregates: each task hands
on one row per distinct block, pair or document name, however many copies it has read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.llm.text import lower_ascii, read
from graphyard.session import store

BLOCK_CHARS = 4096


def fingerprint(block: Column, seed: int) -> list[Column]:
    """Two 64-bit hashes of a block."""
    return [F.xxhash64(F.lit(2 * seed), block), F.xxhash64(F.lit(2 * seed + 1), block)]


def _blocks(text: Column, size: int) -> Column:
    return F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def _named(distinct: DataFrame, *order: str) -> DataFrame:
    """Sort the distinct contents and number them; the numbers depend on the contents alone."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = BLOCK_CHARS,
                     hashes: Callable[[Column, int], list[Column]] = fingerprint) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the largest id among the rows of equal
    text), ``group_size``, ``kept`` and ``text_sha256`` of the text as compared.

    Texts are compared whole, after lower-casing A-Z; a NULL text counts as empty, and empty
    texts are copies of each other. A NULL id is smaller than any other. Where rows repeat with
    their id, one of them is kept. Other columns of ``docs`` are not read. An empty table gives
    no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("text"))
    seed = 0
    while True:
        mark = lambda b, s=seed: F.struct(*[h.alias(n) for h, n in zip(hashes(b, s), "ab")])
        found = texts.select(F.explode(_blocks(F.col("text"), block_chars)).alias("block"))
        found = found.select(mark(F.col("block")).alias("mark"), "block").select("mark.*", "block").distinct()
        names = store(_named(found, "a", "b", "block").drop("block"), tag="block_names")
        if names.groupBy("a", "b").count().filter("count > 1").isEmpty():
            break
        seed += 1

    rows = store(texts.select(
        F.monotonically_increasing_id().alias("row"), "id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_chars), lambda b: mark(b)).alias("marks")), tag="block_marks")
    parts = rows.select("row", F.size("marks").alias("parts"), F.posexplode("marks").alias("pos", "mark"))
    level = store(parts.select("row", "parts", "pos", "mark.*").join(names, ["a", "b"])
                  .select("row", "parts", "pos", "name"), tag="named_blocks")

    done, depth = [], 0
    while True:
        done.append(level.filter("parts = 1").select("row", F.lit(depth).alias("depth"), "name"))
        rest = level.filter("parts > 1")
        if rest.isEmpty():
            break
        half = lambda odd: F.coalesce(F.max(F.when(F.col("pos") % 2 == odd, F.col("name"))), F.lit(-1))
        pairs = store(rest.groupBy("row", "parts", F.floor(F.col("pos") / 2).alias("half"))
                      .agg(half(0).alias("left"), half(1).alias("right")), tag="name_pairs")
        names = store(_named(pairs.select("left", "right").distinct(), "left", "right"), tag="pair_names")
        level = store(pairs.join(names, ["left", "right"]).select(
            "row", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), F.col("half").alias("pos"), "name"), tag="named_pairs")
        depth += 1

    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    named = store(rows.drop("marks").join(named, "row"), tag="named_texts")
    groups = store(named.groupBy("depth", "name").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")), tag="text_groups")
    return named.join(groups, ["depth", "name"]).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group of copies stays."""
    return duplicate_groups(read(spark, folder, "documents"))


# The same by comparing whole texts; `translate` lower-cases A-Z only.
DOCUMENT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
)
SELECT doc_id, max(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY text) AS kept, sha256(text) AS text_sha256
FROM t
"""
