"""Document quality by gradient-boosted trees over statistics of the text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.llm.boosting import Trees
from graphyard.llm.boosting import fit as fit_trees
from graphyard.llm.text import fold, labelled_sample, read
from graphyard.session import store

LABELLED_ROWS = 40_000  # labelled documents to learn from, at most
STATISTICS = (
    "log_words", "word_chars", "distinct_words", "top_word", "repeated_next", "capital_bytes",
    "digit_bytes", "space_bytes", "other_bytes", "bars", "exclamations", "symbols", "sentence_ends",
    "commas", "log_lines", "repeated_lines", "line_words", "symbol_words", "long_words",
)


def statistics(text: str | None) -> tuple[float, ...]:
    """The ``STATISTICS`` of a text, mostly as shares of its words, lines or bytes."""
    text = text or ""
    raw, words, lines = text.encode("utf-8", "replace"), text.split(), text.split("\n")
    byte = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    size, n = max(len(raw), 1), max(len(words), 1)
    seen = Counter(words)
    ends = Counter(w[-1] for w in words)
    count = lambda chars: int(byte[list(chars)].sum())
    return (
        math.log1p(len(words)), len(text) / n, len(seen) / n, max(seen.values(), default=0) / n,
        sum(map(str.__eq__, words, words[1:])) / n, int(byte[65:91].sum()) / size, int(byte[48:58].sum()) / size,
        count(b" \n\t\r") / size, int(byte[128:].sum()) / size, count(b"|") / n, count(b"!") / n,
        count(b"#$%&*@^~<>{}[]\\/=+_") / n, count(b".?") / n, count(b",") / n,
        math.log1p(len(lines)), 1 - len(set(lines)) / len(lines), len(words) / len(lines),
        sum(ends[c] for c in "!#$%&*@^~|") / n, sum(len(w) > 20 for w in seen) / n,
    )


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], dtype=float).reshape(-1, len(STATISTICS))


def fit(docs: DataFrame, labels: DataFrame, learns: Column | None = None) -> Trees:
    """Learn the ``quality`` label from at most ``LABELLED_ROWS`` documents where ``learns`` holds.
    Without labels, every document gets a probability near 0."""
    sample = store(labelled_sample(labels, "quality", F.lit(True) if learns is None else learns, LABELLED_ROWS), tag="quality_labels")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "x": list(_table(batch["text"]))})

    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInPandas(
        measure, "doc_id long, label int, x array<double>").toPandas()
    order = known["doc_id"].argsort(kind="stable")  # the same trees in every run
    x = np.array([*known["x"]], dtype=float).reshape(-1, len(STATISTICS))
    return fit_trees(x[order], known["label"].to_numpy(float)[order])


def quality(text: Column, trees: Trees, spark: SparkSession) -> Column:
    """The probability that a text has quality label 1; NULL counts as an empty text."""
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probability(_table(texts)))

    return rate(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality. Labels of every third fold are held out to measure accuracy."""
    docs, held_out = read(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    trees = fit(docs, read(spark, folder, "labels"), ~held_out)
    rated = docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), trees, spark).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
