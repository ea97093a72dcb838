"""Token counts of the parts of a document.

Encoding the parts one by one would count other tokens than training sees, so the whole text is
encoded once. Each token covers a span of characters, and the spans are joined to the sections
by interval. A token that crosses a boundary belongs to the section that holds its first
character, so the counts of a text's sections add up to the count of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.llm.text import read
from graphyard.llm.tokens import Encoder, encoder, tokenizer_path


def token_starts(encode: Encoder, text: str) -> np.ndarray:
    """The position of the character in which each token begins."""
    ids = np.frombuffer(encode.encode(text), dtype="<u4")
    ends = np.cumsum(encode.token_bytes[ids])
    starts = ends - encode.token_bytes[ids]
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    if len(raw) == len(text):
        return starts
    return (np.cumsum((raw & 0xC0) != 0x80) - 1)[starts]


def attribute_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each line of each text: id, ``section`` (from 0), ``start`` and ``end`` in
    characters, ``n_tokens``. A NULL or empty text has one empty section without tokens."""
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(spec.value)
        for batch in batches:
            ids, sections, starts, ends, counts = [], [], [], [], []
            for doc, text in zip(batch["id"], batch["text"]):
                sizes = np.array([len(line) + 1 for line in text.split("\n")])
                end = np.cumsum(sizes)
                start = end - sizes
                at = np.searchsorted(start, token_starts(encode, text), side="right") - 1
                end[-1] -= 1
                ids += [doc] * len(sizes)
                sections.append(np.arange(len(sizes)))
                starts.append(start)
                ends.append(end)
                counts.append(np.bincount(at, minlength=len(sizes)))
            if ids:
                yield pd.DataFrame({"id": pd.Series(ids, dtype=batch["id"].dtype), "section": np.concatenate(sections), "start": np.concatenate(starts),
                                    "end": np.concatenate(ends), "n_tokens": np.concatenate(counts)})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(
        count, f"id {kind}, section int, start long, end long, n_tokens long").withColumnRenamed("id", id_col)


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many training tokens every line of every document makes up."""
    return attribute_tokens(read(spark, folder, "documents"), tokenizer_path())
