"""Masked pseudo-likelihood of documents under a window network.

The network sees the two words on either side of a position and predicts the word between them.
A document's score is the sum of the log-probabilities of all its words, each given both sides.

* The network knows the most frequent words of all documents; to it, the others share buckets by
  hash. Their own counts come from the table of all words, which is joined to the documents' rare
  words, so each word has a probability of its own.
* Words are grouped in classes of about equal mass. The network predicts the class, and the word's
  share of its class, counted over all documents, does the rest. So a position costs little.
* Every partition trains a copy of the network on all positions of its own documents. The copies
  are averaged, weighted by their examples, in groups of bounded size. That repeats from the average.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.llm.text import read
from graphyard.session import store

VOCABULARY, BUCKETS, CLASSES = 8192, 256, 64
SIDE, EMBEDDED, HIDDEN = 2, 12, 32  # words on each side, numbers for each, hidden units
ROUNDS, BATCH, RATE = 1, 256, 0.08
PART = 16_384  # numbers of a network that are averaged together
_WORDS = re.compile(r"\w+|[^\w\s]+")
_FLUSH = 300_000
_MIXED = 500_000  # positions that a task holds and trains in random order


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


class Numbers(dict):
    """Numbers of the known words; other words get a bucket, which is remembered up to a limit."""

    def __init__(self, known: dict[str, int]):
        super().__init__(known)
        self.first, self.most = len(known) + 1, len(known) + _FLUSH

    def __missing__(self, word: str) -> int:
        number = self.first + zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS
        if len(self) < self.most:
            self[word] = number
        return number

    def __reduce__(self) -> tuple:
        return Numbers, ({w: n for w, n in self.items() if n < self.first},)


@dataclass
class Vocabulary:
    """Numbers for words, from 1; classes and log shares of their class by number. For a bucket,
    the share is that of a word that occurs once."""

    number: Numbers
    of_class: np.ndarray
    share: np.ndarray

    def encode(self, words: list[str]) -> np.ndarray:
        return np.array(list(map(self.number.__getitem__, words)), dtype=np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word stands in ``docs``: ``word``, ``n``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text))
                if len(seen) >= _FLUSH:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"])

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Number the most frequent words and group them, and the buckets of the rest, in classes."""
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    rest = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(r.word,) for r in top], "word string")), "word", "left_anti")
    bucket = {r.bucket: r.n for r in rest.groupBy((F.crc32("word") % BUCKETS).alias("bucket")).agg(F.sum("n").alias("n")).collect()}
    mass = np.array([0.0, *(r.n for r in top), *(bucket.get(b, 0) for b in range(BUCKETS))]) + 0.5
    order = np.argsort(-mass, kind="stable")
    of_class = np.empty(len(mass), dtype=np.int64)
    of_class[order] = np.minimum((np.cumsum(mass[order]) - mass[order]) / mass.sum() * CLASSES, CLASSES - 1).astype(np.int64)
    count = np.where(np.arange(len(mass)) <= len(top), mass, 1.0)
    return Vocabulary(Numbers({r.word: i for i, r in enumerate(top, 1)}), of_class, np.log(count / np.bincount(of_class, weights=mass, minlength=CLASSES)[of_class]))


@dataclass
class Model:
    """What is learned from documents: the vocabulary, the network's numbers and the counts of all
    words (``word``, ``n``), a table that grows with the documents."""

    vocabulary: Vocabulary
    numbers: np.ndarray
    counts: DataFrame


class Network:
    """Embeddings, a hidden layer and class scores, as views of one array of numbers."""

    def __init__(self, words: int, numbers: np.ndarray | None = None):
        shapes = [(words, EMBEDDED), (2 * SIDE * EMBEDDED, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,)]
        sizes = [int(np.prod(s)) for s in shapes]
        if numbers is None:
            rng = np.random.default_rng(5)
            scale = [0.1, 1 / np.sqrt(shapes[1][0]), 0.0, 0.1, 0.0]
            numbers = np.concatenate([rng.standard_normal(n) * s for n, s in zip(sizes, scale)])
        self.numbers = np.array(numbers, dtype=np.float32)
        self.parts = [p.reshape(s) for p, s in zip(np.split(self.numbers, np.cumsum(sizes)[:-1]), shapes)]

    def log_classes(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embedded input, hidden layer and log-probabilities of the classes."""
        embed, into, bias, out, base = self.parts
        x = embed[around].reshape(len(around), -1)
        hidden = np.tanh(x @ into + bias)
        scores = hidden @ out + base
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return x, hidden, scores

    def train(self, around: np.ndarray, classes: np.ndarray, squares: np.ndarray) -> None:
        """One step of Adagrad on a batch; ``squares`` holds the sums of squared slopes."""
        embed, into, bias, out, base = self.parts
        x, hidden, scores = self.log_classes(around)
        error = np.exp(scores)
        error[np.arange(len(classes)), classes] -= 1
        error /= len(classes)
        back = (error @ out.T) * (1 - hidden**2)
        # Only the words at hand have a slope, so only their rows of the embeddings change.
        flat = around.reshape(-1)
        order = np.argsort(flat, kind="stable")
        ranked = flat[order]
        first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        slope = np.add.reduceat((back @ into.T).reshape(-1, EMBEDDED)[order], first)
        rows, seen = ranked[first], squares[:embed.size].reshape(embed.shape)
        seen[rows] += slope**2
        embed[rows] -= RATE * slope / np.sqrt(seen[rows] + 1e-8)
        slope = np.concatenate([(x.T @ back).reshape(-1), back.sum(axis=0), (hidden.T @ error).reshape(-1), error.sum(axis=0)])
        squares[embed.size:] += slope**2
        self.numbers[embed.size:] -= RATE * slope / np.sqrt(squares[embed.size:] + 1e-8)


def windows(ids: np.ndarray) -> np.ndarray:
    """The numbers of the words around each position; 0 beyond the ends."""
    padded = np.pad(ids, SIDE)
    return np.stack([padded[i:i + len(ids)] for i in range(2 * SIDE + 1) if i != SIDE], axis=1)


def _averaged(copies: DataFrame) -> np.ndarray:
    """The average of the networks that the partitions have trained, weighted by their examples."""
    def average(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, dtype=np.float32).astype(float) * n for v, n in zip(pdf["numbers"], pdf["examples"]))
        n = int(pdf["examples"].sum())
        return pd.DataFrame({"part": pdf["part"][:1], "member": pdf["member"][:1] // 64, "examples": [n], "numbers": [(total / max(n, 1)).astype(np.float32).tobytes()]})

    shape = "part int, member int, examples long, numbers binary"
    while True:
        copies = store(copies.groupBy("part", F.floor(F.col("member") / 64)).applyInPandas(lambda pdf: average(pdf), shape), tag="networks")
        if (copies.agg(F.max("member")).first()[0] or 0) == 0:
            break
    return np.concatenate([np.frombuffer(r.numbers, dtype=np.float32) for r in copies.orderBy("part").collect()])


def fit(docs: DataFrame) -> Model:
    """Learn the vocabulary and the network from all ``docs`` (``text``)."""
    spark = docs.sparkSession
    counts = store(count_words(docs), tag="word_counts")
    vocabulary = build_vocabulary(counts)
    known, network = spark.sparkContext.broadcast(vocabulary), Network(len(vocabulary.of_class))
    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast(network.numbers)

        def learn(batches: Iterator[pd.DataFrame], turn: int = turn, start: Broadcast = start) -> Iterator[pd.DataFrame]:
            words, examples, member = known.value, 0, 0
            own = Network(len(words.of_class), start.value)
            squares = np.full_like(own.numbers, 1e-4)
            around, targets, held = [], [], 0

            def train() -> None:
                x, y = np.concatenate(around), np.concatenate(targets)
                order = np.random.default_rng(turn).permutation(len(y))
                for i in range(0, len(y), BATCH):
                    own.train(x[order[i:i + BATCH]], y[order[i:i + BATCH]], squares)
                around.clear()
                targets.clear()

            for batch in batches:
                member = int(batch["member"].iloc[0]) if len(batch) else member
                for text in batch["text"]:
                    ids = words.encode(words_of(text))
                    around.append(windows(ids))
                    targets.append(words.of_class[ids])
                    held, examples = held + len(ids), examples + len(ids)
                    if held >= _MIXED:
                        train()
                        held = 0
            if held:
                train()
            if examples:
                parts = [own.numbers[i:i + PART].tobytes() for i in range(0, len(own.numbers), PART)]
                yield pd.DataFrame({"part": range(len(parts)), "member": member, "examples": examples, "numbers": parts})

        copies = docs.select("text", F.spark_partition_id().alias("member")).mapInPandas(learn, "part int, member int, examples long, numbers binary")
        averaged = _averaged(copies) if not docs.isEmpty() else network.numbers
        network = Network(len(vocabulary.of_class), averaged if len(averaged) else network.numbers)
    return Model(vocabulary, network.numbers, counts)


def pseudo_likelihood(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs`` its id, ``n_words`` and ``log_likelihood``, the sum over its words.
    Both are 0 for NULL, empty and word-less texts. A word that the model has never met counts
    as half an occurrence."""
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.numbers))

    @F.pandas_udf("n_words long, known double, rare array<string>")
    def rate(texts: pd.Series) -> pd.DataFrame:
        words, numbers = shared.value
        network, out = Network(len(words.of_class), numbers), []
        for text in texts:
            found = words_of(text)
            ids, total = words.encode(found), 0.0
            around = windows(ids)
            for i in range(0, len(ids), 4096):
                target = ids[i:i + 4096]
                scores = network.log_classes(around[i:i + 4096])[2]
                total += float(scores[np.arange(len(target)), words.of_class[target]].sum(dtype=float) + words.share[target].sum())
            out.append((len(ids), total, [found[i] for i in np.flatnonzero(ids >= words.number.first)]))
        return pd.DataFrame(out, columns=["n_words", "known", "rare"])

    # Ids may repeat or be NULL, so rows are told apart by a number, which is stored to stay the same.
    rated = store(docs.select(F.col(id_col).alias("id"), rate(F.col(text_col)).alias("rated")).select(
        "id", "rated.*", F.monotonically_increasing_id().alias("row")), tag="rated")
    count = F.coalesce(F.col("n").cast("double"), F.lit(0.5))
    # The logarithm of a single occurrence is 0, so such words needn't travel back to their rows.
    rare = rated.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left").filter(count != 1)
    own = rare.groupBy("row").agg(F.sum(F.log(count)).alias("own"))
    return rated.drop("rare").join(own, "row", "left").select(
        F.col("id").alias(id_col), "n_words", (F.col("known") + F.coalesce("own", F.lit(0.0))).alias("log_likelihood"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's words fit what stands around them, by a model of all documents."""
    docs = read(spark, folder, "documents")
    return pseudo_likelihood(docs, fit(docs)).withColumn("per_word", F.col("log_likelihood") / F.greatest("n_words", F.lit(1)))
