"""Toxic passages by maximum-scoring segments.

1. Every word gets the log-odds of standing in a toxic rather than a clean document, with a
   Dirichlet prior in proportion to its frequency in all documents. Words whose log-odds are
   not significant count as background, and weak ones against a passage.
2. A text is a sequence of such scores, with a small cost for each word. One linear scan finds
   all its maximal segments: the passages whose score can't be raised by growing or cutting them.
3. The best segment of a clean text follows an extreme-value distribution that depends on the
   text's length. A segment is significant if clean texts of that length rarely reach its score.
4. The document's best segment in that scale and its number of significant ones give the
   probability of the toxic label, by a logistic fit.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.llm.text import fold, labelled_sample, read
from graphyard.session import store

LABELLED_ROWS = 40_000  # labelled documents to learn from, at most
PRIOR_DOCS = 50.0  # weight of the prior, in documents
SURE = 2.5  # standard errors from which log-odds count
WORD_COST = 0.05
LEAST_ODDS = 2.0  # log-odds from which a word speaks for toxicity, so that common traits of a text don't add up
NO_PASSAGE = -10.0  # surprise of a text without any toxic passage
SIGNIFICANT = 0.01  # chance that a clean text of the same length has such a segment
_WORDS = re.compile(r"\w+")
_FLUSH = 300_000


def segments(scores: list[float], places: list[int], cost: float = WORD_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)``, in order, of a sequence that has
    ``scores`` at ``places`` and ``-cost`` for every place in between. Takes linear time."""
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum at the end
    total, before = 0.0, -1
    for place, score in zip(places, scores):
        total -= cost * (place - before - 1)
        before = place
        left, total = total, total + score
        if score <= 0:
            continue
        first = place
        held = (first, place, left, total)
        while True:
            j = len(found) - 1
            passed = []
            while j >= 0 and found[j][2] >= held[2]:
                passed.append(found.pop())
                j -= 1
            if j < 0 or found[j][3] >= held[3]:
                found.extend(reversed(passed))
                found.append(held)
                break
            other = found.pop()
            held = (other[0], held[1], other[2], held[3])
    return [(a, b, end - start) for a, b, start, end in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the extreme-value distribution of clean texts and the logistic weights."""

    words: dict[str, float]
    scale: float = 1.0
    log_k: float = 0.0
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words and the maximal segments, in words."""
        words = _WORDS.findall((text or "").lower())
        known = [(i, s) for i, s in enumerate(map(self.words.get, words)) if s is not None]
        return len(words), segments([s for _, s in known], [i for i, _ in known])

    def surprise(self, score: float, length: int) -> float:
        """Minus the logarithm of how many such segments clean texts of ``length`` words have."""
        if score <= 0:
            return NO_PASSAGE
        return self.scale * score - self.log_k - math.log(max(length, 1))

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The surprise of the best segment, and the significant ones."""
        length, found = self.passages(text)
        best = max((s for *_, s in found), default=0.0)
        least = -math.log(-math.log1p(-SIGNIFICANT))
        return self.surprise(best, length), [x for x in found if self.surprise(x[2], length) >= least]

    def probability(self, surprise: np.ndarray, passages: np.ndarray) -> np.ndarray:
        a, b, c = self.weights
        return 1 / (1 + np.exp(-np.clip(a + b * np.clip(surprise, NO_PASSAGE, -NO_PASSAGE) + c * np.log1p(passages), -30, 30)))


def _word_counts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """For every word the number of documents, toxic and clean labelled documents that hold it."""
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select("text", F.coalesce("label", F.lit(-1)).alias("label"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {-1: Counter(), 0: Counter(), 1: Counter()}

        def counted() -> pd.DataFrame:
            rows = [(w, n, label) for label, words in seen.items() for w, n in words.items()]
            for words in seen.values():
                words.clear()
            return pd.DataFrame(rows, columns=["word", "n", "label"])

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update({*_WORDS.findall((text or "").lower()), ""})
                if sum(map(len, seen.values())) >= _FLUSH:
                    yield counted()
        yield counted()

    n = F.col("n")
    return labelled.mapInPandas(count, "word string, n long, label int").groupBy("word").agg(
        F.sum(n).alias("docs"), F.sum(F.when(F.col("label") == 1, n).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, n).otherwise(0)).alias("clean"))


def _word_scores(counts: DataFrame) -> dict[str, float]:
    """The log-odds of the surest words. The empty word stands in every document."""
    total = counts.filter("word = ''").first()
    if total is None or not total.toxic or not total.clean:
        return {}
    prior = F.lit(PRIOR_DOCS) * F.col("docs") / total.docs
    odds = lambda n, of: F.log((n + prior) / (of + PRIOR_DOCS - n - prior + 1e-9))
    scored = counts.filter("word != '' and toxic + clean > 0").select(
        "word", (odds(F.col("toxic"), total.toxic) - odds(F.col("clean"), total.clean)).alias("odds"),
        F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("error"))
    sure = scored.filter(F.abs("odds") > SURE * F.col("error"))
    # A word is only sure when several labelled documents hold it, so the sample bounds their number.
    return {r.word: r.odds - LEAST_ODDS for r in sure.select("word", "odds").collect()}


def fit(docs: DataFrame, labels: DataFrame, learns: Column | None = None) -> ToxicityModel:
    """Learn from the ``toxic`` labels of at most ``LABELLED_ROWS`` documents where ``learns``
    holds, and from the word frequencies of all ``docs``. Without labels of both kinds, every
    document gets the probability 0.
    """
    sample = store(labelled_sample(labels, "toxic", F.lit(True) if learns is None else learns, LABELLED_ROWS), tag="toxic_labels")
    model = ToxicityModel(_word_scores(store(_word_counts(docs, sample), tag="word_counts")))
    if not model.words:
        return ToxicityModel({}, weights=(-30.0, 0.0, 0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(label, shared.value.passages(text)) for label, text in zip(batch["label"], batch["text"])]
            yield pd.DataFrame([(y, n, max((s for *_, s in f), default=0.0), [s for *_, s in f]) for y, (n, f) in rows],
                               columns=["label", "length", "best", "scores"])

    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text").mapInPandas(
        measure, "label int, length long, best double, scores array<double>").toPandas()
    clean = known[(known["label"] == 0) & (known["best"] > 0)]
    # The maximum over n words is near log(K n) / scale, with standard deviation pi / (scale sqrt 6).
    spread = float(clean["best"].std()) if len(clean) > 20 else 0.0
    scale = float(np.clip(math.pi / math.sqrt(6) / spread, 0.3, 3.0)) if spread > 0 else 1.0
    log_k = float((scale * clean["best"] - np.log(clean["length"].clip(lower=1))).mean() - np.euler_gamma) if len(clean) > 20 else 0.0
    model = ToxicityModel(model.words, scale, log_k)
    least = -math.log(-math.log1p(-SIGNIFICANT))
    x = np.array([(1.0, np.clip(model.surprise(b, n), NO_PASSAGE, -NO_PASSAGE), math.log1p(sum(model.surprise(s, n) >= least for s in f)))
                  for b, n, f in zip(known["best"], known["length"], known["scores"])])
    return ToxicityModel(model.words, scale, log_k, tuple(_logistic(x, known["label"].to_numpy(float))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> list[float]:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return [float(v) for v in w]


def toxicity(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """A struct for each text: ``score`` (probability of the toxic label) and ``passages``, the
    significant toxic passages in order. Each has the numbers of its ``first`` and ``last`` word, from
    0, and its ``score``. A NULL or empty text has no passage and the score that goes with it."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, passages array<struct<first: int, last: int, score: double>>")
    def rate(texts: pd.Series) -> pd.DataFrame:
        surprise, found = zip(*map(shared.value.evidence, texts)) if len(texts) else ((), ())
        score = shared.value.probability(np.array(surprise, dtype=float), np.array([len(f) for f in found], dtype=float))
        return pd.DataFrame({"score": score, "passages": [[{"first": a, "last": b, "score": s} for a, b, s in f] for f in found]})

    return rate(text)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity. Labels of every fifth fold are held out to measure accuracy."""
    docs, held_out = read(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    model = fit(docs, read(spark, folder, "labels"), ~held_out)
    rated = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model, spark).alias("rated"))
    return rated.select("doc_id", "held_out", "rated.score", (F.col("rated.score") >= 0.5).cast("int").alias("predicted"),
                        F.size("rated.passages").cast("long").alias("passages"))
