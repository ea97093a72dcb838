"""Documents that share most of their word n-grams: an exact Jaccard join.

1. Every text becomes the set of its word n-grams, as 64-bit hashes. Equal sets are joined at once
   and only their first document goes on.
2. Documents are sorted into search groups: ``BANDS`` times, sets agreeing in ``BAND_ROWS`` minimum
   hashes meet. A pair at the least similarity of 0.85 fails to meet in all bands with a chance of
   less than 1e-10, which is the only approximation here.
3. Each group is searched by T-occurrence. A set's n-grams name inverted lists, and a similar set
   must stand in at least T of them. DivideSkip sets the longest lists aside, merges the short
   ones, and looks up what is left of the candidates in the long ones by binary search.
4. Documents that are joined already needn't be compared again. A group too large for one task is
   searched in parts. Then the components' first documents are compared, and last all
   documents outside the group's largest component with the whole group. So a group of
   near copies costs time in proportion to its size, and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.llm.text import read
from graphyard.operators.components import component_labels
from graphyard.session import store

BANDS, BAND_ROWS = 40, 5
GROUP_DOCS, GROUP_SHINGLES = 4096, 2_000_000  # what one task searches at once
LIST_COST = 5.0  # DivideSkip's weight of a lookup in a long list against a merge step, as numpy does them

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted hashes of the distinct runs of ``words`` words. Words are what white space
    (ASCII) separates, with A-Z lower-cased; fewer words than that are one run."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    words = min(words, len(found))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    runs = np.full(len(found) - words + 1, words, dtype=np.uint64)
    for i in range(words):
        runs = _mix(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(found) - words + 1 + i])
    return np.unique(runs)


def bands(grams: np.ndarray) -> np.ndarray:
    """``BANDS`` keys; two sets agree in each with a chance of their similarity ** ``BAND_ROWS``."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(low), 4096):
        least = np.minimum(least, (low[at:at + 4096] * _FACTORS[:, None] + _OFFSETS[:, None]).min(axis=1))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, BAND_ROWS).T:
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


class Lists:
    """The inverted lists of a group of sets, one after the other in sorted arrays."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent, self.n = sets, percent, len(sets)
        self.sizes = np.array([len(s) for s in sets])
        grams = np.concatenate(sets)
        holder = np.repeat(np.arange(self.n), self.sizes)
        order = np.lexsort((holder, grams))
        self.names, self.starts = np.unique(grams[order], return_index=True)
        self.holders = holder[order]
        self.keys = np.repeat(np.arange(len(self.names)), np.diff(self.starts, append=len(grams))) * self.n + self.holders
        self.ends = np.append(self.starts[1:], len(grams))

    def similar(self, grams: np.ndarray, wanted: Callable[[np.ndarray], np.ndarray]) -> Iterator[np.ndarray]:
        """The sets similar enough to ``grams``, in batches. ``wanted`` filters the candidates before
        each batch, so that the caller can drop those it has joined meanwhile."""
        size, p = len(grams), self.percent
        least_size = -(-p * size // 100)
        need = -(-p * (size + least_size) // (100 + p))
        at = np.searchsorted(self.names, grams)
        at = at[self.names[np.minimum(at, len(self.names) - 1)] == grams]
        if len(at) < need:
            return
        lengths = self.ends[at] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        long = min(need - 1, int(need / (LIST_COST * math.log2(lengths.max() + 1) + 1)))
        short, long_lists = at[:len(at) - long], at[len(at) - long:]
        counts = self.ends[short] - self.starts[short]
        places = np.repeat(self.starts[short] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
        seen = np.bincount(self.holders[places], minlength=self.n)
        found = np.flatnonzero(seen >= need - long)
        found = found[(100 * self.sizes[found] >= p * size) & (100 * size >= p * self.sizes[found])]
        found = found[np.argsort(-seen[found], kind="stable")]
        batch = 4
        while len(found := wanted(found)):
            part, found = found[:batch], found[batch:]
            batch = min(2 * batch, 256)
            probes = (long_lists * self.n)[None, :] + part[:, None]
            hits = np.searchsorted(self.keys, probes)
            shared = seen[part] + (self.keys[np.minimum(hits, len(self.keys) - 1)] == probes).sum(axis=1)
            yield part[100 * shared >= p * (size + self.sizes[part] - shared)]


def join_group(indexed: list[np.ndarray], asking: list[int | np.ndarray], label: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the sets ``indexed`` with those ``asking`` (places in ``indexed``, or sets of
    their own, which come after them in ``label``). ``label`` holds the components so far."""
    lists, links = Lists(indexed, percent), []
    for k, ask in enumerate(asking):
        me, grams = (ask, indexed[ask]) if isinstance(ask, int) else (len(indexed) + k, ask)
        if (label[: len(indexed)] == label[me]).all():
            continue
        for found in lists.similar(grams, lambda c, me=me: c[label[c] != label[me]]):
            for other in found:
                if label[other] != label[me]:
                    links.append((me, int(other)))
                    label[label == label[other]] = label[me]
    return links


def _linked(pdf: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """Search one part of a group: rows that ask against rows that are indexed."""
    pdf = pdf.sort_values("id", kind="stable").drop_duplicates(["id", "asks"])
    base, extra = pdf[~pdf["asks"]], pdf[pdf["asks"]]
    sets = [shingles(t, words) for t in base["text"]]
    if extra.empty:
        asking: list = list(range(len(sets)))
    else:
        asking = [shingles(t, words) for t in extra["text"]]
    ids = np.concatenate([base["id"].to_numpy(), extra["id"].to_numpy()])
    _, label = np.unique(np.concatenate([base["component"].to_numpy(), extra["component"].to_numpy()]), return_inverse=True)
    links = join_group(sets, asking, label.reshape(-1).copy(), percent) if sets else []
    return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["src", "dst"]).astype("int64")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                      group_docs: int = GROUP_DOCS) -> DataFrame:
    """Components of documents whose sets of word n-grams have a Jaccard similarity of at least
    ``percent`` %: the id, ``n_shingles`` and ``component_id`` (the smallest id reachable by links).

    Documents without words, or NULL, have no n-grams and are linked with nothing. Ids are
    integers. Rows that share an id are one document, linked by any of their texts; a NULL id
    has a row of its own, without a component. An empty table gives no rows.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n": [len(s) for s in sets], "set_hash": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "bands": [bands(s) if len(s) else np.empty(0, dtype=np.int64) for s in sets]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = store(texts.mapInPandas(describe, "id long, n long, set_hash binary, bands array<long>"), tag="set_marks")
    filled = known.filter("id IS NOT NULL AND n > 0")
    # Equal sets: the smallest id stands for all.
    first = store(filled.groupBy("n", "set_hash").agg(F.min("id").alias("first"), F.first("bands").alias("bands")), tag="distinct_sets")
    keys = first.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    met = keys.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).filter("n > 1").select("band", "least")
    near = keys.join(met, "band").filter("id != least").select(F.col("id").alias("src"), F.col("least").alias("dst")).distinct()
    groups = store(component_labels(near), tag="search_groups")

    tasks = F.ceil(F.greatest(F.count("*") / group_docs, F.sum("n") / GROUP_SHINGLES))
    sized = groups.withColumnRenamed("component", "search").join(first.select(F.col("first").alias("id"), "n"), "id")
    members = store(sized.join(sized.groupBy("search").agg(tasks.alias("parts")), "search")
                    .join(texts, "id").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))), tag="search_texts")
    search = lambda rows: rows.groupBy("search", "part").applyInPandas(lambda pdf: _linked(pdf, words, percent), "src long, dst long")
    columns = ["search", "part", "id", "text", "component", "asks"]
    no = F.lit(False).alias("asks")
    links = store(search(members.select("search", "part", "id", "text", F.col("id").alias("component"), no)), tag="links")
    large = members.filter("parts > 1")
    if not large.isEmpty():
        labelled = lambda: large.join(store(component_labels(links), tag="components"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        tops = labelled().filter("id = component")
        tops = tops.join(tops.groupBy("search").agg(tasks.alias("tasks")), "search")
        tops = tops.withColumn("part", F.pmod(F.xxhash64(F.lit(1), "id"), "tasks")).select(*columns[:-1], no)
        links = links.unionByName(store(search(tops), tag="links"))
        now = store(labelled().drop("part"), tag="search_texts")
        count = now.groupBy("search", "component").agg(F.count("*").alias("held"))
        biggest = count.groupBy("search").agg(F.max(F.struct("held", "component")).alias("top"), F.sum("held").alias("held"))
        rest = now.join(biggest.filter("top.held < held"), "search")
        asks = rest.filter("component != top.component")
        rounds = asks.groupBy("search").agg(tasks.alias("rounds"))
        part = lambda i, j: (i * F.col("parts") + j).alias("part")
        i, j = F.pmod(F.xxhash64(F.lit(2), "id"), F.col("rounds")), F.pmod(F.xxhash64("id"), F.col("parts"))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1)).alias("other")
        asked = rest.join(rounds, "search").select("*", every("rounds")).select("search", part(F.col("other"), j), "id", "text", "component", no)
        asking = asks.join(rounds, "search").select("*", every("parts")).select("search", part(i, F.col("other")), "id", "text", "component", F.lit(True).alias("asks"))
        links = links.unionByName(store(search(asked.unionByName(asking)), tag="links"))

    same = filled.join(first.select("n", "set_hash", "first"), ["n", "set_hash"]).select(F.col("id").alias("src"), F.col("first").alias("dst"))
    components = component_labels(links.unionByName(same))
    return known.select("id", "n").join(components, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return similar_documents(read(spark, folder, "documents"), words=4, percent=85)
