"""SimHash near-duplicates: fingerprints that differ in few bits, found by a generalised pigeonhole.

1. Every text gets a fingerprint of 64 bits: a bit is set if more than half of the hashes of its word n-grams
   have it set. Equal fingerprints are one from here on.
2. Bits that are set together are put in one part of the fingerprint, so that the other parts tell more.
3. If two fingerprints differ in at most ``bits`` bits, and the parts are given ``bits + 1`` units between them, then in some
   part they differ in fewer bits than it has units. Every fingerprint deals its units out by itself: dynamic
   programming finds the way with the fewest expected candidates. A part in which it is like many others gets none.
4. It then looks up, part by part, all values within reach, and compares the fingerprints found there in full.
5. In a dense crowd of fingerprints no deal helps. Those with more expected candidates than
   ``crowd`` list every fingerprint within half the distance instead. All that list the same one are
   near each other, and two that are near always have one in common, so each only needs a link to the first.
   So a crowd costs time in proportion to its size, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.llm.text import read
from graphyard.operators.components import component_labels
from graphyard.session import store

WORDS = 4
SEED = 42
NEAR_BITS = 4
CROWD = 4096
LIST_BITS = 16  # candidates are estimated from counts of this many bits at a time
ONE = np.uint64(1)


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The fingerprint of the runs of ``words`` words, repeats included. Words are what white space (ASCII) separates,
    with A-Z lower-cased; fewer words are one run, and without any the fingerprint is 0."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found])
    starts = np.append(0, ends[:-1])[: max(1, len(found) - words + 1)].tolist()
    ends = (ends[min(words, len(found)) - 1:] - 1).tolist()
    digest, count, total = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64), len(starts)
    for at in range(0, total, 65_536):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + 65_536], ends[at:at + 65_536])], dtype="<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > total, bitorder="little").view("<u8")[0])


def _set_bits(prints: np.ndarray) -> np.ndarray:
    """A column per bit, the lowest first."""
    return np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the 64 bits into ``parts`` of about equal size. ``together`` counts how often two bits are both set;
    each part starts with a free bit and takes the ones most correlated with it."""
    n = together.max() or 1
    share = together.diagonal() / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    free, groups = set(range(64)), []
    for size in [len(x) for x in np.array_split(np.arange(64), parts)]:
        left = sorted(free)
        group = [left[int(alike[np.ix_(left, left)].max(axis=1).argmax())]]
        free -= set(group)
        while len(group) < size:
            left = sorted(free)
            group.append(left[int(alike[np.ix_(left, group)].sum(axis=1).argmax())])
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def gather(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The value of the given bits of each fingerprint."""
    out = np.zeros(len(prints), dtype=np.uint64)
    for to, bit in enumerate(bits):
        out |= ((prints >> np.uint64(bit)) & ONE) << np.uint64(to)
    return out


@lru_cache(maxsize=64)
def masks(width: int, most: int) -> np.ndarray:
    """All values of ``width`` bits with at most ``most`` of them set."""
    return np.array([sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(range(width), k)], dtype=np.uint64)


class Plan:
    """How fingerprints are divided, and how many candidates to expect for each way to deal out the units."""

    def __init__(self, parts: list[list[int]], counts: list[list[np.ndarray]], bits: int):
        # counts: for each half of each part, how many fingerprints have each of its values.
        self.parts, self.bits, self.n = parts, bits, max(1, int(counts[0][0].sum()))
        self.halves = [_halves(p) for p in parts]
        self.most = [min(bits, 4 if len(p) <= LIST_BITS else 2) for p in parts]
        self.at_distance = [[self._distances(c, len(h), most) for c, h in zip(each, halves)]
                            for each, halves, most in zip(counts, self.halves, self.most)]

    @staticmethod
    def _distances(counts: np.ndarray, width: int, most: int) -> np.ndarray:
        """How many fingerprints differ from each value in 0, 1, ... bits."""
        levels = np.zeros((most + 1, 1 << width))
        levels[0] = counts
        for bit in range(width):  # after a bit, the levels count the differences in the bits so far
            flipped = levels.reshape(most + 1, -1, 2, 1 << bit)[:, :, ::-1].reshape(most + 1, -1)
            levels[1:] = levels[1:] + flipped[:-1]
        return levels

    def expected(self, prints: np.ndarray, part: int) -> np.ndarray:
        """Candidates of each fingerprint in one part if it has 1, 2, ... units. Halves count as independent."""
        near = [d[:, gather(prints, h).astype(np.int64)] for d, h in zip(self.at_distance[part], self.halves[part])]
        found = near[0] if len(near) == 1 else np.stack([sum(near[0][i] * near[1][k - i] for i in range(k + 1)) / self.n for k in range(len(near[0]))])
        return found.cumsum(axis=0)

    def deal(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The units of each part for each fingerprint, the expected candidates, and those by part for one unit."""
        units, rows = self.bits + 1, len(prints)
        cost = np.full((units + 1, rows), np.inf)
        cost[0] = 0
        candidates, choices, single = np.zeros((units + 1, rows)), [], []
        for part, bits in enumerate(self.parts):
            expected = self.expected(prints, part)
            single.append(expected[0])
            best, found, choice = cost.copy(), candidates.copy(), np.zeros((units + 1, rows), dtype=np.int64)
            for given in range(1, self.most[part] + 2):
                more = expected[given - 1] + len(masks(len(bits), given - 1))
                for total in range(given, units + 1):
                    better = cost[total - given] + more < best[total]
                    best[total] = np.where(better, cost[total - given] + more, best[total])
                    found[total] = np.where(better, candidates[total - given] + expected[given - 1], found[total])
                    choice[total] = np.where(better, given, choice[total])
            cost, candidates = best, found
            choices.append(choice)
        dealt, left = np.zeros((len(self.parts), rows), dtype=np.int64), np.full(rows, units)
        for part in range(len(self.parts) - 1, -1, -1):
            dealt[part] = choices[part][left, np.arange(rows)]
            left -= dealt[part]
        return dealt, candidates[units], np.array(single)


def _halves(part: list[int]) -> list[list[int]]:
    return [part] if len(part) <= LIST_BITS else [part[:len(part) // 2], part[len(part) // 2:]]


def part_count(n: int, bits: int) -> int:
    """The number of parts, from 2 to 5, with the least lookups and candidates for ``n`` evenly spread fingerprints."""
    def cost(parts: int) -> float:
        width, units = 64 // parts, bits + 1
        lookups = sum(len(masks(width, u - 1)) for u in (units // parts + (i < units % parts) for i in range(parts)) if u)
        return lookups * (1 + n / 2**width)
    return min((p for p in range(2, 6) if -(-(bits + 1) // p) <= 3), key=cost, default=5)


def make_plan(prints: DataFrame, bits: int, parts: int | None = None) -> Plan:
    """Divide the bits by their correlation and count the values of each part. What reaches the driver has at most 64
    times 64 numbers, and one for each value of ``LIST_BITS`` bits, however many fingerprints there are."""
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((64, 64))
        for batch in batches:
            on = _set_bits(batch["print"].to_numpy().view(np.uint64)).astype(np.float32)
            total += on.T @ on
        yield pd.DataFrame({"at": np.arange(4096), "n": total.ravel().astype(np.int64)})

    together = np.zeros(4096)
    n = prints.count()
    for at, count in prints.mapInPandas(pairs, "at int, n long").groupBy("at").agg(F.sum("n")).collect():
        together[at] = count
    groups = group_bits(together.reshape(64, 64), parts or part_count(n, bits))
    halves = [h for g in groups for h in _halves(g)]

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch["print"].to_numpy().view(np.uint64)
            for half, chosen in enumerate(halves):
                value, count = np.unique(gather(found, chosen), return_counts=True)
                yield pd.DataFrame({"half": half, "value": value.astype(np.int64), "n": count})

    counts = [np.zeros(1 << len(h)) for h in halves]
    for half, value, count in prints.mapInPandas(values, "half int, value long, n long").groupBy("half", "value").agg(F.sum("n")).collect():
        counts[half][value] = count
    rest = iter(counts)
    return Plan(groups, [[next(rest) for _ in _halves(g)] for g in groups], bits)


def near_links(prints: DataFrame, bits: int = NEAR_BITS, crowd: int = CROWD, parts: int | None = None) -> DataFrame:
    """Links (``src``, ``dst``) between the distinct fingerprints ``print`` (64-bit integers) that join the same ones as
    linking every two that differ in at most ``bits`` bits."""
    plan = prints.sparkSession.sparkContext.broadcast(make_plan(prints, bits, parts))

    def lookups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Entries to be found (``asks`` false), lookups, and fingerprints in a crowd (part -1)."""
        how = plan.value
        for batch in batches:
            for at in range(0, len(batch), 1024):
                own = batch["print"].to_numpy()[at:at + 1024]
                found = own.view(np.uint64)
                dealt, expected, single = how.deal(found)
                crowded = expected > crowd
                yield pd.DataFrame({"part": -1, "value": own[crowded], "print": own[crowded], "asks": True})
                for part, chosen in enumerate(how.parts):
                    value = gather(found, chosen)
                    seen = single[part] <= crowd  # whoever looks up a fuller value is in a crowd
                    yield pd.DataFrame({"part": part, "value": value[seen].astype(np.int64), "print": own[seen], "asks": False})
                    for given in np.unique(dealt[part][~crowded]):
                        if given:
                            rows = np.flatnonzero(~crowded & (dealt[part] == given))
                            reach = masks(len(chosen), int(given) - 1)
                            yield pd.DataFrame({"part": part, "value": (value[rows, None] ^ reach).ravel().astype(np.int64),
                                                "print": np.repeat(own[rows], len(reach)), "asks": True})

    entries = store(prints.mapInPandas(lookups, "part int, value long, print long, asks boolean"), tag="print_lookups")
    asking = entries.filter("asks AND part >= 0").select("part", "value", F.col("print").alias("src"))
    listed = entries.filter("NOT asks").select("part", "value", F.col("print").alias("dst"))
    apart = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    near = asking.join(listed, ["part", "value"]).filter((F.col("src") != F.col("dst")) & (apart <= bits)).select("src", "dst").distinct()

    def middles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = masks(64, bits // 2)
        for batch in batches:
            for at in range(0, len(batch), 64):
                own = batch["print"].to_numpy()[at:at + 64]
                yield pd.DataFrame({"middle": (own.view(np.uint64)[:, None] ^ reach).ravel().view(np.int64), "print": np.repeat(own, len(reach))})

    crowded = entries.filter("part = -1").select("print").repartition("print")
    listing = crowded.mapInPandas(middles, "middle long, print long")
    shared = store(listing.groupBy("middle").agg(F.min("print").alias("dst"), F.max("print").alias("most")).filter("dst < most").drop("most"), tag="middles")
    return near.unionByName(listing.join(shared, "middle").filter("print != dst").select(F.col("print").alias("src"), "dst").distinct())


def near_duplicates(docs: DataFrame, bits: int = NEAR_BITS, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text",
                    crowd: int = CROWD, parts: int | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id
    that can be reached over fingerprints differing in at most ``bits`` bits. ``bits`` is even.

    Texts without words, or NULL, have the fingerprint 0 and are linked like any other. Ids are integers; rows that
    repeat an id have a row each, and a NULL id is larger than any other. Other columns are not read. An empty table
    gives no rows. ``crowd`` and ``parts`` change the way of the search, not its result.
    """
    @F.pandas_udf("long")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    known = store(docs.select(F.col(id_col).cast("long").alias("id"), describe(text_col).alias("print")), tag="fingerprints")
    distinct = store(known.groupBy("print").agg(F.min("id").alias("first")), tag="distinct_fingerprints")
    links = store(near_links(distinct.select("print"), bits, crowd, parts), tag="print_links")
    groups = distinct.join(component_labels(links).withColumnRenamed("id", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    groups = store(groups, tag="print_groups")
    firsts = store(groups.groupBy("component").agg(F.min("first").alias("component_id")), tag="group_firsts")
    named = store(groups.join(firsts, "component").select("print", "component_id"), tag="named_prints")
    return known.join(named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over runs of four words differ in at most four bits."""
    return near_duplicates(read(spark, folder, "documents"))
