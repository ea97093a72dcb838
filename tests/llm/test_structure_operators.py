"""Order, whitening, fingerprints and the conversation trie against plain computations on small rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from graphyard.llm import simhash
from graphyard.llm.order import list_positions, numbered, positions, running
from graphyard.llm.prefix_trie import prefix_trie
from graphyard.llm.whitening import whiten


def test_numbers_and_running_totals_over_several_blocks(spark):
    rows = [(i % 3, random.Random(i).randrange(50), i) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, x long, i long")
    placed = numbered(df, ["x", "i"], "n")
    assert [r.i for r in placed.orderBy("n").collect()] == [i for _, _, i in sorted(rows, key=lambda r: r[1:])]
    within = positions(df, "k", ["i"], "p")
    got = {(r.k, r.p): r.total for r in running(within, "p", {"total": "x"}, 70, ["k"], block=4).collect()}
    want, sums = {}, Counter()
    for k, x, i in rows:
        sums[k] += x
        want[k, i // 3] = sums[k]
    assert got == want


@pytest.mark.parametrize("shuffled", [False, True])
def test_list_ranking(spark, shuffled):
    order = list(range(300))
    if shuffled:  # ids say nothing about the order
        random.Random(1).shuffle(order)
    links = [(a, b, 1) for a, b in zip(order, order[1:] + [-1])]
    got = {r.id: r.position for r in list_positions(spark.createDataFrame(links, "id long, next long, length long"), block=16).collect()}
    assert got == {i: at for at, i in enumerate(order)}


def test_whitening_equals_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-50, 50, (300, 5)) @ rng.integers(-3, 4, (5, 5)) + 1_000_000
    odd = [(None, -1), ([1, None, 2, 3, 4], -2), ([], -3), ([1, 2], -4)]
    df = spark.createDataFrame([(v.tolist(), i) for i, v in enumerate(x)] + odd, "embedding array<long>, whitened_id long")
    fit = whiten(df, components=3)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.array([r.whitened for r in fit.rows.orderBy("whitened_id").collect()])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8) and fit.identity_error < 1e-9
    assert fit.count == 300 and list(fit.sums) == x.sum(axis=0).tolist()
    assert np.allclose(fit.explained, values[::-1][:3] / values.sum())


def test_whitening_without_variance_or_rows(spark):
    same = whiten(spark.createDataFrame([([1.0, 2.0],), ([1.0, 2.0],)], "embedding array<double>"))
    assert [r.whitened for r in same.rows.collect()] == [[], []] and same.identity_error == 0
    assert whiten(spark.createDataFrame([([float("nan")],)], "embedding array<float>")).rows.count() == 0


def test_fingerprint_of_every_length():
    words = "Ab cdÄ e\tf g\x0bh".split()
    for n in range(len(words) + 1):
        text = " \n".join(words[:n])
        low = [w.encode().lower().decode() for w in words[:n]]
        runs = [" ".join(low[i:i + 4]) for i in range(max(1, n - 3))] if n else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(None) == 0


@pytest.mark.parametrize("parts, crowd", [(None, 4096), (2, 4096), (3, 40), (4, 4), (5, 0)])
def test_near_fingerprints_join_the_same_groups_as_all_pairs(spark, parts, crowd):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0}
    for _ in range(250):  # copies with a few other bits, and copies of these
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))))
    prints = sorted(prints)
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    def join(pairs):
        for a, b in pairs:
            a, b = sorted((top(a), top(b)))
            group[b] = a
        found = {p: top(p) for p in prints}
        group.update({p: p for p in prints})
        return found

    want = join((a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 4)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = simhash.near_links(spark.createDataFrame([(signed(p),) for p in prints], "print long"), 4, crowd, parts).collect()
    unsigned = [(r.src % (1 << 64), r.dst % (1 << 64)) for r in links]
    assert all((a ^ b).bit_count() <= 4 for a, b in unsigned)
    assert join(unsigned) == want


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, None), (8, " "), (8, text), (None, text), (2**60 + 1, "one two")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit(1))).collect()
    got = Counter((r.doc_id, r.component_id) for r in found)
    assert got == Counter([(5, 3), (3, 3), (9, 8), (8, 8), (8, 3), (None, 3), (2**60 + 1, 2**60 + 1)])
    assert {r.fingerprint for r in found if r.doc_id == 9} == {"0" * 16}
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def trie_by_hand(turns, ids):
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple((r, t) for _, _, r, t in sorted(said[c])) for c in set(said) | set(ids)}
    members = defaultdict(list)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[said[conv][:depth]].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved))
    return rows, {(c, members[s][0], len(s)) for c, s in said.items()}


@pytest.mark.parametrize("block", [2, 4096])
def test_trie_equals_one_built_by_hand(spark, block):
    """The turns are made up for this test."""
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice("ab") * (t + 1)) for c in range(40) for t in range(rng.randrange(7))]
    turns += [(50, t, "user", "long") for t in range(30)] + [(51, None, None, None), (51, 0, "user", None), (51, 0, "user", None), (None, 1, "user", "lost")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("other"))
    trie, ends = prefix_trie(df, spark.range(45).toDF("conv_id"), block=block)
    nodes, last = trie_by_hand(turns, range(45))
    assert Counter(map(tuple, trie.collect())) == Counter(nodes)
    assert Counter(map(tuple, ends.collect())) == Counter(last)


def test_trie_of_nothing(spark):
    trie, ends = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.count() == 0 and ends.count() == 0
