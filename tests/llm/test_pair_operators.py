"""Operators that compare documents or vectors with each other, against brute force."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from graphyard.llm import exact_dedup, neighbours, similar


def test_copies_equal_whole_text_comparison(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = exact_dedup.document_copies(spark, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    want = {tuple(r) for r in con.execute(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()}
    assert {tuple(r) for r in found.collect()} == want


def test_copies_of_odd_texts(spark):
    # Small blocks and a weak first hash: every level of naming and the change of seed take part.
    texts = [None, "", "a", "A", "É", "é", "ab" * 50, "AB" * 50, "ab" * 49 + "ac", "ab" * 51, "abc" * 7, "x\ny", "x\ny"]
    docs = spark.createDataFrame([(i if i != 2 else None, t, "k", i) for i, t in enumerate(texts)], "doc_id long, text string, name string, row long")
    weak = lambda b, seed: [F.length(b).cast("long"), F.lit(0).cast("long")] if seed == 0 else exact_dedup.fingerprint(b, seed)
    rows = exact_dedup.duplicate_groups(docs, block_chars=4, hashes=weak).collect()
    groups = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert groups == {0: (1, 2, False), 1: (1, 2, True), None: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True), 5: (5, 1, True),
                      6: (7, 2, False), 7: (7, 2, True), 8: (8, 1, True), 9: (9, 1, True), 10: (10, 1, True), 11: (12, 2, False), 12: (12, 2, True)}
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("group_docs", [4096, 6])
def test_similar_documents_equal_brute_force(spark, group_docs):
    """Chains of edited copies, also with groups searched in several parts."""
    rng = np.random.default_rng(8)
    texts: list[str | None] = [None, "", "one", "ONE", "two words", "two  words\n"]
    for _ in range(6):
        words = rng.integers(0, 500, 60).astype(str)
        for _ in range(7):
            words = words.copy()
            words[rng.integers(0, 60, rng.integers(0, 3))] = "new" + str(rng.integers(0, 9999))
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(100 - i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    sets = {100 - i: set(similar.shingles(t, 3).tolist()) for i, t in enumerate(texts)}
    want = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    found = similar.similar_documents(docs, words=3, percent=80, group_docs=group_docs).collect()
    assert {r.doc_id: r.component_id for r in found} == want
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_sets_sharing_two_thirds_are_not_similar():
    """A set that asks may hold n-grams that the searched sets lack; these count as not shared."""
    rng = np.random.default_rng(6)
    grams = np.unique(rng.integers(0, 2**63, 12_000).astype(np.uint64))
    order = rng.permutation(len(grams))
    common, own, other = (np.sort(grams[order[a:b]]) for a, b in ((0, 8000), (8000, 10_000), (10_000, 12_000)))
    base, ask = np.union1d(common, own), np.union1d(common, other)
    near = np.union1d(base[:-500], other[:500])
    assert similar.join_group([base], [ask], np.arange(2), 80) == []
    assert similar.join_group([base], [near], np.arange(2), 80) == [(1, 0)]


@pytest.mark.parametrize("group_docs", [4096, 6])
def test_versions_sharing_two_thirds_stay_apart(spark, group_docs):
    """Versions of a text, each with a part of its own, also when their group is searched in parts."""
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{i}" for i in range(800)) + " " + " ".join(map(str, rng.integers(0, 10**9, 200))) for _ in range(24)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = similar.similar_documents(docs, words=3, percent=80, group_docs=group_docs).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(24)}


def test_nearest_vectors_are_nearly_all_found(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[700:760] = x[5]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(x[r.query_id] @ x[r.vec_id]))
    assert sorted(found) == list(range(0, 1500, 20))
    right = 0
    for q, answers in found.items():
        scores = (x * x[q]).sum(axis=1)
        right += len({*answers} & {*[i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]})
    assert right >= 0.9 * 10 * len(found)
    few = neighbours.nearest(vectors.filter("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_search_stops_early_and_finds_nearly_all():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(20, 48))[rng.integers(0, 20, 6000)] + rng.normal(size=(6000, 48))
    largest, ids, asks = float(np.sqrt((x * x).sum(axis=1)).max()), np.arange(6000), np.arange(0, 6000, 60)
    blocks = [neighbours.Block(ids[i::3], x[i::3], 10, largest) for i in range(3)]
    found: dict[int, list[tuple[float, int]]] = {}
    for block in blocks:
        for at, vec, score in zip(*block.search(asks, x[asks])):
            found.setdefault(int(asks[at]), []).append((-score, int(vec)))
    right = 0
    for q in asks:
        scores = (x * x[q]).sum(axis=1)
        right += len({vec for _, vec in sorted(found[q])[:10]} & {*[i for i in np.lexsort((ids, -scores)) if i != q][:10]})
    assert right >= 0.9 * 10 * len(asks)
    assert sum(b.verified for b in blocks) < 0.8 * len(asks) * len(x)


def test_pipeline_keeps_one_clean_copy(spark, data_dir, scratch):
    folder, docs = f"{data_dir}/sf0.01", None
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{name}")
        if name != "packing":
            assert docs.columns == before.columns
            left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > 0.6 * left[0]
    assert docs.select("doc_id").distinct().count() == left[-1]


def test_pipeline_stages_take_odd_and_empty_tables(spark, data_dir, scratch):
    # Made-up rows: repeated ones, NULL ids, texts and other columns.
    rows = [(1, "same text here", "en", "a", 14), (1, "same text here", "en", "a", 14), (2, "Same text here", None, None, None), (None, None, None, None, None), (3, "", "en", "a", 0)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), f"{data_dir}/sf0.001").count() == 0
        assert stage(spark, odd, f"{data_dir}/sf0.001").count() <= len(rows)
    assert [r.doc_id for r in corpus_pipeline.drop_copies(spark, odd.filter("text != ''"), data_dir).collect()] == [2]
