"""Operators that rate or split texts, against brute force, exact round trips and held-out labels."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from graphyard.llm import boosting, html, likelihood, packing, quality, token_counts, tokens, toxicity

# Made up for the tests.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "word " * 3000, "x" * 5000, "Ünï  cødé\t日本 😀\n", "a\x1c!b  c", "it's <|endoftext|> 12.5, ok!!"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, label long")


def test_token_ids_equal_those_of_the_tokenizers_library():
    path = tokens.tokenizer_path()
    with open(path, encoding="utf-8") as f:
        ours = tokens.encoder(f.read())
    theirs = Tokenizer.from_file(path)
    theirs.encode_special_tokens = True
    for text in filter(None, ODD_TEXTS):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_line_counts_add_up_to_the_whole_text(odd):
    rows = token_counts.attribute_tokens(odd, tokens.tokenizer_path()).collect()
    with open(tokens.tokenizer_path(), encoding="utf-8") as f:
        whole = tokens.encoder(f.read())
    for i, text in enumerate(ODD_TEXTS):
        lines = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.n_tokens for r in lines) == len(whole.encode(text or "")) // 4
        assert "".join((text or "")[r.start:r.end] for r in lines) == (text or "")


def test_packing_plan_fills_sequences_and_uses_every_piece():
    rng = np.random.default_rng(1)
    for capacity in (10, 97, 1024):
        counts = {int(n): int(c) for n, c in zip(rng.permutation(np.arange(1, capacity + 1))[:40], rng.integers(1, 500, 40))}
        packed: dict[int, int] = {}
        for times, content in packing.plan_patterns(counts, capacity):
            assert sum(n * c for n, c in content) <= capacity
            for n, c in content:
                packed[n] = packed.get(n, 0) + times * c
        assert packed == counts


def fewest_bins(sizes, capacity):
    """The least number of bins that hold ``sizes``, by trying every way to fill them."""
    sizes, best = sorted(sizes, reverse=True), [len(sizes)]

    def place(at, gaps):
        if len(gaps) >= best[0]:
            return
        if at == len(sizes):
            best[0] = len(gaps)
            return
        for gap in {g for g in gaps if g >= sizes[at]}:
            rest = list(gaps)
            rest.remove(gap)
            place(at + 1, [*rest, gap - sizes[at]])
        place(at + 1, [*gaps, capacity - sizes[at]])

    place(0, [])
    return best[0]


def test_packing_needs_hardly_more_sequences_than_the_best_one():
    rng, used, least = random.Random(8), 0, 0
    for _ in range(60):
        sizes = [rng.randrange(1, 21) for _ in range(9)]
        bins = sum(times for times, _ in packing.plan_patterns(Counter(sizes), 20))
        best = fewest_bins(sizes, 20)
        assert best <= bins <= best + 1
        used, least = used + bins, least + best
    assert used <= 1.03 * least


def test_packed_pieces_lie_side_by_side(odd):
    rows = packing.pack_documents(odd, capacity=64).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD_TEXTS)))
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert packing.pack_documents(odd.limit(0)).count() == 0


def test_packed_pieces_hold_the_tokens_of_their_text(spark, odd, scratch):
    with open(tokens.tokenizer_path(), encoding="utf-8") as f:
        ours = tokens.encoder(f.read())
    want = {i: [*np.frombuffer(ours.encode(text or ""), "<u4").tolist(), packing.END_ID] for i, text in enumerate(ODD_TEXTS)}
    _, stage = corpus_pipeline.STAGES[-1]
    for packed in (packing.pack_documents(odd, capacity=64), stage(spark, odd, scratch)):
        found: dict[int, list[int]] = {}
        for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
            assert (r.start, r.length) == (len(found.get(r.doc_id, [])), len(r.ids))
            found.setdefault(r.doc_id, []).extend(r.ids)
        assert found == want
    odd.write.parquet(f"{scratch}/documents.parquet")
    for r in packing.packed_sequences(spark, scratch).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(want[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())


def test_maximal_segments_equal_brute_force():
    rng = np.random.default_rng(3)

    def split(scores, first):
        """The best run, then the same on either side of it."""
        runs = [(sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not runs or max(runs)[0] <= 0:
            return []
        total, _, a, b = max(runs)
        return split(scores[:a], first) + [(first + a, first + b - 1, total)] + split(scores[b:], first + b)

    for _ in range(60):
        scores = rng.normal(-0.2, 1, 14).round(3).tolist()
        found = toxicity.segments(scores, list(range(14)), 0.0)
        want = split(scores, 0)
        assert [x[:2] for x in found] == [x[:2] for x in want]
        assert np.allclose([x[2] for x in found], [x[2] for x in want])


def test_toxic_passages_are_located(spark):
    # Made-up words and scores.
    model = toxicity.ToxicityModel({"bad": 6.0, "worse": 8.0, "fine": -9.0}, weights=(-3.0, 1.0, 1.0))
    texts = ["Some words, then bad and worse. All fine here, but worse!", "all fine", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: r.rated for r in docs.select("id", toxicity.toxicity(F.col("text"), model, spark).alias("rated")).collect()}
    assert [(p.first, p.last) for p in found[0].passages] == [(3, 5), (10, 10)]
    assert [p.score for p in found[0].passages] == pytest.approx([14 - toxicity.WORD_COST, 8])
    assert found[1].passages == found[2].passages == []


def test_classifiers_find_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for query, label, least in ((toxicity.toxic_documents, "toxic", 0.92), (quality.document_quality, "quality", 0.95)):
        rated = query(spark, folder).filter("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col(label)).cast("int").alias("right"))
        assert rated.agg(F.avg("right")).first()[0] >= least


def test_classifiers_rate_odd_texts(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for model, rate in ((toxicity.fit(odd, none), toxicity.toxicity), (quality.fit(odd, none), quality.quality)):
        column = rate(F.col("text"), model, spark)
        column = column["score"] if rate is toxicity.toxicity else column
        assert all(0 <= r[0] < 0.5 for r in odd.select(column).collect())


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    trees = boosting.fit(x[:1500], y[:1500])
    assert ((trees.probability(x[1500:]) >= 0.5) == y[1500:]).mean() > 0.95


def test_articles_are_told_from_boilerplate():
    page = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body><header><h1>No site</h1></header>
      <nav><ul><li><a href="/">No</a><li><a>no</a></ul></nav><div class="cookie-notice">No cookies.</div>
      <article><h1>Yes &amp; title</h1><p>Yes  one\n two <b>three</b><p>Ok.</p><div class="ad">No buy.</div>
      <p>Yes, the last paragraph stands here.</p><section id="comments"><p>No, a reader says.</p></section></article>
      <aside>No</aside><form>No <input></form><footer>&copy; No</footer></body></html>"""
    assert html.main_text(page) == "Yes & title\nYes one two three\nOk.\nYes, the last paragraph stands here."
    assert [html.main_text(x) for x in (None, "", "<p", "<script>x")] == [""] * 4


@pytest.mark.parametrize("between", ["</head><body>", "<body>", "", "<noscript><img src=a></noscript><body class=b>", "<noscript><body>"])
def test_pages_may_leave_out_the_end_of_the_head(between):
    page = f"<html><head><meta charset=utf-8><title>No</title><style>p {{}}</style>\n{between}<article><h1>Yes</h1><p>A paragraph of the article.</article></html>"
    assert html.main_text(page) == "Yes\nA paragraph of the article."
    words = "Plain words without any element around them. " * 6
    assert html.main_text(f"<head><title>No</title> {words}") == words.strip()


ARTICLE = "<h1>Yes</h1>" + "<p>Yes, a sentence of the article.</p>" * 8
BESIDE = "<nav><a href=x>No</a></nav><aside>No links</aside><footer>No copyright</footer>"


@pytest.mark.parametrize("page, sentences", [
    (f"<body><form id=aspnetForm>{BESIDE}<div>{ARTICLE}</div></form></body>", 8),
    (f"<body><div class='page no-sidebar'>{BESIDE}<div>{ARTICLE}</div></div></body>", 8),
    (f"<body>{BESIDE}<article>{ARTICLE}<section class=social-issues><p>Yes, a sentence of the article.</p></section></article></body>", 9),
    (f"<article>{ARTICLE}<div class=social-links><p>No sentence to share with all of your friends.</p></div></article>", 8),
    (f"<article>{ARTICLE}</article><div id=comments>" + "<article><p>No, I am a reader and disagree.</p></article>" * 40 + "</div>", 8),
])
def test_article_is_found_whatever_wraps_it(page, sentences):
    assert html.main_text(page) == "\n".join(["Yes"] + ["Yes, a sentence of the article."] * sentences)


def test_line_breaks_are_white_space():
    assert html.main_text("<article><p>line one<br>line<wbr>two<br/>three</p></article>") == "line one linetwo three"


def test_deep_and_long_pages_are_read_whole():
    assert html.main_text("<div>" * 50_000 + "<p>" + "Deep words. " * 30) == ("Deep words. " * 30).strip()
    assert html.main_text("<article>" + "<p>Short.</p>" * 50_000 + "</article>").count("Short.") == 50_000


def test_articles_of_odd_rows(spark):
    rows = [(1, None, "old", 7), (None, "", "old", 7), (3, "<article><p>Ünï &amp; 😀.</p></article>", None, None)]
    found = html.extract(spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int"))
    assert sorted(((r.page_id, r.text, r.n_chars) for r in found.collect()), key=str) == [(1, "", 0), (3, "Ünï & 😀.", 8), (None, "", 0)]
    assert html.extract(spark.createDataFrame([], "html string")).count() == 0


def test_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(4)
    for _ in range(40):
        scores = rng.normal(0, 1, 7).tolist()
        ties = [(int(a), int(b), float(w)) for a, b, w in zip(rng.integers(0, 7, 9), rng.integers(0, 7, 9), rng.random(9)) if a != b]
        cost = lambda keep: sum(max(s, 0) if not k else max(-s, 0) for s, k in zip(scores, keep)) + sum(w for a, b, w in ties if keep[a] != keep[b])
        best = min(cost(keep) for keep in itertools.product((True, False), repeat=7))
        assert cost(html.minimum_cut(scores, ties)) == pytest.approx(best)


def test_likelihood_prefers_the_order_of_the_corpus(spark, odd):
    # Made-up sentences with a fixed order of words.
    rows = [(i, "the red fox ran over a blue hill . " * 6) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    model = likelihood.fit(docs)
    asked = spark.createDataFrame([(0, "the red fox ran over a blue hill ."), (1, "hill a the . over fox blue ran red"), (2, None), (3, "")], "id int, text string")
    found = {r.id: r for r in likelihood.pseudo_likelihood(asked, model, "id").collect()}
    assert found[0].log_likelihood > found[1].log_likelihood
    assert (found[2].n_words, found[2].log_likelihood, found[3].log_likelihood) == (0, 0.0, 0.0)
    likelihood.fit(odd.limit(0))
    assert os.environ["TOKENIZER_DIR"]


def test_likelihood_tells_rare_words_of_a_bucket_apart(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "VOCABULARY", 3)
    same = {}
    for word in (f"w{i}" for i in range(10_000)):
        same.setdefault(zlib.crc32(word.encode()) % likelihood.BUCKETS, []).append(word)
    often, once, never = same[7][:3]
    docs = spark.createDataFrame([(i, f"a b c a b c {often}") for i in range(8)] + [(8, once)], "doc_id long, text string")
    asked = spark.createDataFrame([(0, often), (1, once), (2, never), (2, f"{often} a"), (None, f"{once} a")], "doc_id long, text string")
    rows = likelihood.pseudo_likelihood(asked, likelihood.fit(docs)).collect()
    single = {r.doc_id: r.log_likelihood for r in rows if r.n_words == 1}
    assert single[0] - single[1] == pytest.approx(np.log(8))
    assert single[1] - single[2] == pytest.approx(np.log(2))
    pairs = {r.doc_id: r.log_likelihood for r in rows if r.n_words == 2}
    assert pairs[2] - pairs[None] == pytest.approx(np.log(8))


def test_likelihood_learns_every_position(spark):
    # Made-up lists that repeat every four words.
    docs = spark.createDataFrame([(i, "key : value , " * 50) for i in range(200)], "doc_id long, text string").repartition(2)
    rows = likelihood.pseudo_likelihood(docs, likelihood.fit(docs)).collect()
    assert all(r.n_words == 200 and r.log_likelihood / r.n_words > np.log(0.9) for r in rows)
