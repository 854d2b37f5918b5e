"""URL verdicts and vector search against brute force; models by what they tell apart on unseen texts."""

import collections
import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeline.llm import inner_product_search, masked_lm, site_quality, url_filter
from lakeline.llm.text import find_words

URLS = [
    None, "", "no scheme/x", "http://", "https://Example.ORG/es/1?x", "http://a.example.org/en/12#f", "http://x.org", "http://x.org/", "http://b.com/fr/a",
    "http://b.com/de/a", "http://com/de/", "http://notcom/de/", "http://www.casino-x.net/win/index.html", "http://casino-x.net/win/", "http://fine.net/win",
    "http://casino-x.net/?q=http://x.org/", "x://a\nb/c", "http://CASINO-x.net/WIN", "ftp://m.pills.info/a.html", "http://pills.info/a#b",
]
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def parts(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


@pytest.mark.parametrize("blocks", [url_filter.BLOCKS, 1])
def test_url_verdicts(spark, blocks):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(URLS * 2)], "page_id long, url string, canonical string, block int")
    listed = spark.createDataFrame([("casino-x.net/win",), ("casino-x.net/win",), (None,), ("pills.info/a",)], "canonical string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, listed, blocks=blocks).collect()}
    assert len(got) == 2 * len(URLS)
    for i, url in enumerate(URLS * 2):
        host, path = parts(url)
        fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        plain = re.sub(r"^(www|m)\.", "", host) + re.sub(r"(/index)?\.html?$|/+$", "", path)
        verdict = max(fits)[2] if fits else "block" if plain in ("casino-x.net/win", "pills.info/a") else "allow"
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, max(fits)[1] if fits else None, verdict), url


def test_lists_of_urls(spark):
    pages = spark.createDataFrame([("http://www.poker-win.net/a/",), ("http://cheap.loans.net",), ("http://fine.net/poker",), ("http://adsorb.net/",), (None,)],
                                  "url string")
    assert {r[0] for r in url_filter.spam_urls(pages).collect()} == {"poker-win.net/a", "cheap.loans.net"}
    assert {r[0] for r in url_filter.spam_urls(pages, words=["fine"]).collect()} == {"fine.net/poker"}
    assert url_filter.spam_urls(pages, words=[]).count() == 0
    assert {r[0] for r in url_filter.listed_urls(pages).collect()} == {"poker-win.net/a", "cheap.loans.net", "fine.net/poker", "adsorb.net"}


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_best_inner_products(spark, broadcast, monkeypatch):
    monkeypatch.setattr(inner_product_search, "BLOCK", 64)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        compare_with_brute_force(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def compare_with_brute_force(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) * (1 + i % 7) for _ in range(8)]) for i in range(700)]
    rows += [(1000 + i, rows[i][1]) for i in range(300)]  # repeated vectors give ties
    rows += [(2000, None), (2001, []), (2002, [None] * 8), (2100, [math.nan] * 8), (2200, [math.inf] + [0.0] * 7), (2300, [0.0] * 8), (2400, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, v int")
    whole = {r.vec_id: r.embedding for r in table.collect()}
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in whole.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    vectors = inner_product_search.integer_vectors(table)
    got = inner_product_search.top_by_inner_product(vectors, F.col("id") % 100 == 0, parts=4).collect()
    want = []
    for q, v in usable.items():
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in usable.items() if i != q and len(w) == len(v))
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert inner_product_search.top_by_inner_product(vectors.where("false"), F.col("id") % 100 == 0).count() == 0


def sentences(seed, n):
    """Made-up sentences with a fixed word order."""
    draw = random.Random(seed)
    who, does, what = ["cat", "dog", "bird", "fish"], ["sees", "likes", "finds"], ["food", "water", "home", "rain"]
    return [" ".join(f"the {draw.choice(who)} {draw.choice(does)} some {draw.choice(what)} ." for _ in range(8)) for _ in range(n)]


def test_masked_model_prefers_natural_order_in_unseen_texts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*sentences(1, 300), None, ""])], "doc_id long, text string, log_prob int")
    model = masked_lm.train(docs)
    draw, unseen = random.Random(4), sentences(2, 40)
    mixed = [" ".join(draw.sample(t.split(), len(t.split()))) for t in unseen]
    rows = [*enumerate([*unseen, *mixed]), (100, None), (101, " \n"), (102, "word " * 50_000)]
    got = {r.doc_id: r for r in masked_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert all(got[i].log_prob > got[i + 40].log_prob for i in range(40))
    assert [(got[i].n_words, got[i].log_prob, got[i].mean_log_prob) for i in (100, 101)] == [(0, 0.0, None)] * 2
    assert got[102].n_words == 50_000 and math.isfinite(got[102].log_prob)
    assert masked_lm.score_documents(docs, masked_lm.train(docs.where("false"))).count() == 302


def test_masked_scores_word_by_word(spark):
    """Every word has its own count, also those that tasks do not hold and those that the corpus lacks."""
    texts = ["a b b c c c d d d d", "a b c d e f g", None, "d d d", "b"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    model = masked_lm.train(docs, known=3)
    counts = collections.Counter(w for t in texts if t for w in t.split())
    assert len(model.known) == 3 and sorted(r.n for r in model.words.collect()) == [1, 1, 1, 2]
    single = {x: i for i, x in enumerate(sorted("bcd", key=lambda x: (-counts[x], hash_of(x))), 1)}
    kinds = {x: single.get(x, masked_lm.CLASSES - masked_lm.SHARED + hash_of(x) % masked_lm.SHARED) for x in "abcdefgz"}

    def log_prob(text):
        total, found = 0, [0, *(kinds[x] for x in text.split()), 0]
        for i, word in enumerate(text.split(), 1):
            same = [x for x in counts if kinds[x] == found[i]]
            weight = sum(counts[x] + 0.5 for x in same) + (0 if word in single else 0.5)
            total += model.in_context[found[i - 1], found[i + 1], found[i]] + math.log((counts[word] + 0.5) / weight)
        return total

    asked = ["a b c d", "e", "z b z", "d c b a e f g z", "e"]
    rows = spark.createDataFrame([(i // 2, t) for i, t in enumerate(asked)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.log_prob) for r in masked_lm.score_documents(rows, model).collect())
    want = sorted((i // 2, len(t.split()), log_prob(t)) for i, t in enumerate(asked))
    assert [g[:2] for g in got] == [x[:2] for x in want]
    assert [g[2] for g in got] == pytest.approx([x[2] for x in want], abs=1e-4)


def hash_of(word):
    return int(find_words(pa.array([word])).hash.astype("int64")[0])


def test_quality_of_unseen_texts_and_sites(spark):
    junk = ["BUY | NOW !!! $$$ cheap | cheap | cheap click click " * 4] * 3
    draw = random.Random(6)
    texts = [(t, 1) if i % 3 else (draw.choice(junk) + str(i), 0) for i, t in enumerate(sentences(5, 600))]
    rows = [(i, t, "bad" if not good else "good", "en", "x") for i, (t, good) in enumerate(texts)]
    rows += [(1000, sentences(8, 1)[0], None, None, None), (1001, None, "good", "en", "x"), (1002, "", "good", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, host string")
    labels = spark.createDataFrame([(i, good) for i, (_, good) in enumerate(texts[:300])] + [(1, None), (9999, 1)], "doc_id long, quality int")
    classifier = site_quality.train(docs, labels, F.col("quality") == 1)
    got = {r.doc_id: r for r in site_quality.judge_documents(docs, classifier).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].kept == bool(texts[i][1]) for i in range(300, 600)) >= 295
    assert got[1000].kept and not got[1001].kept and not got[1002].kept
    assert got[0].site_quality < 0.2 < 0.8 < got[1].site_quality
    assert site_quality.judge_documents(docs.where("false"), classifier).count() == 0


def test_toxic_words_that_are_rare_each(spark):
    """Made-up insults share a beginning, but hardly any whole word occurs twice; most texts are clean."""
    draw, texts = random.Random(9), sentences(10, 800)
    texts = [t + "".join(f" grobix{draw.randrange(10**6)}" for _ in range(2)) if i % 4 == 0 else t + f" word{draw.randrange(10**6)} item{i}"
             for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "web", "en") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    classifier = site_quality.train(docs, labels, F.lit(True), toxic=F.col("toxic") == 1)
    kept = {r.doc_id: r.kept for r in site_quality.judge_documents(docs, classifier).collect()}
    assert sum(kept[i] == (i % 4 > 0) for i in range(400, 800)) >= 396


def test_quality_without_labels_keeps_texts(spark):
    docs = spark.createDataFrame([(1, "some text", "a", "en"), (2, "other text", "a", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    classifier = site_quality.train(docs, labels, F.col("quality") == 1)
    assert [r.kept for r in site_quality.judge_documents(docs, classifier).collect()] == [True, True]


def test_vectors_are_sent_once_however_many_queries_there_are(spark, monkeypatch):
    monkeypatch.setattr(inner_product_search, "BLOCK", 16)
    vectors = spark.range(200).selectExpr("id", "array(double(id), 1D) AS v")
    rows = inner_product_search._pack(vectors, F.col("id") % 2 == 0, 3).collect()
    sent = [len(r.ids) // 8 for r in rows if not r.asks]
    assert sum(sent) == 200 and sum(len(r.ids) // 8 for r in rows if r.asks) == 3 * 100
