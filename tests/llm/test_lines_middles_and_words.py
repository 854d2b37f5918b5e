"""Repeated lines, fill-in-the-middle texts and ranked word search against brute-force versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lakeline.llm import fill_in_middle, lexical_search, repeated_lines

GAPS = " \t\n\x0b\x0c\r"


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def line_texts():
    """Made-up texts with repeated, short, blank, odd and very common lines."""
    draw = random.Random(5)
    pool = [f"Line number {i} of the pool" for i in range(40)] + ["short", "ééééé éééé", "éééééééééé", "ÀÉÎ ten chars", "   ", "\t padded line here \x0b", "padded line HERE", "a\x1cb nothing stripped\x1c"]
    texts = ["\n".join(draw.choice(pool) for _ in range(draw.randrange(12))) for _ in range(120)]
    texts += [None, "", "\n", "\n\n", "\r\n", "only one document has this line\nonly one document has this line", "a very common line\n" * 3000]
    return texts + [f"A very common line\nown line of document {i}" for i in range(60)] + ["x" * 200_000] * 2


def test_repeated_lines(spark):
    texts = line_texts()
    order = random.Random(1).sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(i, texts[i], "k", 7) for i in order], "doc_id long, text string, line string, key int").repartition(5)
    keys = [[fold(line.strip(GAPS)) for line in (t or "").split("\n")] for t in texts]
    holders = defaultdict(set)
    for i, own in enumerate(keys):
        for k in own:
            holders[k].add(i)
    got = {r.doc_id: r for r in repeated_lines.kept_line_digests(docs).collect()}
    left = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line, k in zip(lines, keys[i], strict=True) if len(k) < 10 or len(holders[k]) < 2 or min(holders[k]) == i]
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept))), i
        assert left[i] == "\n".join(kept)


def test_repeated_lines_with_full_filters(spark, monkeypatch):
    """Filters that know every hash suspect all lines; the exact comparison still keeps the right ones."""
    docs = spark.createDataFrame([(1, "a line of one document\nshared by the two"), (2, "shared by the two\nanother of one document"), (None, "shared by the two\nof no document")], "doc_id long, text string")
    monkeypatch.setattr(repeated_lines, "find_repeated", lambda rows, shortest: repeated_lines.RepeatedLines({i: b"\xff" * (repeated_lines.TWICE_BITS // 8) for i in range(256)}))
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert got == {1: "a line of one document\nshared by the two", 2: "another of one document", None: "of no document"}


def test_rows_with_one_key_are_one_document(spark):
    docs = spark.createDataFrame([(3, "the same line twice\nmore"), (3, "the same line twice\nmore")], "doc_id long, text string")
    assert [r.n_dropped for r in repeated_lines.drop_repeated_lines(docs).collect()] == [0, 0]


def test_fill_in_middle(spark):
    draw = random.Random(2)
    letters = "ab é日\U0001f9ff\n\0"
    texts = [None, "", "a", "é", "text with <S> in it", "<P", "<S", "M>", "<<<<SSS>>>", "日" * 5000, "plain English text " * 20_000]
    texts += ["".join(draw.choice(letters + "<PSM>" * (i % 3 == 0)) for _ in range(draw.randrange(60))) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, output string, draw0 int").repartition(3)
    whole = {r.doc_id: r for r in fill_in_middle.fill_in_middle(docs).collect()}
    digests = {r.doc_id: r for r in fill_in_middle.fill_in_middle_digests(docs).collect()}
    assert len(whole) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        h = [int(sha(f"1:{i}")[8 * j : 8 * j + 8], 16) for j in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}")
        r = whole[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(text), *want), i
        assert (digests[i].output_sha256, digests[i].restored_sha256) == (sha(want[3]), sha(text)), i
    assert {r.form for r in whole.values()} == {"plain", "spm", "psm"}


def best_documents(docs, items, k):
    """Score every document for every item."""
    found = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold(t or "")) for i, t in docs}
    n_docs, n_words = sum(bool(w) for w in found.values()), sum(map(len, found.values()))
    holding = Counter(w for words in found.values() for w in set(words))
    counts = {i: Counter(words) for i, words in found.items()}
    for item, text in items:
        scores = []
        asked = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold(text or "")))
        for i, words in found.items():
            m = 50 + 50 * len(words) * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * counts[i][w] // (1000 * counts[i][w] + 20 * m)) for w in asked if counts[i][w])
            scores += [(-score, i)] * (score > 0)
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


def search_case():
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["Émile", "naïve", "日本", "7"]
    texts = [" ,".join(vocabulary[min(int(draw.expovariate(0.12)), 63)] for _ in range(draw.randrange(30))) for _ in range(500)]
    texts += [None, "", "...", "W1-w1_w2", "w3 " * 4000] + texts[:100]
    items = [(0, "w1 w2 w50 w59"), (1, None), (2, "unheard-of"), (3, "w0"), (4, "ÉMILE Émile naïve W40"), (5, " ".join(vocabulary)), (7, "w58 w57 w1 w0 日本 7")]
    return list(enumerate(texts)), items + [(10 + i, " ".join(draw.sample(vocabulary, 6))) for i in range(30)]


def test_ranked_search(spark):
    docs, items = search_case()
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, item string").repartition(2)
    got = lexical_search.search_documents(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(best_documents(docs, items, 50))


@pytest.mark.parametrize(("k", "block", "segment"), [(1, 2, 600), (5, 4, 97), (20, 16, 300), (50, 3, 10)])
def test_skipped_lists_and_blocks(monkeypatch, k, block, segment):
    """Small blocks and segments make the search skip lists and blocks often; nothing may be lost."""
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", segment)
    docs, items = search_case()
    found = {i: lexical_search.words_of((t or "").encode()) for i, t in docs}
    numbers = {w: i for i, w in enumerate(sorted({w for _, t in items for w in lexical_search.words_of((t or "").encode())}))}
    holding = Counter(w for words in found.values() for w in set(words))
    corpus = lexical_search.Corpus(sum(map(bool, found.values())), sum(map(len, found.values())), np.array([holding[w] for w in numbers]))
    asked = [np.array(sorted({numbers[w] for w in lexical_search.words_of((t or "").encode())}), np.int64) for _, t in items]
    batch = pa.record_batch({"key": [i for i, _ in docs], "text": pa.array([t and t.encode() for _, t in docs], pa.binary())})
    got = lexical_search.search_batches([batch], numbers, asked, corpus, k)
    rows = [(item, rank, key, score) for (item, _), (keys, scores) in zip(items, got, strict=True)
            for rank, (key, score) in enumerate(zip(keys.tolist(), scores.tolist(), strict=True), 1)]
    assert sorted(rows) == sorted(best_documents(docs, items, k))


def test_items_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_A_PASS", 2)
    docs = [(i, f"w{i % 4} w{i % 3}") for i in range(30)]
    items = [(i, f"w{i} w2") for i in range(6)]
    got = lexical_search.search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 3).collect()
    assert sorted(map(tuple, got)) == sorted(best_documents(docs, items, 3))


def test_documents_without_an_id_rank_last(spark):
    docs = spark.createDataFrame([(None, "one word"), (4, "one word"), (5, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in lexical_search.search_documents(docs, items).orderBy("rank").collect()] == [(1, 4), (2, None)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert repeated_lines.kept_line_digests(docs).count() == 0
    assert fill_in_middle.fill_in_middle_digests(docs).count() == 0
    assert lexical_search.search_documents(docs, items).count() == 0
    assert lexical_search.search_documents(items.withColumnRenamed("item_id", "doc_id"), items.where("false")).count() == 0
