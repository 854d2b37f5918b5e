"""Exact copies, near copies and repeated passages against brute force on small made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lakeline.llm import exact_dedup, repeated_passages, shingle_join

SCHEMA = "doc_id long, text string, id string, hash int, n int, component string"
ODD = [None, "", " \t", "one", "one two", "a b c d", "a b c d", "A B C D e", "\x1f\x85 x", "é e\u0301"]


def table(spark, texts):
    """Documents with extra columns named like those that the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, None, "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def invented(seed, n, size=40, vocabulary=3000):
    """Texts of random words."""
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(vocabulary)}" for _ in range(size)) for _ in range(n)]


@pytest.mark.parametrize("content_hash", [F.md5, lambda body: F.lit("same")], ids=["md5", "all hashes collide"])
def test_exact_copies(spark, content_hash):
    texts = [*ODD, "ab c", "a  bc", "abc\n", "abd", None, *["copy of one"] * 30]
    got = {r.doc_id: r for r in exact_dedup.group_copies(table(spark, texts), content_hash=content_hash).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    assert len(got) == len(texts)
    for i, body in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == body]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(group), i == keep)
        assert got[i].text_sha256 == hashlib.sha256(body.encode()).hexdigest()


def test_dropping_copies_keeps_columns_and_rows_without_a_key(spark):
    docs = table(spark, ["a b", "ab", "c"])
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 2]
    keyless = spark.createDataFrame([(None, "ab"), (3, "ab"), (4, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id for r in exact_dedup.drop_copies(keyless).collect()), key=str) == [4, None]


def shingles(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def expected_groups(texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, p in enumerate(sets):
        for j in range(i):
            q = sets[j]
            if p and q and 100 * len(p & q) >= 75 * len(p | q) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, label, strict=True))}


def near_texts():
    draw = random.Random(5)
    texts = [*ODD, *invented(1, 40)]
    for base in invented(2, 6, size=60):  # families of edited copies, some of them near the limit
        texts.append(base)
        for _ in range(15):
            edited = draw.choice(texts[-3:] if draw.random() < 0.5 else [base]).split(" ")
            for _ in range(draw.randrange(3)):
                edited[draw.randrange(len(edited))] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(edited) if len(edited) > 20 else base)
    return texts


@pytest.mark.parametrize("few", [shingle_join.FEW, 1], ids=["pairs", "hubs and families"])
def test_near_copies(spark, monkeypatch, few):
    monkeypatch.setattr(shingle_join, "FEW", few)
    if few == 1:
        monkeypatch.setattr(shingle_join, "BLOCK", 7)
    texts = near_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_groups(table(spark, texts)).collect()}
    assert got == expected_groups(texts)


def test_repeated_rows_count_as_one_document(spark):
    text = invented(3, 1)[0]
    docs = table(spark, [text, text + " end"])
    got = shingle_join.near_duplicate_groups(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(0, 0), (0, 0), (1, 0), (1, 0)]


def expected_passages(texts):
    first, split = {}, [words(t) for t in texts]
    for i, found in enumerate(split):
        for j in range(len(found) - 49):
            first.setdefault(tuple(found[j : j + 50]), i)
    out = {}
    for i, found in enumerate(split):
        gone = {k for j in range(len(found) - 49) if first[tuple(found[j : j + 50])] < i for k in range(j, j + 50)}
        out[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    return out


@pytest.mark.parametrize("group", [repeated_passages.GROUP, 3], ids=["whole groups", "split groups"])
def test_repeated_passages(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    passage, short, other = invented(7, 1, 90)[0], invented(8, 1, 49)[0], invented(9, 1, 50)[0]
    around = invented(11, 30, 70)
    texts = [*ODD, *around[:5], passage, f"{around[5]} {passage} {around[6]}", f"{passage} {passage}", short, f"{short} x",
             other, f"{other}\n{around[7]}", "same " * 300, "same " * 49, "same " * 60, f"{around[8]}\t{' '.join(passage.split()[20:75])}"]
    texts += [f"{a} {passage} {other}" for a in around[9:25]]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeats(table(spark, texts)).collect()}
    assert got == expected_passages(texts)


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("false")
    assert exact_dedup.group_copies(none).count() == 0
    assert shingle_join.near_duplicate_groups(none).count() == 0
    assert repeated_passages.kept_digests(none).count() == 0
