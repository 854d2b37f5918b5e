"""Tokenising and packing against the libraries themselves, as exact round trips."""

import hashlib
import os

import numpy as np
import pytest
import sentencepiece
import tokenizers

from lakeline.llm import curve_packing, sentencepiece_codec

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")

TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "Hello  world\n\nnew   line\t tab", "▁ ▁▁x", "naïve Ångström ﬁn", "日本語のテキスト です",
    "emoji 👩‍👩‍👧 \U0001f9ff", "nul\0byte here", "<s> </s> <unk> <0x41> <|endoftext|>", "x" * 5000, "word " * 3000, "\r\n\x0b\x0c", "word " * 3000,
    "Trailing gap   ", "\n\nab\n c \n", "Приве́т, мир!", "1234567890 12,5 %",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd made-up texts; the extra columns are named like those that the operators use inside."""
    return spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, key string, ids int").repartition(3)


def test_sentencepiece_ids_equal_the_library(docs):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in sentencepiece_codec.encode_documents(docs, path).collect()}
    digests = {r.doc_id: r for r in sentencepiece_codec.encoded_digests(docs, path).collect()}
    assert len(got) == len(digests) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_eos=True)
        assert got[i].ids == ids, text
        assert got[i].decoded == library.decode(ids), text
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_packed_pieces_join_to_the_library_ids(docs):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = tokenizers.Tokenizer.from_file(path)
    pieces = curve_packing.pack_documents(docs, path, length=64, parts=3).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0], text
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())


def test_word_ids_whatever_is_learnt_last():
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as f:
        tokenizer = curve_packing.Tokenizer(f.read())
    bare = curve_packing.BARE
    for words in (["one", "two", bare], [bare, "one", "two"], [bare]):
        tokenizer.clear()
        tokenizer.learn(words)
        for word in words:
            text = word[1:] if word[:1] == bare else f" {word}"
            assert np.frombuffer(tokenizer[word], "<u4").tolist() == tokenizer.library.encode(text, add_special_tokens=False).ids


def test_empty_tables(docs):
    none = docs.where("false")
    assert sentencepiece_codec.encoded_digests(none, f"{TOKENIZERS}/piece_bpe_32k.model").count() == 0
    assert curve_packing.packed_digests(none, f"{TOKENIZERS}/byte_bpe_50k.json").count() == 0


def test_curve_visits_neighbouring_cells():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    keys = curve_packing.hilbert_key(cells, levels=3)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_words_that_come_up_again_stay_remembered():
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as f:
        tokenizer = curve_packing.Tokenizer(f.read(), keep_words=10)
    tokenizer.encode_all(["x the cat"])
    tokenizer.encode_all(["x the " + " ".join(f"w{i}" for i in range(20))])
    got = tokenizer.encode_all(["x dog"])
    assert set(tokenizer) == {"the", "dog"}
    assert got[0].tolist() == tokenizer.library.encode("x dog", add_special_tokens=False).ids


def test_the_most_used_words_stay_when_too_many_came_up_again():
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as f:
        tokenizer = curve_packing.Tokenizer(f.read(), keep_words=4)
    for text in ("x a b c", "x a b c", "x a b", "x d e", "x"):
        tokenizer.encode_all([text])
    assert set(tokenizer) == {"a", "b"}


def test_white_space_of_every_kind_beside_words():
    """Made-up texts of odd white space, marks and letters."""
    with open(f"{TOKENIZERS}/byte_bpe_50k.json", encoding="utf-8") as f:
        tokenizer = curve_packing.Tokenizer(f.read(), keep_words=500)
    parts = np.array(["a", "B", "ü", "'s", "12", ",", " ", " ", "\n", "\t", "\r", "\u00a0", "\x0b", "\x1c", "\x85", "\u3000", "\u200b", "日本", "\0"])
    picks = np.random.default_rng(3).integers(0, len(parts), (4000, 9))
    for rows in np.split(picks, 8):
        texts = ["".join(parts[row]) for row in rows]
        expected = [e.ids for e in tokenizer.library.encode_batch(texts, add_special_tokens=False)]
        assert [ids.tolist() for ids in tokenizer.encode_all(texts)] == expected
