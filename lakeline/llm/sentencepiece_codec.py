"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A word starts as single characters.  An agenda holds every pair of neighbouring symbols whose
union is in the vocabulary, best score first and leftmost among equals; taking a pair merges it
and adds the pairs that the new symbol forms.  Characters outside the vocabulary become byte
pieces.  No piece joins a space to what stands before it, so words are merged apart and recent
ones are remembered.  For every Arrow batch, the words merged for it are encoded and decoded by the
sentencepiece library too; a difference fails the job instead of passing on wrong ids.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.config import ship_package
from lakeline.llm.text import slices

SPACE = "▁"


class Codec(dict):
    """A vocabulary with its merge agenda.  As a dict it maps recent words to their ids as packed int32.

    Only models that keep the text as it is (identity normalisation, a leading space added, byte
    fallback) and whose pieces hold spaces at their start alone are supported; others raise
    ``ValueError``.  ``keep_words`` bounds the memory for remembered words.
    """

    def __init__(self, model: bytes, keep_words: int = 1_000_000):
        super().__init__()
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.keep_words = keep_words
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.raw: dict[int, int] = {}
        self.bytes = [b""] * lib.get_piece_size()
        self.unchecked: list[tuple[str, bytes]] = []
        self.parts: dict[str, bytes] = {}
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self.raw[int(piece[3:-1], 16)] = i
                self.bytes[i] = bytes([int(piece[3:-1], 16)])
            elif lib.is_unknown(i):
                self.bytes[i] = " ⁇ ".encode()
            elif not lib.is_control(i):
                self.ids[piece], self.scores[piece] = i, -lib.get_score(i)
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        #: Neighbouring characters of some piece; no merge crosses any other border.
        self.joined = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        probe = "  Å ﬁ  x "
        if len(self.raw) < 256 or lib.decode(lib.encode(probe)) != probe or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model normalises text, lacks byte pieces or joins words")

    def merge(self, word: str) -> bytes:
        """Packed ids of a string without spaces inside (a space at its start is U+2581)."""
        scores, symbols, n = self.scores, list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(scores[pair], i, pair) for i in range(n - 1) if (pair := word[i : i + 2]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if right == n or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                if (new := pair + symbols[right]) in scores:
                    heapq.heappush(agenda, (scores[new], left, new))
            if (i := before[left]) >= 0 and (new := symbols[i] + pair) in scores:
                heapq.heappush(agenda, (scores[new], i, new))
        out: list[int] = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            out += [known] if known is not None else [self.raw[b] for b in symbol.encode()]
        return struct.pack(f"<{len(out)}i", *out)

    def __missing__(self, word: str) -> bytes:
        whole, found, at = SPACE + word, [], 0
        for end in range(1, len(whole) + 1):
            if end == len(whole) or whole[end - 1 : end + 1] not in self.joined:
                part = whole[at:end]
                if (ids := self.parts.get(part)) is None:
                    ids = self.merge(part)
                    if len(part) < 50:
                        self.parts[part] = ids
                found.append(ids)
                at = end
        ids = b"".join(found)
        if word:  # the library gives an empty text no space of its own
            self.unchecked.append((word, ids))
        if len(word) < 100:
            self[word] = ids
        return ids

    def check(self) -> None:
        """Compare the words met since the last call with the library; forget words beyond the bound."""
        words = [word.replace(SPACE, " ") for word, _ in self.unchecked]
        theirs = self.library.encode(words, num_threads=1)
        for (word, own), ids, text in zip(self.unchecked, theirs, self.library.decode(theirs), strict=True):
            if own != struct.pack(f"<{len(ids)}i", *ids) or self.decode(np.frombuffer(own, "<i4")) != text:
                raise ValueError(f"ids differ from the sentencepiece library in a word of {len(word)} characters")
        self.unchecked = []
        for known in (self, self.parts):
            if len(known) > self.keep_words:
                known.clear()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without an end id."""
        if not text:
            return np.empty(0, np.int32)
        text = text.replace(SPACE, " ")
        if "  " not in text and text[0] != " " and text[-1] != " ":
            words = text.split(" ")
        else:
            words = [w[1:].replace(" ", SPACE) for w in re.findall(" +[^ ]*", " " + text)]
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are not UTF-8 each become U+FFFD."""
        data = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        data = data[1:] if data[:1] == b" " else data
        try:
            return data.decode()
        except UnicodeDecodeError:
            kept = data.decode(errors="surrogateescape")
            return re.sub("[\udc80-\udcff]", "�", kept)


@lru_cache(maxsize=1)
def shared_codec(model: bytes) -> Codec:
    """One codec for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return Codec(model)


def encode_documents(docs: DataFrame, model_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode and decode every whole text: key, ids (with the end id) and decoded.

    A null text counts as empty and yields the end id alone.  Other columns are not carried, so
    they may have any name.  The model is read here and sent with the job, because executors
    need not see ``model_path``.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(model)
        end = codec.library.eos_id()
        for batch in slices(batches, limit=1 << 20):
            ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            codec.check()
            decoded = [codec.decode(i) for i in ids]
            ids = [np.append(i, np.int32(end)) for i in ids]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(decoded)],
                ["key", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)


def encoded_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids, and digests of its ids and of the text decoded from them."""
    return encode_documents(docs, model_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
