"""Packing documents into token sequences along a space-filling curve.

A document's hashed word counts are projected to four dimensions, where similar documents lie close
together.  Its position on a Hilbert curve through that space is its sort key.  The documents are
range-sorted by it, with bounds from a sample, and laid end to end, so a sequence holds neighbours on
the curve.  A document that
does not fit is cut, so every sequence is full.  What is left at the end of a range is cut into
sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.config import ship_package
from lakeline.llm.text import find_words, slices

#: Runs of white space that byte-level tokenizers may keep in one piece.
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
LONG_GAP = rf"{SPACE}{{3}}|{SPACE}{{2}}\z"
#: Marks a word that has no space before it; texts that hold it are not split.
BARE = "\0"
DIMS, LEVELS = 4, 10
#: Documents with one place on the curve are ordered by so many bits of a hash of their key.
TIE_BITS = 62 - DIMS * LEVELS
#: Text in one range, and about how many documents are sampled to find the bounds of the ranges.
RANGE_BYTES, SAMPLE = 128 << 20, 20_000


class Tokenizer:
    """A byte-level BPE tokenizer of the tokenizers library that remembers the ids of recent words.

    Such a tokenizer starts a new unit at every space before a word and at every line end, so a text's
    ids are those of its words, each with the space before it, and of its line ends.  Texts with longer
    gaps or with special tokens in them are given to the library whole.

    Words and ids lie in flat arrays, about 40 bytes for a word.  When more than ``keep_words`` are
    remembered, those that came up again most often stay, up to half as many.
    """

    def __init__(self, definition: str, keep_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the unit of parallel work
        self.library = tokenizers.Tokenizer.from_str(definition)
        self.special = [BARE, *(t.content for t in self.library.get_added_tokens_decoder().values())]
        self.line_end = self.library.encode("\n", add_special_tokens=False).ids
        self.keep_words = keep_words
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.words = pa.array([], pa.large_string())
        self.ids, self.size, self.again = np.empty(0, "<u4"), np.empty(0, np.int32), np.empty(0, np.int32)

    def __iter__(self) -> Iterator[str]:
        return iter(self.words.to_pylist())

    def __getitem__(self, word: str) -> np.ndarray:
        at = self.words.index(word).as_py()
        if at < 0:
            raise KeyError(word)
        return self.ids[self.size[:at].sum() :][: self.size[at]]

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words.  They go to the library as the lines of few texts, which costs far less than a text each.

        The ids are cut at the line ends.  White space at either end of a word could merge with a line end, and
        an empty word would merge the line ends around it, so these words go alone.
        """
        bare = [w[1:] if w[:1] == BARE else w for w in words]
        inner = np.array([len(self.line_end) == 1 and 0 < len(t) == len(t.strip()) for t in bare], bool)
        texts = [t if w[:1] == BARE else " " + w for w, t in zip(words, bare, strict=True)]
        lines, alone = np.flatnonzero(inner), np.flatnonzero(~inner)
        parts = ["\n".join([texts[i] for i in lines[a : a + 300]] + [""]) for a in range(0, len(lines), 300)]
        ids = np.concatenate([np.empty(0, "<u4"), *self._library_ids(parts)])
        ends = np.flatnonzero(ids == self.line_end[0])
        if len(ends) != len(lines):
            raise ValueError("this tokenizer joins line ends with the words beside them")
        others = self._library_ids([texts[i] for i in alone])
        self.words = pa.concat_arrays([self.words, pa.array([words[i] for i in [*lines, *alone]], pa.large_string())])
        self.ids = np.concatenate([self.ids, np.delete(ids, ends), *others])
        self.size = np.concatenate([self.size, np.diff(ends, prepend=-1) - 1, [len(o) for o in others]]).astype(np.int32)
        self.again = np.append(self.again, np.zeros(len(words), np.int32))

    def _forget(self) -> None:
        """Keep the words that came up again most often."""
        order = np.argsort(-self.again, kind="stable")[: self.keep_words // 2]
        kept = np.zeros(len(self.again), bool)
        kept[order[self.again[order] > 0]] = True
        self.words, self.ids = self.words.filter(pa.array(kept)), self.ids[np.repeat(kept, self.size)]
        self.size, self.again = self.size[kept], np.zeros(kept.sum(), np.int32)

    def encode_all(self, texts: pa.Array | list[str]) -> list[np.ndarray]:
        """Ids of each text, as the library gives them without added special tokens."""
        if len(self.words) > self.keep_words:
            self._forget()
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts)).cast(pa.large_string()).fill_null("")
        whole = pc.match_substring_regex(texts, LONG_GAP)
        for mark in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, mark))
        split = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), "\n", f" {BARE}\n {BARE}"), " ")
        words, count = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
        # The first word of a text has no space before it.
        first = np.zeros(len(words), bool)
        first[np.cumsum(count) - count] = True
        heads = self._library_ids(pc.if_else(whole, texts, words.filter(pa.array(first))).to_pylist())

        coded = words.filter(pa.array(~first)).dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self.words)
        unknown, known = coded.dictionary.filter(at.is_null()), len(self.words)
        self.again[at.drop_null().to_numpy()] += 1
        if len(unknown):
            self.learn(unknown.to_pylist())
            new = pc.index_in(unknown, value_set=self.words[known:]).to_numpy().astype(np.int32) + known
            at = pc.replace_with_mask(at, at.is_null(), pa.array(new))
        word = at.to_numpy()[coded.indices.to_numpy()]

        # Where each word's ids begin among those remembered, less where they go in the result.
        size = self.size[word].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(size)])
        begin = np.cumsum(self.size, dtype=np.int64) - self.size
        ids = self.ids[np.repeat(begin[word] - ends[:-1], size) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum(count - 1)])]
        return [np.concatenate([head, ids[a:b]]) for head, a, b in zip(heads, bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> Tokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return Tokenizer(definition)


def hilbert_key(points: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Positions of integer points (rows, each coordinate below 2**levels) on the Hilbert curve.

    From the highest bit down, each coordinate with that bit set mirrors the lower bits of the first
    coordinate, and each without it swaps them with the first; a Gray decoding then orders the cells.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(levels - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(levels - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(levels - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> level) & 1)
    return key


def curve_keys(texts: pa.Array) -> np.ndarray:
    """The Hilbert key of every text; one without words lies in the middle of the space."""
    words = find_words(texts, lower=True)
    count = np.diff(words.first)
    points = np.empty((len(texts), DIMS))
    for i in range(DIMS):
        sign = ((words.hash >> np.uint64(16 * i)) & np.uint64(0xFFFF)).astype(np.float64) / 32767.5 - 1
        total = np.concatenate([[0], np.cumsum(sign)])
        points[:, i] = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(count, 1)
    return hilbert_key(np.minimum((np.tanh(4 * points) + 1) * (1 << LEVELS - 1), (1 << LEVELS) - 1).astype(np.int64))


class Layout:
    """Documents laid end to end, from which whole sequences are taken."""

    def __init__(self, sequence: int):
        self.sequence, self.waiting, self.size = sequence, deque(), 0

    def add(self, doc: object, ids: np.ndarray) -> None:
        self.waiting.append((doc, 0, ids, len(ids)))
        self.size += len(ids)

    def take(self, sizes: list[int]) -> Iterator[tuple]:
        """The pieces of the next sequences of these sizes."""
        for size in sizes:
            offset = 0
            while offset < size:
                doc, start, ids, total = self.waiting.popleft()
                part, rest = ids[: size - offset], ids[size - offset :]
                if len(rest):
                    self.waiting.appendleft((doc, start + len(part), rest, total))
                yield doc, start, len(part), part.tobytes(), total, self.sequence, offset
                offset += len(part)
            self.sequence += 1
            self.size -= size


def range_bounds(placed: DataFrame, parts: int | None) -> np.ndarray:
    """Upper bounds of ranges with about as much text each, from sampled documents (place, size, share of all)."""
    sample = placed.toPandas().sort_values("place")
    size = sample["size"].to_numpy(np.float64) + 1
    if parts is None:
        whole = size.sum() / sample["share"].iloc[0] if len(sample) else 0
        parts = max(3 * placed.sparkSession.sparkContext.defaultParallelism, int(whole // RANGE_BYTES) + 1)
    at = np.searchsorted(np.cumsum(size), size.sum() * np.arange(1, parts) / parts)
    return sample["place"].to_numpy(np.int64)[at] if len(sample) else np.zeros(parts - 1, np.int64)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0, text: str = "text",
                   key: str = "doc_id", parts: int | None = None) -> DataFrame:
    """Pack every whole document, ended by ``end_id``, into sequences of at most ``length`` ids.

    One row per piece: key, start, length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset.  A null or empty text is its end id alone.  Equal documents share a place on the
    curve and are ordered by a hash of ``key``, so a large group of copies is spread over several ranges.
    There are ``parts`` ranges, by default one for each 128 MB of text, or three for each core if that is more.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()
    fields = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def places(batch: pa.RecordBatch) -> np.ndarray:
        return (curve_keys(batch.column("text")) << TIE_BITS) | batch.column("tie").to_numpy(zero_copy_only=False)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            size = pc.binary_length(batch.column("text")).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(places(batch)), size, pa.array(np.full(len(size), share))], ["place", "size", "share"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            at = places(batch)
            part = np.searchsorted(bounds, at).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("text"), pa.array(at), pa.array(part)], ["key", "text", "place", "part"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition)
        layout = Layout(TaskContext.get().partitionId() << 32)

        def rows(sizes: list[int], key_type: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*layout.take(sizes), strict=True)) or [[]] * len(fields)
            kinds = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], fields)

        key_type = None
        for batch in slices(batches):
            key_type = batch.column("key").type
            for doc, ids in zip(batch.column("key").to_pylist(), tokenizer.encode_all(batch.column("text")), strict=True):
                layout.add(doc, np.append(ids, np.uint32(end_id)))
            yield rows([length] * (layout.size // length), key_type)
        if layout.size:
            yield rows([1 << i for i in reversed(range(layout.size.bit_length())) if layout.size >> i & 1], key_type)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.pmod(F.xxhash64(key), F.lit(1 << TIE_BITS)).alias("tie"))
    share = min(1.0, SAMPLE / max(docs.count(), 1))
    bounds = range_bounds(rows.sample(share, seed=1).mapInArrow(measure, "place long, size long, share double"), parts)
    ordered = (rows.mapInArrow(place, f"key {kind}, text string, place long, part int").repartitionById(len(bounds) + 1, "part")
               .sortWithinPartitions("place", "key").select("key", "text"))
    return ordered.mapInArrow(
        pack, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("key", key)


def packed_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of :func:`pack_documents` with a CRC-32 in place of their ids."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
