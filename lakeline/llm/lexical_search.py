"""Ranked search for words over all documents, by Block-Max MaxScore.

Every task indexes its documents in segments, for the words that are asked for.  The list of a word
holds its documents in order, in blocks of gaps and counts, each with the highest score in it.

An item's lists are sorted by their highest scores.  Those at the low end, which together cannot lift a
document among the best so far, are not essential: a document that only they hold is never looked at.
The essential lists are read whole.  For the documents found there, the other lists are asked from the
highest down, and a document whose best score in its block of such a list would not be enough is
dropped before the block is decoded.  Tasks return their best documents, which are merged.

Scores are whole numbers: a word's weight from how rare it is, times its share in a document.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.config import ship_package, work_root
from lakeline.llm.text import slices

#: Letters and digits, A-Z in lower case, and all bytes of other characters; the rest separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
BLOCK = 128
#: Limits of a segment: gaps must fit in 16 bits, and a task's memory must hold it.
SEGMENT_DOCS, SEGMENT_WORDS = 1 << 16, 1 << 22
#: Items answered in one pass over the documents.
ITEMS_A_PASS = 10_000
NO_KEY = np.iinfo(np.int64).max


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class Corpus:
    """What scores need to know of all documents: how many have words, their words, and those with each word asked for."""

    docs: int
    words: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.docs + 2) / (2 * n + 1))) for n in self.holding.tolist()], np.int64)

    def shares(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What ``count`` occurrences in a document of ``length`` words are worth, per unit of weight."""
        return 1_000_000_000 * count // (1000 * count + 20 * (50 + 50 * length * self.docs // max(self.words, 1)))


class Segment:
    """The inverted index of some documents: one row of 128 gaps and counts for each block."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray, words: np.ndarray, owners: np.ndarray, corpus: Corpus, weights: np.ndarray):
        """``words`` are numbers of words asked for, as they occur, and ``owners`` the documents with them."""
        self.keys, self.lengths, self.corpus, self.weights = keys, lengths, corpus, weights
        pairs, count = np.unique(words.astype(np.int64) * SEGMENT_DOCS + owners, return_counts=True)
        word, doc = pairs // SEGMENT_DOCS, pairs % SEGMENT_DOCS
        size = np.bincount(word, minlength=len(weights))
        blocks = -(-size // BLOCK)
        self.first = np.concatenate([[0], np.cumsum(blocks)])
        rank = np.arange(len(pairs)) - np.repeat(np.cumsum(size) - size, size)
        row, column = self.first[word] + rank // BLOCK, rank % BLOCK
        starts = np.flatnonzero(column == 0)
        self.start = doc[starts]
        gap = np.diff(doc, prepend=0)
        gap[starts] = 0
        self.gaps = np.zeros((len(starts), BLOCK), np.uint16)
        self.gaps[row, column] = gap
        self.counts = np.zeros((len(starts), BLOCK), np.min_scalar_type(int(count.max(initial=0))))
        self.counts[row, column] = count
        score = weights[word] * corpus.shares(count, lengths[doc])
        self.best = np.maximum.reduceat(score, starts) if len(starts) else score
        self.highest = np.zeros(len(weights), np.int64)
        held = np.flatnonzero(size)
        if len(held):
            self.highest[held] = np.maximum.reduceat(self.best, self.first[held])

    def decode(self, blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores in blocks of lists with these weights; a block's unused end repeats its last document with score 0."""
        doc = self.start[blocks, None] + np.cumsum(self.gaps[blocks], axis=1, dtype=np.int64)
        return doc.ravel(), (weights[:, None] * self.corpus.shares(self.counts[blocks].astype(np.int64), self.lengths[doc])).ravel()

    def search(self, words: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best, with their scores; all score at least ``least``."""
        words = words[self.highest[words] > 0]
        words = words[np.argsort(self.highest[words], kind="stable")]
        reach = np.cumsum(self.highest[words])
        spare = int(np.searchsorted(reach, least))
        essential = words[spare:]
        if not len(essential):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        size = self.first[essential + 1] - self.first[essential]
        blocks = np.concatenate([np.arange(self.first[w], self.first[w + 1]) for w in essential])
        doc, score = self.decode(blocks, np.repeat(self.weights[essential], size))
        # Sums of whole numbers stay exact in doubles up to 2**53.
        total = np.bincount(doc, score, len(self.keys)).astype(np.int64)
        found = np.flatnonzero(total)
        for i in range(spare - 1, -2, -1):
            total_found = total[found]
            if len(found) > k:
                least = max(least, int(np.partition(total_found, -k)[-k]))
            found = found[total_found + (reach[i] if i >= 0 else 0) >= least]
            if i < 0 or not len(found):
                break
            word, below = words[i], reach[i - 1] if i else 0
            lo, hi = self.first[word], self.first[word + 1]
            block = lo + np.searchsorted(self.start[lo:hi], found, side="right") - 1
            block_best = np.where(block >= lo, self.best[np.maximum(block, lo)], 0)
            enough = total[found] + block_best + below >= least
            found, block = found[enough], block[enough]
            asked = np.unique(block[block >= lo])
            if len(asked):
                doc, score = self.decode(asked, np.full(len(asked), self.weights[word]))
                at = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                total[found] += np.where(doc[at] == found, score[at], 0)
        return found, total[found]


def _segments(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int], corpus: Corpus) -> Iterator[Segment]:
    keys, lengths, found, sizes, held = [], [], [], [], 0
    weights = corpus.weights()

    def segment() -> Segment:
        return Segment(np.concatenate(keys), np.array(lengths, np.int64), np.array(found, np.int64), np.repeat(np.arange(len(sizes)), sizes), corpus, weights)

    for batch in batches:
        for part in slices([batch]):
            for a in range(0, part.num_rows, SEGMENT_DOCS):
                piece = part.slice(a, SEGMENT_DOCS)
                if keys and (len(lengths) + piece.num_rows > SEGMENT_DOCS or held > SEGMENT_WORDS):
                    yield segment()
                    keys, lengths, found, sizes, held = [], [], [], [], 0
                keys.append(piece.column("key").to_numpy(zero_copy_only=False))
                for text in piece.column("text").to_pylist():
                    words = words_of(text)
                    known = [numbers[w] for w in words if w in numbers]
                    lengths.append(len(words))
                    found.extend(known)
                    sizes.append(len(known))
                    held += len(known)
    if keys:
        yield segment()


def search_batches(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int], items: list[np.ndarray], corpus: Corpus, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys and scores of the ``k`` best documents in the batches (key, text) for each item, best first.

    What one segment finds sets the score that documents of the next must reach.
    """
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)
    for segment in _segments(batches, numbers, corpus):
        for i, words in enumerate(items):
            keys, scores = best[i]
            doc, score = segment.search(words, int(scores[-1]) if len(scores) == k else 1, k)
            if len(doc):
                keys, scores = np.concatenate([keys, segment.keys[doc]]), np.concatenate([scores, score])
                order = np.lexsort((keys, -scores))[:k]
                best[i] = keys[order], scores[order]
    return best


def _rank(rows: DataFrame, k: int, *within: str) -> DataFrame:
    order = Window.partitionBy("item", *within).orderBy(F.desc("score"), "key")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _answer(rows: DataFrame, items: list[set[bytes]], k: int) -> DataFrame:
    """The best rows (item, rank, key, score) for each set of words, an item being its place in the list."""
    spark = rows.sparkSession
    numbers = {w: i for i, w in enumerate(sorted(set().union(*items)))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, docs, words = np.zeros(len(numbers), np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = words_of(text)
                docs += bool(found)
                words += len(found)
                holding[[numbers[w] for w in set(found) if w in numbers]] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held.tolist()]), pa.array([docs, words, *holding[held].tolist()])], ["word", "n"])

    sums = {r["word"]: r["n"] for r in rows.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    corpus = Corpus(sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(len(numbers))], np.int64))
    sent = spark.sparkContext.broadcast((numbers, [np.array(sorted(map(numbers.get, words)), np.int64) for words in items], corpus))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = search_batches(batches, *sent.value, k)
        item = np.repeat(np.arange(len(best)), [len(keys) for keys, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(np.concatenate([x for x, _ in best])), pa.array(np.concatenate([x for _, x in best])),
             pa.array(np.full(len(item), TaskContext.get().partitionId() % 1024))], ["item", "key", "score", "heap"])

    heaps = rows.mapInArrow(search, "item long, key long, score long, heap long")
    # With very many tasks, their answers to one item are merged in two steps.
    return _rank(_rank(heaps, k, "heap"), k).select("item", "rank", "key", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, text: str = "text", key: str = "doc_id", item_text: str = "text",
                     item_key: str = "item_id") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item key, rank (from 1), key, score.

    Only scores above 0 count, and equal ones are ranked by key, a null key last.  ``key`` must hold whole
    numbers.  Each row of ``docs`` is a document of its own; each different key of ``items`` is one item
    with the words of all its rows, once each.  Null or empty texts have no words and are never found.
    Items are answered in passes of about 10,000, so the driver and the tasks hold no more of them.
    Other columns are not carried, so they may have any name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    kind = items.schema[item_key].dataType
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).cast("binary").alias("text"))
    asked = items.select(F.col(item_key).alias("id"), F.col(item_text).cast("binary").alias("text"))
    passes = max(1, -(-asked.count() // ITEMS_A_PASS))
    found = None
    for i in range(passes):
        words: dict[object, set[bytes]] = defaultdict(set)
        for item in asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toLocalIterator():
            words[item["id"]].update(words_of(item["text"]))
        if not words:
            continue
        names = spark.createDataFrame(list(enumerate(words)), f"item long, id {kind.simpleString()}")
        best = _answer(rows, list(words.values()), k).join(F.broadcast(names), "item")
        best = best.select(F.col("id").alias(item_key), F.col("rank").cast("int").alias("rank"), F.nullif("key", F.lit(NO_KEY)).alias(key), "score")
        best = best.checkpoint() if passes > 1 else best
        found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], f"`{item_key}` {kind.simpleString()}, rank int, `{key}` long, score long")
    return found
