"""Language-model scores by masked pseudo-likelihood.

Every word is predicted from the words on both its sides.  Its probability has two factors:

- the class of the word given the classes of its neighbours, from a small network;
- the word given its class, from its count in the corpus.

The most frequent words are classes of their own and the others share classes by their hash.  Counts are
kept for every word of the corpus, in a table by the word's full 64-bit hash.  Tasks hold the ``KNOWN``
most frequent words; the others meet their counts in a join.  The network is trained in full batches on
the counts of (left, middle, right) classes in all documents, which hold all that it can learn from them.
A document's score is the sum of its words' log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.config import ship_package, work_root
from lakeline.llm.text import Words, find_words, slices

#: Class 0 is the border of a text; the last SHARED classes hold several words each.
CLASSES = 64
SHARED = 16
#: Words that every task holds, at most: 24 bytes each.
KNOWN = 1 << 18


@dataclass
class Model:
    """``words`` holds the corpus's words outside ``known`` (sorted hashes) with their counts n.

    ``count`` and ``kind`` (the class) go with ``known``, ``total`` is the weight of each class, and
    ``in_context`` holds log-probabilities by left, right and middle class.
    """

    words: DataFrame
    known: np.ndarray
    count: np.ndarray
    kind: np.ndarray
    total: np.ndarray
    in_context: np.ndarray


def shared_class(words: np.ndarray) -> np.ndarray:
    return CLASSES - SHARED + (words & (SHARED - 1))


def places(words: Words, known: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every word, and its place among the known words or -1."""
    hashes = words.hash.view(np.int64)
    if not len(known):
        return shared_class(hashes), np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    found = known[at] == hashes
    return np.where(found, kind[at], shared_class(hashes)), np.where(found, at, -1)


def beside(middle: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The classes to the left and to the right of every word."""
    left, right = np.zeros_like(middle), np.zeros_like(middle)
    left[1:], right[:-1] = middle[:-1], middle[1:]
    first, last = words.first[:-1], words.first[1:] - 1
    left[first[first <= last]] = 0
    right[last[first <= last]] = 0
    return left, right


def train_network(counts: np.ndarray, size: int = 16, hidden: int = 48, steps: int = 400, seed: int = 7) -> np.ndarray:
    """Fit a network with one hidden layer to counts[left, right, middle]; return its log-probabilities for all contexts."""
    n = len(counts)
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, s, shape) for s, shape in (
        (0.3, (n, size)), (0.3, (n, size)), (size**-0.5, (size, hidden)), (size**-0.5, (size, hidden)),
        (0.0, hidden), (hidden**-0.5, (hidden, n)), (0.0, n))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    seen = counts.sum(axis=2)
    scale = max(seen.sum(), 1)

    def forward() -> tuple[np.ndarray, np.ndarray]:
        left, right, from_left, from_right, bias, out, base = weights
        active = np.tanh((left @ from_left)[:, None] + (right @ from_right)[None] + bias)
        logits = active @ out + base
        logits -= logits.max(axis=2, keepdims=True)
        return active, logits - np.log(np.exp(logits).sum(axis=2, keepdims=True))

    for step in range(1, steps + 1):
        active, logs = forward()
        error = (seen[:, :, None] * np.exp(logs) - counts) / scale
        back = (error @ weights[5].T) * (1 - active**2)
        by_left, by_right = back.sum(axis=1), back.sum(axis=0)
        slopes = [by_left @ weights[2].T, by_right @ weights[3].T, weights[0].T @ by_left, weights[1].T @ by_right,
                  by_left.sum(axis=0), np.tensordot(active, error, ((0, 1), (0, 1))), error.sum(axis=(0, 1))]
        for w, m, s, slope in zip(weights, mean, square, slopes, strict=True):
            m += 0.1 * (slope - m)
            s += 0.001 * (slope**2 - s)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-9)
    return forward()[1]


def count_words(texts: DataFrame) -> DataFrame:
    """Every different word of the texts: its hash, ``word``, and how often it occurs, ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, n = np.unique(find_words(batch.column("text"), lower=True).hash.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words, "n": n})

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def least_known(words: DataFrame, known: int) -> int:
    """The smallest count such that at most ``known`` words occur so often."""
    # Counts are rounded down to 10 bits, so there are few different ones however large they grow.
    spare = F.greatest(F.length(F.bin("n")) - 10, F.lit(0))
    rounded = F.expr("shiftleft(shiftright(n, spare), spare)")
    sizes = words.withColumn("spare", spare).groupBy(rounded.alias("least")).count().orderBy(F.desc("least")).collect()
    least, total = 1 << 62, 0
    for row in sizes:
        total += row["count"]
        if total > known:
            break
        least = row["least"]
    return least


def count_contexts(texts: DataFrame, known: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """How often each class stands between each two others: counts[left, right, middle]."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in slices(batches):
            words = find_words(batch.column("text"), lower=True)
            middle, _ = places(words, known, kind)
            left, right = beside(middle, words)
            total += np.bincount((left * CLASSES + right) * CLASSES + middle, minlength=CLASSES**3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": used, "n": total[used]})

    found = texts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CLASSES**3)
    total[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return total.reshape(CLASSES, CLASSES, CLASSES)


def train(docs: DataFrame, text: str = "text", known: int = KNOWN) -> Model:
    """Count all words of all documents and train the network on them.  No documents give a uniform model."""
    ship_package(docs.sparkSession)
    work_root(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text"))
    words = count_words(texts).checkpoint()
    least = least_known(words, known)
    often = words.where(F.col("n") >= least).toArrow()
    hashes, count = often.column("word").to_numpy(), often.column("n").to_numpy()
    order = np.lexsort((hashes, -count))
    kind = shared_class(hashes)
    single = order[: CLASSES - SHARED - 1]
    kind[single] = np.arange(1, len(single) + 1)
    by_hash = np.argsort(hashes)

    # A class's weight holds half an occurrence more for each of its words and for one never seen.
    total = np.full(CLASSES, 0.5)
    shared = words.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("at")).agg((F.sum("n") + F.count("*") / 2).alias("n")).toArrow()
    total[CLASSES - SHARED + shared.column("at").to_numpy()] += shared.column("n").to_numpy()
    np.subtract.at(total, shared_class(hashes[single]), count[single] + 0.5)
    total[kind[single]] = count[single] + 0.5

    hashes, count, kind = hashes[by_hash], count[by_hash], kind[by_hash]
    in_context = train_network(count_contexts(texts, hashes, kind)).astype(np.float32)
    return Model(words.where(F.col("n") < least), hashes, count, kind, total, in_context)


def score_documents(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every whole text: key, n_words, log_prob (sum) and mean_log_prob.

    A null text or one without words scores 0, with a null mean.
    """
    ship_package(docs.sparkSession)
    work_root(docs.sparkSession)
    key_type = docs.schema[key].dataType.simpleString()
    known, count, kind, total, in_context = model.known, model.count, model.kind, model.total, model.in_context

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.log(total)
        part = np.append(np.log(count + 0.5) - weight[kind], 0)
        for batch in slices(batches):
            words = find_words(batch.column("text"), lower=True)
            middle, at = places(words, known, kind)
            left, right = beside(middle, words)
            logs = in_context[left, right, middle].astype(float)
            logs += np.where(at < 0, -weight[middle], part[at])
            sums = np.concatenate([[0], np.cumsum(logs)])[words.first]
            other = np.flatnonzero(at < 0)
            others = pa.ListArray.from_arrays(np.searchsorted(other, words.first).astype(np.int32), words.hash.view(np.int64)[other])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.diff(words.first).astype(np.int64)), pa.array(np.diff(sums)), others],
                                             ["key", "n_words", "sum", "others"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    scored = (rows.mapInArrow(run, f"key {key_type}, n_words long, sum double, others array<long>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (scored.select("row", F.explode("others").alias("word")).join(model.words, "word", "left")
            .groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest")))
    return (scored.join(rare, "row", "left").withColumn("log_prob", F.col("sum") + F.coalesce("rest", F.lit(0.0)))
            .select(F.col("key").alias(key), "n_words", "log_prob", F.expr("log_prob / nullif(n_words, 0)").alias("mean_log_prob")))
