"""Quality classification that joins a document's own evidence with that of its site.

A logistic classifier reads each whole text.  Sites are judged by hierarchical empirical Bayes:

- the mean judgement over all documents is the prior of every host;
- a host's posterior is the prior of the paths below it;
- a path or host with few documents stays close to its prior.  How close is estimated from how much
  the hosts, or the paths, differ from their priors.

The odds of a document are those of its text, times those of its path over those of the corpus.  The
document itself is left out of its path and host, so that its own text does not count twice.
Where labels tell which texts are toxic, a model of its own drops those, however good the rest is.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.config import ship_package, work_root
from lakeline.llm import toxicity
from lakeline.llm.text import find_words, slices

WORD_BITS = 18
#: Words that tell good from bad texts with at least this many standard errors become features.
WORD_EVIDENCE = 4.0
MAX_WORDS = 400


@dataclass
class Classifier:
    """``words``: hashed words with a weight each; ``style``: weights of the style features and a constant; ``toxicity``: drops toxic texts."""

    words: np.ndarray
    word_weights: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    style: np.ndarray
    toxicity: toxicity.Toxicity | None = None

    def odds(self, texts: pa.Array) -> np.ndarray:
        """Log-odds of each text being good."""
        style, owner, word = features(texts)
        at = np.minimum(np.searchsorted(self.words, word), max(len(self.words) - 1, 0))
        known = self.words[at] == word if len(self.words) else np.zeros(len(word), bool)
        total = np.bincount(owner[known], self.word_weights[at[known]], len(texts)) if len(texts) else np.empty(0)
        return total + ((style - self.center) / self.spread) @ self.style[:-1] + self.style[-1]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Style features by text, and the distinct hashed words of each text as (text, word) pairs."""
    words = find_words(texts, lower=True)
    n = np.diff(words.first)
    raw = find_words(texts).data
    owner = np.repeat(np.arange(len(texts)), n)
    word = (words.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    pairs = np.unique((owner << WORD_BITS) | word)

    def share(mark: np.ndarray) -> np.ndarray:
        """Marked bytes in words, per word."""
        sums = np.concatenate([[0], np.cumsum(mark)])
        return np.bincount(owner, sums[words.end] - sums[words.start], len(texts)) / np.maximum(n, 1)

    upper = (raw >= 0x41) & (raw <= 0x5A)
    symbol = (raw > 0x20) & (raw < 0x7F) & ~upper & ~((raw >= 0x61) & (raw <= 0x7A)) & ~((raw >= 0x30) & (raw <= 0x39))
    same = np.zeros(len(word))
    same[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.bincount(pairs >> WORD_BITS, minlength=len(texts))
    style = np.column_stack([
        share(upper), share(symbol), share(raw == 0x7C), share((raw >= 0x30) & (raw <= 0x39)), share(np.ones(len(raw), bool)),
        np.bincount(owner, same, len(texts)) / np.maximum(n, 1), distinct / np.maximum(n, 1) * np.log1p(n), np.log1p(n)])
    return style, pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)


def fit(texts: pa.Array, good: np.ndarray, steps: int = 300) -> Classifier:
    """Logistic regression on style and on the words that tell the classes apart."""
    found, at = [], 0
    for part in slices([pa.record_batch({"text": texts})], limit=1 << 19):
        style, owner, word = features(part.column("text"))
        found.append((style, (owner + at).astype(np.int32), word.astype(np.int32)))
        at += part.num_rows
    style, owner, word = (np.concatenate(x) for x in zip(*found or [features(texts)], strict=True))
    total = np.bincount(word, minlength=1 << WORD_BITS)
    share = good.mean() if len(good) else 0.5
    gap = np.bincount(word, good[owner], 1 << WORD_BITS) - share * total
    evidence = np.abs(gap) / np.sqrt(np.maximum(total * share * (1 - share), 1))
    chosen = np.argsort(-evidence, kind="stable")[:MAX_WORDS]
    chosen = np.sort(chosen[evidence[chosen] >= WORD_EVIDENCE])
    center, spread = (style.mean(axis=0), style.std(axis=0) + 1e-6) if len(style) else (np.zeros(8), np.ones(8))
    x = np.zeros((len(good), len(chosen) + style.shape[1] + 1))
    known = np.isin(word, chosen)
    x[owner[known], np.searchsorted(chosen, word[known])] = 1
    x[:, len(chosen) : -1] = (style - center) / spread
    x[:, -1] = 1
    weights = np.zeros(x.shape[1])
    for _ in range(steps if 0 < share < 1 else 0):  # Newton steps; few are needed
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - good) + 0.5 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return Classifier(chosen, weights[: len(chosen)], center, spread, weights[len(chosen) :])


def train(docs: DataFrame, labels: DataFrame, good: Column, sample: int = 10_000, toxic: Column | None = None, lang: str = "lang") -> Classifier:
    """Fit the classifier to at most ``sample`` labelled documents, picked by a hash of their id.

    ``good`` is a condition on ``labels`` (doc_id, ...); labels where it is null are passed over.
    ``toxic`` is another condition, null where nothing is known; with it, toxic texts of each language are told apart as well.
    The models are fitted on the executors, each in a task of its own that reads the sample, and joined there; the driver gets the finished classifier.
    """
    ship_package(docs.sparkSession)
    picked = labels.select("doc_id", good.alias("good"), (F.lit(None).cast("boolean") if toxic is None else toxic).alias("toxic")).where("good IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    models = 1 + toxicity.FOLDS
    rows = (docs.select("doc_id", "text", F.col(lang).cast("string").alias("lang")).join(F.broadcast(picked), "doc_id")
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(models - 1))).alias("model"))
            .repartitionById(models, "model").sortWithinPartitions("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        rows = pa.Table.from_batches(found)
        model = rows.column("model")[0].as_py()
        if model == 0:
            fitted = fit(rows.column("text").combine_chunks(), rows.column("good").to_numpy().astype(float))
        else:
            rows = rows.filter(rows.column("toxic").is_valid())
            fitted = toxicity.fit_fold(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy().astype(float), rows.column("lang").to_pylist(), model - 1)
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.int32()), pa.array([pickle.dumps(fitted)], pa.binary())], ["model", "fitted"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = {m.as_py(): pickle.loads(x.as_py()) for batch in batches for m, x in zip(*batch.columns, strict=True)}
        if fitted:
            classifier, folds = fitted.pop(0), [f for f in fitted.values() if f]
            classifier.toxicity = toxicity.join_folds(folds) if folds else None
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(classifier)], pa.binary())], ["classifier"])

    found = rows.mapInArrow(run, "model int, fitted binary").repartition(1).mapInArrow(join, "classifier binary").first()
    return pickle.loads(bytes(found["classifier"])) if found else fit(pa.array([], pa.string()), np.empty(0))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents a group's prior is worth, from how much ``good / n`` of all groups differs from theirs."""
    gap = F.pow(F.col("good") / F.col("n") - prior, 2)
    noise = prior * (1 - prior)
    found = groups.agg(F.sum(F.col("n") * gap - noise).alias("between"), F.sum("n").alias("n"), F.avg(noise).alias("noise")).first()
    between = max((found["between"] or 0) / max(found["n"] or 1, 1), 1e-6)
    return min(max((found["noise"] or 0) / between, 1.0), 1e4)


def judge_documents(docs: DataFrame, classifier: Classifier, host: str = "source", path: str = "lang", threshold: float = 0.3,
                    text: str = "text", key: str = "doc_id", lang: str = "lang") -> DataFrame:
    """One row per document: key, text_quality, site_quality, quality (probabilities) and kept.

    A null host or path is a site of its own.  A document without words is not kept, nor is a toxic one;
    ``lang`` is the column with its language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            n = np.diff(find_words(batch.column("text")).first)
            odds = np.where(n > 0, np.clip(classifier.odds(batch.column("text")), -30, 30), -30)
            toxic = classifier.toxicity.toxic(batch.column("text"), batch.column("lang")) if classifier.toxicity else np.zeros(len(n), bool)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "host", "path")), pa.array(odds), pa.array(toxic)],
                                             ["key", "host", "path", "odds", "toxic"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = rows.mapInArrow(run, f"key {kind}, host string, path string, odds double, toxic boolean").checkpoint()
    p = 1 / (1 + F.exp(-F.col("odds")))
    paths = rows.groupBy("host", "path").agg(F.sum(p).alias("good"), F.count("*").alias("n"))
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    corpus = min(max(total if total is not None else 0.5, 1e-6), 1 - 1e-6)
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    host_strength = _strength(hosts, F.lit(corpus))
    sites = paths.join(hosts.select("host", F.col("good").alias("host_good"), F.col("n").alias("host_n")), "host")

    def above(own: Column) -> Column:
        return (F.col("host_good") - own + host_strength * corpus) / (F.col("host_n") - (own > 0).cast("int") + host_strength)

    path_strength = _strength(sites, above(F.lit(0.0)))
    # A document is judged by the others of its site; its own text counts once.
    site = (F.col("good") - p + path_strength * above(p)) / (F.col("n") - 1 + path_strength)
    site = F.greatest(F.least(site, F.lit(1 - 1e-6)), F.lit(1e-6))
    odds = F.col("odds") + F.log(site / (1 - site)) - float(np.log(corpus / (1 - corpus)))
    return (rows.join(sites, ["host", "path"])
            .select(F.col("key").alias(key), p.alias("text_quality"), site.alias("site_quality"), (1 / (1 + F.exp(-odds))).alias("quality"), "toxic")
            .withColumn("kept", (F.col("quality") >= threshold) & ~F.col("toxic")).drop("toxic"))
