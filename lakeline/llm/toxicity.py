"""Toxicity of texts, from all their words and word beginnings.

A logistic model weighs every word and every beginning of four to eight bytes, so that inflected and
compound forms count together.  None is left out: one that tells little about the labels has a small
step in training.  The score from which a text counts as toxic is set by language, on labelled
texts that the model scored without having seen them, so that few clean ones are lost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakeline.llm.text import find_words, mix, slices

PART_BITS = 20
#: Multiplier of the hash over the bytes of a word beginning.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: A language with fewer toxic labels than this is judged by the limit of all languages together.
OWN_LIMIT = 20
#: Models whose mean is used; each leaves out another part of the labels.
FOLDS = 4
#: A clean text taken for toxic costs as much as so many toxic ones that are missed.
CLEAN_COST = 5


def word_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words and word beginnings of each text as (text, part) pairs."""
    words = find_words(texts, lower=True)
    shift = np.uint64(64 - PART_BITS)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found = [(owner << PART_BITS) | (words.hash >> shift).astype(np.int64)]
    start, end, hashes = words.start, words.end, np.zeros(len(owner), np.uint64)
    for i in range(8):
        on = start + i < end
        owner, start, end, hashes = owner[on], start[on], end[on], hashes[on]
        hashes = (hashes + words.data[start + i] + np.uint64(1)) * BASE
        if i >= 3:
            found.append((owner << PART_BITS) | (mix(hashes + np.uint64(i)) >> shift).astype(np.int64))
    pairs = np.sort(np.concatenate(found))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> PART_BITS, pairs & ((1 << PART_BITS) - 1)


@dataclass
class Toxicity:
    """``weights`` by hashed part; ``limits`` by language, with the one for all others under None."""

    weights: np.ndarray
    limits: dict[str | None, float]

    def toxic(self, texts: pa.Array, languages: pa.Array) -> np.ndarray:
        """Whether each text is toxic."""
        owner, part = word_parts(texts)
        score = np.bincount(owner, self.weights[part], len(texts))
        return score > np.array([self.limits.get(x, self.limits[None]) for x in languages.to_pylist()], float)


def _sums(source: np.ndarray, target: np.ndarray, values: np.ndarray, size: int, piece: int = 1 << 20) -> np.ndarray:
    """Add ``values`` at each source to its target, a piece at a time to need little memory."""
    total = np.zeros(size)
    for a in range(0, len(source), piece):
        total += np.bincount(target[a : a + piece], values[source[a : a + piece]], size)
    return total


def same_texts(found: list[tuple[np.ndarray, np.ndarray]], texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join parts that occur in exactly the same texts; training treats them alike.

    Most parts are in one text or two, so few groups are left.  ``found`` has (text, part) pairs in pieces
    and is emptied.
    Returns the (text, group) pairs, the parts of each group, and the group of each part (-1 if it does
    not occur).  Texts are summed up as random numbers, small enough for sums to be exact in doubles.
    """
    size = 1 << PART_BITS
    tags = [(mix(np.arange(1, texts + 1, dtype=np.uint64) + np.uint64(i << 40)) >> np.uint64(28)).astype(float) + 1 for i in range(2)]
    sums = np.zeros((2, size))
    for owner, part in found:
        for i in range(2):
            sums[i] += np.bincount(part, tags[i][owner], size)
    held = np.flatnonzero(sums[0])
    low, high = sums[:, held].astype(np.uint64)
    _, chosen, group, parts = np.unique(mix(low) + high, return_index=True, return_inverse=True, return_counts=True)
    group_of, number = np.full((2, size), -1)
    group_of[held] = group
    number[held[chosen]] = np.arange(len(chosen))
    number = number.astype(np.int32)
    owners, groups = [], []
    while found:  # a piece is freed once it was used
        owner, part = found.pop(0)
        part = number[part]
        owners.append(owner[part >= 0])
        groups.append(part[part >= 0])
    return np.concatenate(owners), np.concatenate(groups), parts, group_of


def _weights(owner: np.ndarray, group: np.ndarray, parts: np.ndarray, toxic: np.ndarray, used: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weight of a part of each group: logistic regression on the ``used`` texts by accelerated gradient steps."""
    size = len(parts)
    share = toxic[used].mean()
    total = _sums(owner, group, used.astype(float), size)
    scale = (_sums(owner, group, toxic * used, size) - share * total) ** 2 / (share * total + 1)
    scale /= np.sqrt(_sums(group, owner, parts * scale**2, len(toxic))[used].max()) + 1e-9
    new = old = np.zeros(size + 1)
    for k in range(steps):
        at = new + k / (k + 3) * (new - old)
        odds = _sums(group, owner, parts * scale * at[:-1], len(toxic)) + at[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) * used
        slope = np.append(scale * _sums(owner, group, error, size), error.sum()) / used.sum()
        slope[:-1] += 1e-5 * at[:-1]
        old, new = new, at - 2 * slope
    return new[:-1] * scale


def _limit(score: np.ndarray, toxic: np.ndarray) -> float:
    """The score above which texts are toxic with the least cost of errors; infinite if none should be."""
    order = np.argsort(-score, kind="stable")
    score = np.concatenate([[np.inf], score[order], [-np.inf]])
    errors = np.concatenate([[0], np.cumsum(np.where(toxic[order] > 0, -1, CLEAN_COST))])
    best = int(np.argmin(np.where(score[:-1] > score[1:], errors, np.inf)))
    return float(np.inf if best == 0 else (score[best] + max(score[best + 1], score[best] - 1)) / 2)


@dataclass
class Fold:
    """A model of all labelled texts but one part of them, and its scores of that part."""

    weights: np.ndarray
    score: np.ndarray
    toxic: np.ndarray
    languages: list[str | None]


def fit_fold(texts: pa.Array, toxic: np.ndarray, languages: list[str | None], fold: int) -> Fold | None:
    """The model that leaves out part ``fold`` of the texts; None if there are not two of each label."""
    if min(toxic.sum(), len(toxic) - toxic.sum()) < 2:
        return None
    found, at = [], 0
    for batch in slices([pa.record_batch({"text": texts})], limit=1 << 19):
        owner, part = word_parts(batch.column("text"))
        found.append(((owner + at).astype(np.int32), part.astype(np.int32)))
        at += batch.num_rows
    owner, group, parts, group_of = same_texts(found, len(toxic))
    # Each label is dealt evenly to all parts.
    dealt = np.empty(len(toxic), int)
    dealt[np.argsort(toxic, kind="stable")] = np.arange(len(toxic)) % FOLDS
    out = dealt == fold
    weights = _weights(owner, group, parts, toxic, ~out)
    score = _sums(group, owner, parts * weights, len(toxic))[out]
    return Fold(np.append(weights, 0)[group_of].astype(np.float32), score, toxic[out], [x for x, o in zip(languages, out, strict=True) if o])


def join_folds(folds: list[Fold]) -> Toxicity:
    """The mean of all models, with limits from texts that a model scored without having seen them."""
    score, toxic = np.concatenate([f.score for f in folds]), np.concatenate([f.toxic for f in folds])
    languages = [x for f in folds for x in f.languages]
    limits: dict[str | None, float] = {None: _limit(score, toxic)}
    for language in set(languages) - {None}:
        mine = np.array([x == language for x in languages])
        if toxic[mine].sum() >= OWN_LIMIT:
            limits[language] = _limit(score[mine], toxic[mine])
    return Toxicity(np.mean([f.weights for f in folds], axis=0), limits)
