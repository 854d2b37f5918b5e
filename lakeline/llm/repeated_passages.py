"""Removal of passages that repeat across documents, by prefix-partitioned suffix trees.

A passage is a run of at least ``WINDOW`` words that stands in a document with a smaller id too.

1. Of the words that could start a suffix, only sampled ones are used: in every window, the place
   whose ``PREFIX`` next words hash lowest.  Equal windows have the same place, so all windows that
   share it lie in one group.
2. Prefixes found in one document alone are dropped.  The windows around the others are cut out of
   the texts and sent to the group of their prefix.  A group too large for memory is split further.
3. Each group builds its suffix tree level by level: suffixes share a node at twice the depth if they
   share one here and again where it ends.  A node at the depth of a window with several documents is
   a repeat, and all but the smallest document lose it.
4. Pieces of a split group send on the label and smallest document of each node, to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.config import ship_package, work_root
from lakeline.llm.text import find_words, mix, slices

WINDOW = 50
PREFIX = 8
#: Suffix ranges that one tree may take from a single prefix.
GROUP = 500

_FACTORS = (np.uint64(0xD1342543DE82EF95), np.uint64(0xAF251AF3B0F025B5))


def run_hash(hashes: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """A hash of every run of ``length`` words, built from runs of half the length."""
    if length == 1:
        return hashes
    half = run_hash(hashes, length // 2, factor)
    step = np.uint64(pow(int(factor), length // 2, 1 << 64))
    pair = half[: -(length // 2)] * step + half[length // 2 :]
    return pair if length % 2 == 0 else pair[:-1] * factor + hashes[length - 1 :]


def sampled_starts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Ranges of windows that share a sampled start: text, first and last window, hash of the prefix."""
    words = find_words(texts)
    if len(words.hash) < WINDOW:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    prefixes = mix(run_hash(words.hash, PREFIX, _FACTORS[0]))
    place = np.lib.stride_tricks.sliding_window_view(prefixes, WINDOW - PREFIX + 1).argmin(axis=1) + np.arange(len(words.hash) - WINDOW + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    starts = np.flatnonzero(owner[: len(place)] == owner[WINDOW - 1 :])
    place, owner = place[starts], owner[starts]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])])) if len(starts) else starts
    last = np.append(new[1:], len(starts)) - 1 if len(starts) else starts
    return owner[new], starts[new] - words.first[owner[new]], starts[last] - words.first[owner[new]], prefixes[place[new]].view(np.int64)


def repeats(texts: pa.Array, ids: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build the tree of all windows of the texts.

    Returns, for windows whose node has a smaller id: text, window.  And for the other windows of
    ``split`` texts: text, window and the two halves of the node's label.
    """
    words = find_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    node = np.unique(words.hash, return_inverse=True)[1].astype(np.int64)
    depth = 1
    while depth < WINDOW:  # a level twice as deep, or as deep as a window
        step = min(depth, WINDOW - depth)
        node = np.unique(node[:-step] << 32 | node[step:], return_inverse=True)[1].astype(np.int64)
        depth += step
    at = np.flatnonzero(owner[: len(node)] == owner[WINDOW - 1 :])
    text, node = owner[at], node[at]
    window = at - words.first[text]
    order = np.lexsort((ids[text], node))
    new = np.ones(len(order), bool)
    new[1:] = node[order][1:] != node[order][:-1]
    least = np.empty(len(order), ids.dtype)
    least[order] = ids[text[order]][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    gone = ids[text] > least
    open_ = ~gone & split[text]
    labels = [mix(run_hash(words.hash, WINDOW, f)[at[open_]]).view(np.int64) for f in _FACTORS] if open_.any() else [np.empty(0, np.int64)] * 2
    return text[gone], window[gone], text[open_], window[open_], *labels


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key (a long), n_words, n_removed and kept, the words left joined by one space.

    Windows are judged on the texts as given.  Null and empty texts have no words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, first, last, prefix = sampled_starts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), *map(pa.array, (first, last, prefix))], ["id", "first", "last", "prefix"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            words, marks = find_words(batch.column("text")), batch.column("marks")
            flat = marks.flatten()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(marks.offsets.to_numpy()))
            first, last = (flat.field(f).to_numpy() for f in ("first", "last"))
            base = words.first[owner]
            data = words.data.tobytes()
            parts = [data[a:b] for a, b in zip(words.start[base + first], words.end[base + last + WINDOW - 1], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [flat.field("prefix"), flat.field("piece"), flat.field("split"), batch.column("id").take(pa.array(owner)), flat.field("first"),
                 pa.array(parts, pa.binary()).cast(pa.string())], ["prefix", "piece", "split", "id", "first", "text"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def trees(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            ids, first = table.column("id").to_numpy(), table.column("first").to_numpy()
            texts = table.column("text").combine_chunks()
            t, w, ot, ow, a, b = repeats(texts, ids, table.column("split").to_numpy())
            start = np.concatenate([[True], (t[1:] != t[:-1]) | (w[1:] != w[:-1] + 1)]) if len(t) else np.empty(0, bool)
            lo = np.flatnonzero(start)
            hi = np.append(lo[1:], len(t))[: len(lo)] - 1
            none = pa.nulls(len(lo), pa.int64())
            return pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([ids[t[lo]], ids[ot]])), pa.array(np.concatenate([first[t[lo]] + w[lo], first[ot] + ow])),
                pa.array(np.concatenate([first[t[lo]] + w[hi], first[ot] + ow])),
                pa.concat_arrays([none, pa.array(a)]), pa.concat_arrays([none, pa.array(b)])], ["id", "first", "last", "a", "b"])

        for batch in slices(batches, limit=1 << 20):
            held.append(batch)
            size += batch.nbytes
            if size > 8 << 20:  # all groups but the last are complete
                table = pa.Table.from_batches(held)
                prefix, piece = table.column("prefix").to_numpy(), table.column("piece").to_numpy()
                done = int(np.argmax((prefix == prefix[-1]) & (piece == piece[-1])))
                if done:
                    yield trees(table.slice(0, done))
                    held = table.slice(done).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield trees(pa.Table.from_batches(held))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, gone = find_words(batch.column("text")), batch.column("gone")
            change = np.zeros(len(words.hash) + 1, np.int64)
            flat = gone.flatten()
            base = words.first[np.repeat(np.arange(batch.num_rows), np.diff(gone.offsets.to_numpy()))]
            np.add.at(change, base + flat.field("first").to_numpy(), 1)
            np.add.at(change, base + flat.field("last").to_numpy() + WINDOW, -1)
            kept = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] == 0)])
            n, left = np.diff(words.first), np.diff(kept[words.first])
            stays = np.flatnonzero(np.diff(kept))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n), pa.array(n - left), joined(words, stays, kept[words.first])],
                                             ["id", "n_words", "n_removed", "kept"])

    starts = rows.mapInArrow(sample, "id long, first long, last long, prefix long")
    shared = (starts.groupBy("prefix").agg(F.count("*").alias("n"), F.min("id").alias("x"), F.max("id").alias("y"))
              .where("x < y").select("prefix", F.ceil(F.col("n") / GROUP).alias("pieces")).checkpoint())
    marks = (starts.join(shared, "prefix")
             .withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces"))).withColumn("split", F.col("pieces") > 1)
             .groupBy("id").agg(F.collect_list(F.struct("prefix", "piece", "split", "first", "last")).alias("marks")))
    ranges = rows.join(marks, "id").select("id", "text", "marks").mapInArrow(
        cut, "prefix long, piece long, split boolean, id long, first long, text string")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (ranges.repartition(parts, "prefix", "piece").sortWithinPartitions("prefix", "piece")
             .mapInArrow(build, "id long, first long, last long, a long, b long").checkpoint())
    open_ = found.where("a IS NOT NULL")
    least = open_.groupBy("a", "b").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").checkpoint()
    late = open_.join(least, ["a", "b"]).where("id > least")
    gone = (found.where("a IS NULL").select("id", "first", "last").unionByName(late.select("id", "first", "last"))
            .groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("gone")))
    return (rows.join(gone, "id", "left")
            .select("id", "text", F.coalesce("gone", F.array().cast("array<struct<first:bigint,last:bigint>>")).alias("gone"))
            .mapInArrow(drop, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", key))


def joined(words, stays: np.ndarray, first: np.ndarray) -> pa.Array:
    """The chosen words of each text joined by one space; text i has stays[first[i]:first[i + 1]]."""
    size = words.end[stays] - words.start[stays] + 1
    ends = np.concatenate([[0], np.cumsum(size)])
    source = np.arange(ends[-1]) + np.repeat(words.start[stays] - ends[:-1], size)
    data = np.append(words.data, np.uint8(32))[source]
    data[ends[1:] - 1] = 32
    bounds = ends[first]
    last = bounds[1:][np.diff(bounds) > 0] - 1  # no space after the last word
    data = np.delete(data, last)
    bounds = bounds - np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def kept_digests(docs: DataFrame) -> DataFrame:
    """The counts of :func:`remove_repeats` with a digest in place of the words left."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
