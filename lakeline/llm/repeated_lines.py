"""Removal of lines that an earlier document holds, with two Bloom filters that pick what to compare.

A line's key is the line without white space at its ends, A-Z in lower case.

1. The 64-bit hashes of all keys are dealt to shards.  A shard puts each into a filter of hashes seen
   once; one that is there already also goes into a filter of hashes seen twice.
2. The twice-seen filters have a fixed size together, so they may be sent to all tasks.  A line that
   they do not know is in one document alone and stays.  Documents with such lines only are finished
   without a shuffle.
3. The other keys, suspected of being repeated, are grouped by their bytes to find the first document of
   each.  A document drops every suspected line unless it is the first.  A line that a filter took for
   repeated by mistake has its only document as the first, so it stays.

Only one row for each key leaves a task in step 3, so a line found in a third of all documents is no
burden, and no list of the documents that share a line is ever built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.config import ship_package
from lakeline.llm.text import slices

WHITE_SPACE = b" \t\n\x0b\x0c\r"
PROBES = 3
SHARD_BITS = 8
#: Slots of a shard's once-seen filter (a byte each, in the one task that fills it).
ONCE_SLOTS = 1 << 24
#: Bits of a shard's twice-seen filter: 16 MB for all shards.  More repeated lines make more false suspects.
TWICE_BITS = 1 << 19


def line_keys(text: bytes, shortest: int) -> list[bytes | None]:
    """The key of every line; None for one of fewer than ``shortest`` characters."""
    keys = [line.strip(WHITE_SPACE).lower() for line in text.split(b"\n")]
    return [k if len(k) >= shortest and (len(k) >= 4 * shortest or len(k.decode()) >= shortest) else None for k in keys]


def key_hashes(keys: set[bytes] | list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The places of each hash in a filter of ``size`` places, a power of two; one column per hash."""
    step = (hashes >> np.uint64(24)) | np.uint64(1)
    return np.array([(hashes + np.uint64(i) * step) & np.uint64(size - 1) for i in range(PROBES)]).astype(np.int64)


class Shard:
    """The once-seen and twice-seen filters of the hashes with the same highest bits."""

    def __init__(self) -> None:
        self.once, self.twice = np.zeros(ONCE_SLOTS, bool), np.zeros(TWICE_BITS, bool)

    def add(self, hashes: np.ndarray) -> None:
        """Add sorted hashes, each given once, or twice if several documents hold its line."""
        at = places(hashes, ONCE_SLOTS)
        again = self.once[at].all(axis=0)
        again[1:] |= hashes[1:] == hashes[:-1]
        self.once[at] = True
        self.twice[places(hashes[again], TWICE_BITS)] = True


class RepeatedLines:
    """The twice-seen filters of all shards."""

    def __init__(self, shards: dict[int, bytes]):
        self.bits = np.frombuffer(b"".join(shards.get(i, bytes(TWICE_BITS // 8)) for i in range(1 << SHARD_BITS)), np.uint8)

    def suspected(self, keys: list[bytes]) -> list[bytes]:
        """Those of the keys that several documents may hold."""
        hashes = key_hashes(keys)
        at = places(hashes, TWICE_BITS) + (hashes >> np.uint64(64 - SHARD_BITS)).astype(np.int64) * TWICE_BITS
        found = ((self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0)
        return [keys[i] for i in np.flatnonzero(found)]


def find_repeated(rows: DataFrame, shortest: int) -> RepeatedLines:
    """Run the hashes of all lines of ``rows`` (text) through the filters."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [key_hashes(set(line_keys(t or b"", shortest)) - {None}) for t in batch.column("text").to_pylist()]
            hashes, count = np.unique(np.concatenate(found), return_counts=True)
            hashes = np.repeat(hashes, np.minimum(count, 2))
            shard = (hashes >> np.uint64(64 - SHARD_BITS)).astype(np.int32)
            cuts = np.flatnonzero(np.diff(shard, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard[cuts]), pa.array([part.tobytes() for part in np.split(hashes, cuts[1:])][: len(cuts)], pa.binary())], ["shard", "hashes"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(filters.twice).tobytes()])], ["shard", "twice"])

        current, filters = None, None
        for batch in batches:
            for shard, hashes in zip(batch.column("shard").to_pylist(), batch.column("hashes").to_pylist(), strict=True):
                if shard != current:
                    if filters:
                        yield finished()
                    current, filters = shard, Shard()
                filters.add(np.frombuffer(hashes, np.uint64))
        if filters:
            yield finished()

    shards = (rows.select("text").mapInArrow(send, "shard int, hashes binary").repartition("shard").sortWithinPartitions("shard")
              .mapInArrow(fill, "shard int, twice binary"))
    return RepeatedLines({r["shard"]: bytes(r["twice"]) for r in shards.collect()})


def drop_repeated_lines(docs: DataFrame, shortest: int = 10, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_lines (before dropping), n_dropped and the text that is left.

    A line whose key has at least ``shortest`` characters and occurs in several documents stays only in
    the one with the smallest key, there as often as it occurs.  Rows with the same key, or with a null
    one, count as one document, which comes after all others if null.  A null or empty text is one empty
    line.  Other columns are not carried, so they may have any name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    repeated = spark.sparkContext.broadcast(find_repeated(rows, shortest))

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[list[bytes]]]]:
        """Batches with their texts, and the suspected keys of each text."""
        for batch in slices(batches):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            keys = [list(set(line_keys(t, shortest)) - {None}) for t in texts]
            known = set(repeated.value.suspected([k for own in keys for k in own]))
            yield batch, texts, [[k for k in own if k in known] for own in keys]

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, keys in examine(batches):
            owner = np.repeat(np.arange(len(keys)), [len(own) for own in keys])
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(owner)), pa.array([k for own in keys for k in own], pa.binary())], ["key", "line"])

    def unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, keys in examine(batches):
            at = [i for i, own in enumerate(keys) if not own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(at, pa.int64())), pa.array([texts[i].count(b"\n") + 1 for i in at], pa.int64()),
                 pa.array([0] * len(at), pa.int64()), pa.array([texts[i] for i in at], pa.binary())], ["key", "n_lines", "n_dropped", "text"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, keys in examine(batches):
            yield batch.take(pa.array([i for i, own in enumerate(keys) if own], pa.int64()))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, keys in examine(batches):
            counts, left = [], []
            for body, own, first in zip(texts, keys, batch.column("first_here").to_pylist(), strict=True):
                gone = set(own).difference(first or ())
                lines = body.split(b"\n")
                kept = [line for line, k in zip(lines, line_keys(body, shortest), strict=True) if k not in gone]
                counts.append((len(lines), len(lines) - len(kept)))
                left.append(b"\n".join(kept))
            n, dropped = zip(*counts, strict=True) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(left, pa.binary())],
                                             ["key", "n_lines", "n_dropped", "text"])

    first = (rows.mapInArrow(suspects, f"key {kind}, line binary").groupBy("line").agg(F.min("key").alias("first"))
             .groupBy("first").agg(F.collect_list("line").alias("first_here")))
    done = f"key {kind}, n_lines long, n_dropped long, text binary"
    rest = (rows.mapInArrow(shared, f"key {kind}, text binary").join(first, F.col("key").eqNullSafe(F.col("first")), "left")
            .select("key", "text", "first_here").mapInArrow(drop, done))
    return (rows.mapInArrow(unique, done).unionByName(rest)
            .withColumn("text", F.col("text").cast("string")).withColumnsRenamed({"key": key, "text": text}))


def kept_line_digests(docs: DataFrame) -> DataFrame:
    """The rows of :func:`drop_repeated_lines` with a digest in place of the text."""
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
