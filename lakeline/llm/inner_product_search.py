"""Exact top-k search by inner product over integer vectors.

The covariance of all vectors gives a rotation that gathers most of their length in the first
dimensions.  Vectors are range-sorted by descending length, packed into blocks and dealt to lanes.
A task holds the blocks of one lane, of bounded size, while all queries pass by.  Each block of
queries meets the blocks in that order, so the k-th best score of each query rises early:

- a run ends once the query's length times the longest remaining vector cannot reach that score;
- else the rotated first dimensions give a partial sum, and by Cauchy-Schwarz the rest adds at most
  the product of the two residual lengths; only vectors that can still reach the score of some
  query in the block are multiplied in full.

Scores are exact integers, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.config import ship_package

#: Vectors packed into one row, and queries compared with them at a time.
BLOCK = 2048
#: Bytes of vectors that a task holds.
LANE_BYTES = 64 << 20


def integer_vectors(rows: DataFrame, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``v``: floor(scale * x) of every component, as doubles.

    Vectors that are null, empty, or hold a null or non-finite component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v")))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, which have one length, as a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def rotation(vectors: DataFrame, dims: int) -> np.ndarray:
    """Right singular vectors of all vectors, strongest first, from the summed outer products."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            x = matrix(batch.column("v"))
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"cell": np.arange(dims * dims), "x": total.ravel()})

    cells = vectors.select("v").mapInArrow(products, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).toArrow()
    total = np.zeros(dims * dims)
    total[cells.column("cell").to_numpy()] = cells.column("x").to_numpy()
    return np.linalg.eigh(total.reshape(dims, dims))[1][:, ::-1]


def _pack(vectors: DataFrame, is_query: Column, parts: int) -> DataFrame:
    """Blocks of vectors by descending length: lane, asks, longest, ids and v.

    Blocks are dealt to ``parts`` lanes in turn, so every lane holds vectors of all lengths and raises
    the scores to beat with its first blocks.  The queries of a block follow it as a row of their own,
    with ``asks`` true, and go to every lane.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane = TaskContext.get().partitionId()
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                block = batch.slice(i, BLOCK)
                lane = (lane + 1) % parts
                for asks, rows in ((False, block), (True, block.filter(block.column("asks")))):
                    if rows.num_rows:
                        yield pa.RecordBatch.from_pydict({
                            "lane": pa.array([lane], pa.int32()), "asks": [asks], "longest": [rows.column("length")[0].as_py()],
                            "ids": [rows.column("id").to_numpy().astype("<i8").tobytes()], "v": [matrix(rows.column("v")).astype("<f8").tobytes()]})

    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    ordered = (vectors.select("id", "v", length.alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks"))
               .repartitionByRange(parts, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id"))
    every = F.when(F.col("asks"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array("lane"))
    return (ordered.mapInArrow(run, "lane int, asks boolean, longest double, ids binary, v binary")
            .withColumn("lane", F.explode(every)))


def _exact(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles hold them exactly while the lengths allow."""
    if len(c) and np.linalg.norm(q, axis=1).max() * np.linalg.norm(c, axis=1).max() >= 2.0**52:
        return q.astype(np.int64) @ c.astype(np.int64).T
    return q @ c.T


class Best:
    """The k best (score, id) found so far for each query of a block."""

    def __init__(self, ids: np.ndarray, q: np.ndarray, turn: np.ndarray, k: int):
        self.ids, self.q, self.k, self.turn = ids, q, k, turn
        self.head = max(1, q.shape[1] // 4)
        self.length = np.linalg.norm(q, axis=1)
        self.rotated = q @ turn[:, : self.head]
        self.rest = np.sqrt(np.maximum(0, self.length**2 - np.sum(self.rotated**2, axis=1)))
        self.least = np.full(len(ids), -np.inf)
        self.found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))

    def add(self, ids: np.ndarray, c: np.ndarray, longest: float) -> None:
        slack = 1e-9 * (1 + self.length * longest)  # rounding of the rotated sums
        if np.all(self.length * longest + slack < self.least):
            return
        if np.all(self.least > -np.inf):
            head = c @ self.turn[:, : self.head]
            rest = np.sqrt(np.maximum(0, np.sum(c * c, axis=1) - np.sum(head * head, axis=1)))
            reach = self.rotated @ head.T
            reach += np.outer(self.rest, rest)
            able = np.any(reach >= (self.least - slack)[:, None], axis=0)
            ids, c = ids[able], c[able]
        scores = _exact(self.q, c)
        other = self.ids[:, None] != ids[None, :]
        k = min(self.k, scores.shape[1])
        if k == 0:
            return
        floor = self.least
        if scores.shape[1] > self.k and np.count_nonzero(scores >= floor[:, None]) > self.k * len(scores):
            # One place more, as the query itself may be among them.
            own = np.partition(scores, -(k + 1), axis=1)[:, -(k + 1)]
            floor = np.maximum(floor, own)
        row, column = np.nonzero((scores >= floor[:, None]) & other)
        row, found, score = (np.concatenate(x) for x in zip(self.found, (row, ids[column], scores[row, column].astype(np.int64)), strict=True))
        order = np.lexsort((found, -score, row))
        row, found, score = row[order], found[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        keep = rank < self.k
        self.found = row[keep], found[keep], score[keep]
        last = rank == self.k - 1
        self.least[row[last]] = score[last]


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 10, parts: int | None = None) -> DataFrame:
    """For every query its ``k`` best other rows: query_id, rank (from 1), vec_id, score.

    ``vectors`` has ``id`` (unique) and ``v`` as made by :func:`integer_vectors`; ``is_query`` picks
    the queries among them.  Vectors of different lengths never meet.  A query with fewer than ``k``
    partners gets them all; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    out = None
    sizes = vectors.groupBy(F.size("v").alias("dims")).count().collect()
    for dims, total in sizes or [(1, 0)]:
        same = vectors.where(F.size("v") == dims)
        turn = rotation(same, dims)
        lanes = parts or max(spark.sparkContext.defaultParallelism, total * dims * 8 // LANE_BYTES + 1)

        def run(batches: Iterator[pa.RecordBatch], dims: int = dims, turn: np.ndarray = turn) -> Iterator[pa.RecordBatch]:
            blocks, waiting, size = [], [], 0

            def search() -> pa.RecordBatch:
                ids, q = (np.concatenate(x) for x in zip(*waiting, strict=True))
                best = Best(ids, q, turn, k)
                for block in blocks:
                    best.add(*block)
                row, found, score = best.found
                return pa.RecordBatch.from_pydict({"query_id": ids[row], "vec_id": found, "score": score})

            for batch in batches:
                for row in batch.to_pylist():
                    ids, v = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["v"], "<f8").reshape(-1, dims)
                    if not row["asks"]:
                        blocks.append((ids, v, row["longest"]))
                        continue
                    waiting.append((ids, v))
                    size += len(ids)
                    if size >= BLOCK:
                        yield search()
                        waiting, size = [], 0
            if waiting:
                yield search()

        dealt = _pack(same, is_query, lanes).repartitionById(lanes, "lane").sortWithinPartitions("asks", F.desc("longest"))
        found = dealt.mapInArrow(run, "query_id long, vec_id long, score long")
        out = found if out is None else out.unionByName(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
