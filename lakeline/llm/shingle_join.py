"""Similarity join of documents on word shingles, by filters under several global token orders.

A document's set holds its distinct five-word shingles.  Each of several hash functions puts all
shingles of the corpus into another global order, and a set's first shingle under an order is its
prefix there.  Two sets of Jaccard similarity s share that prefix with probability s.  So a pair:

- is a candidate if it shares a prefix under at least one of ``ORDERS`` orders;
- must then agree under at least ``AGREE`` of them, which a pair of similarity 0.75 fails to do about
  once in a million times;
- is verified on the full sets.

Equal sets are joined first.  A prefix that few sets share gives all its pairs.  One that many share
names its smallest document as a hub, and each document is compared with the two hubs that it met most
often.  This can leave several groups behind such a prefix.  A link between
such groups can have been missed only if all the prefixes that the pair agrees on are of this kind, so
only documents with at least ``AGREE`` of them are looked at again.  Those that share such prefixes,
directly or through others, form a family.  Families are cut into blocks, and every two blocks of one
meet in a task, which filters and verifies the pairs between them and returns links alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.config import ship_package, work_root
from lakeline.llm.text import find_words, mix, slices
from lakeline.operators.components import component_labels

WORDS = 5
PERCENT = 75
ORDERS = 32
AGREE = 12
#: A prefix shared by at most so many sets gives all its pairs.
FEW = 8
#: Hubs that a document is compared with in the first pass, and documents of a block in the second.
HUBS = 2
BLOCK = 512

_STEP = np.uint64(0xD1342543DE82EF95)
_ORDERS = mix(np.arange(1, ORDERS + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin (one more for the end).

    A text of fewer than five words has its whole sequence as one shingle; one without words has none.
    """
    words = find_words(texts, lower=True)
    count = np.diff(words.first)
    n = len(words.hash)
    total, length = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    left = np.repeat(words.first[1:], count) - np.arange(n)
    for i in range(WORDS):
        at = np.flatnonzero(left > i)
        total[at] = total[at] * _STEP + words.hash[at + i]
        length[at] += 1
    whole = (length == WORDS) | (np.arange(n) == np.repeat(words.first[:-1], count))
    owner = np.repeat(np.arange(len(texts)), count)[whole]
    hashes = mix(total[whole] + length[whole].astype(np.uint64))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(rows: DataFrame) -> DataFrame:
    """id, n, the 128-bit sum of the set (a, b) and its first shingle under each order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            hashes, first = shingle_sets(batch.column("text"))
            full = np.flatnonzero(np.diff(first))
            starts = first[full]
            tokens = np.zeros((batch.num_rows, ORDERS), np.int64)
            sums = np.zeros((2, batch.num_rows), np.uint64)
            if len(full):
                for i, factor in enumerate(_ORDERS):
                    tokens[full, i] = np.minimum.reduceat((hashes ^ (hashes >> np.uint64(29))) * factor, starts).view(np.int64)
                sums[0, full] = np.add.reduceat(hashes, starts)
                sums[1, full] = np.add.reduceat(mix(hashes ^ _STEP), starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(first)), *map(pa.array, sums.view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, tokens.size + 1, ORDERS, dtype=np.int32), tokens.ravel())],
                ["id", "n", "a", "b", "tokens"])

    return rows.mapInArrow(run, "id long, n long, a long, b long, tokens array<long>")


def verified(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts have sets similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_b", 1 << 20):
            x, at_x = shingle_sets(batch.column("text_a"))
            y, at_y = shingle_sets(batch.column("text_b"))
            linked = [similar(x[at_x[i] : at_x[i + 1]], y[at_y[i] : at_y[i + 1]]) for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    texts = rows.select("id", "text")
    pairs = (pairs.join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
             .join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a").select("a", "b", "text_a", "text_b"))
    return pairs.mapInArrow(run, "a long, b long")


def agreeing(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Distinct pairs that have enough first shingles in common and sizes that allow the similarity."""
    # Seven bits of each shingle are enough here: a chance match only lets a pair through to the texts.
    side = sets.select("id", "n", F.transform("tokens", lambda t: t.bitwiseAND(127).cast("tinyint")).alias("tokens"))
    same = F.size(F.filter(F.zip_with("tokens_a", "tokens_b", lambda x, y: x == y), lambda x: x))
    return (pairs.distinct().join(side.withColumnsRenamed({"id": "a", "n": "n_a", "tokens": "tokens_a"}), "a")
            .join(side.withColumnsRenamed({"id": "b", "n": "n_b", "tokens": "tokens_b"}), "b")
            .where((100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")) & (same >= AGREE)).select("a", "b"))


def similar(p: np.ndarray, q: np.ndarray) -> bool:
    both = len(np.intersect1d(p, q, assume_unique=True))
    return 100 * both >= PERCENT * (len(p) + len(q) - both)


def links_of_blocks(table: pa.Table) -> pa.Table:
    """Enough links between the documents of two blocks to connect all that are connected by links there."""
    table = table.combine_chunks()
    ids, group, block = (table.column(c).to_numpy() for c in ("id", "component", "block"))
    tokens = np.asarray(table.column("tokens").combine_chunks().flatten()).reshape(-1, ORDERS)
    hashes, first = shingle_sets(table.column("text").combine_chunks())
    sizes = np.diff(first)
    group = np.unique(group, return_inverse=True)[1]
    one_block = block[0] == block.max() == block.min()
    linked = []
    for i in range(len(ids)):
        agree = np.count_nonzero(tokens[i + 1 :] == tokens[i], axis=1) >= AGREE
        sized = 100 * np.minimum(sizes[i + 1 :], sizes[i]) >= PERCENT * np.maximum(sizes[i + 1 :], sizes[i])
        for j in np.flatnonzero(agree & sized & (one_block | (block[i + 1 :] != block[i]))) + i + 1:
            if group[i] != group[j] and similar(hashes[first[i] : first[i + 1]], hashes[first[j] : first[j + 1]]):
                linked.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([x[0] for x in linked], pa.int64()), "b": pa.array([x[1] for x in linked], pa.int64())})


def links_in_families(rest: DataFrame, sets: DataFrame, rows: DataFrame) -> DataFrame:
    """Links between different components of ``rest`` (id, component, hubs); documents that share a prefix share its hub."""
    families = component_labels(rest.select("id", F.explode("hubs").alias("hub")).select(F.col("id").alias("a"), F.col("hub").alias("b")))
    families = (rest.join(families.withColumnRenamed("node", "id").withColumnRenamed("component", "family"), "id", "left")
                .select("id", "component", F.coalesce("family", "id").alias("family")).checkpoint())
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (families.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
              .join(sets.select("id", "tokens"), "id"))
    met = (placed.join(rows.select("id", "text"), "id")
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))
    return met.groupBy("family", "i", "j").applyInArrow(links_of_blocks, "a long, b long")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key (a long), n_shingles and component_id.

    Documents are linked when 100 * intersection >= 75 * union of their sets; ``component_id`` is the
    smallest key reachable by links.  Null and empty texts have no shingles and no links.
    """
    ship_package(docs.sparkSession)
    work_root(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = signatures(rows).checkpoint()
    same = ["n", "a", "b"]
    sets = signed.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("tokens").alias("tokens")).checkpoint()
    keys = sets.select("id", F.posexplode("tokens").alias("order", "token"))
    prefixes = keys.groupBy("order", "token").agg(F.count("*").alias("size"), F.min("id").alias("hub")).where("size > 1")
    met = keys.join(prefixes, ["order", "token"]).checkpoint()
    many = met.where(F.col("size") > FEW)
    few = met.where(F.col("size") <= FEW).groupBy("order", "token").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    pairs = few.select(F.posexplode("ids").alias("i", "a"), "ids").select("a", F.explode(F.slice("ids", F.col("i") + 2, F.lit(FEW))).alias("b"))
    hubs = many.where("hub < id").groupBy("id", "hub").agg(F.count("*").alias("n")).groupBy("id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("n", "hub")), asc=False), 1, HUBS).alias("hubs"))
    stars = hubs.select(F.explode("hubs.hub").alias("a"), F.col("id").alias("b"))
    links = verified(agreeing(pairs.unionByName(stars), sets), rows)
    groups = component_labels(links).checkpoint()

    members = (many.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("id", "order", "token", "hub", F.coalesce("component", "id").alias("component")))
    mixed = (members.groupBy("order", "token").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x < y").select("order", "token"))
    rest = (members.join(mixed, ["order", "token"]).groupBy("id", "component").agg(F.count("*").alias("n"), F.collect_set("hub").alias("hubs"))
            .where(F.col("n") >= AGREE).drop("n").checkpoint())
    if not rest.isEmpty():
        more = links_in_families(rest, sets, rows)
        groups = component_labels(groups.toDF("a", "b").unionByName(more))
    first = sets.select(*same, F.col("id").alias("first"))
    return (signed.join(first, same, "left").select(F.col("id").alias("doc"), "n", F.coalesce("first", "id").alias("id"))
            .join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
