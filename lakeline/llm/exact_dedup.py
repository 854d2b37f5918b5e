"""Exact deduplication by a 128-bit content hash, with the bytes compared inside hash groups.

Texts are equal when they are identical after every space and control character 0x09-0x0D is
deleted.  The texts are grouped by (hash, bytes) with partial aggregation, so of each text a task
sends one copy at most, however many rows hold it.  Two different texts with one hash form two
groups, which their SHA-256 digests tell apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without_spaces(text: str) -> Column:
    """The text with spaces and the controls 0x09-0x0D deleted; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), " \t\n\x0b\x0c\r", "")


def group_copies(docs: DataFrame, text: str = "text", key: str = "doc_id",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: key, keep_id, group_size, kept and text_sha256.

    Of equal texts, the row with the most characters in the original text stays, then the smallest
    key.  Null and empty texts are equal.  Other columns are not carried, so they may have any name.
    """
    rows = docs.select(
        F.col(key).alias("doc_id"), F.coalesce(F.length(text), F.lit(0)).alias("size"), without_spaces(text).alias("body"))
    rows = rows.withColumn("hash", content_hash(F.col("body")))
    groups = (rows.groupBy("hash", "body")
              .agg(F.min(F.struct(-F.col("size"), "doc_id")).alias("best"), F.count("*").alias("group_size"))
              .select("hash", F.sha2("body", 256).alias("text_sha256"), F.col("best.doc_id").alias("keep_id"), "group_size"))
    members = rows.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        F.col("doc_id").alias(key), "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without the rows that :func:`group_copies` does not keep, with all their columns."""
    dropped = group_copies(docs, text, key).where("NOT kept").select(key)
    return docs.join(dropped, key, "left_anti").select(docs.columns)
