"""A training corpus from raw documents: filter, deduplicate, hide personal data, pack.

``run(spark, root)`` reads ``<root>/documents.parquet`` and ``<root>/labels.parquet``.  Every stage is
written to the shared work folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.config import scratch_dir
from lakeline.llm import curve_packing, exact_dedup, jobs, shingle_join, site_quality, surrogates


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are probably junk or toxic."""
    classifier = site_quality.train(docs, jobs.table(spark, root, "labels"), jobs.wanted_text(), toxic=jobs.toxic_text())
    kept = site_quality.judge_documents(docs, classifier).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    extra = shingle_join.near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.replace_private_data(docs, jobs.surrogate_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return curve_packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("keep good documents", keep_good),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("hide private data", hide_private_data),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
