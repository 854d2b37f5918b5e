"""The operators over a folder of Parquet tables (``<root>/<table>.parquet``), with production parameters.

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.  The
secret key for surrogates is the session setting ``spark.lakeline.surrogateKey``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm import (
    curve_packing,
    exact_dedup,
    fill_in_middle,
    inner_product_search,
    lexical_search,
    masked_lm,
    repeated_lines,
    repeated_passages,
    sentencepiece_codec,
    shingle_join,
    site_quality,
    surrogates,
    url_filter,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The configured secret.  Without one, a random key serves this run only, so other runs give other surrogates."""
    return spark.conf.get("spark.lakeline.surrogateKey", None) or secrets.token_hex(16)


def wanted_text() -> Column:
    """Labels of texts that a corpus should hold: good ones that are not toxic."""
    return (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)


def toxic_text() -> Column:
    """Labels of toxic texts."""
    return F.col("toxic") == 1


def encode_sentencepiece_job(spark: SparkSession, root: str) -> DataFrame:
    """Count and digest the ids of every document, and the text decoded from them."""
    return sentencepiece_codec.encoded_digests(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.group_copies(table(spark, root, "documents"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return repeated_passages.kept_digests(table(spark, root, "documents"))


def private_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return surrogates.replace_private_data(table(spark, root, "documents"), surrogate_key(spark))


def language_model_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of all of them."""
    docs = table(spark, root, "documents")
    return masked_lm.score_documents(docs, masked_lm.train(docs))


def url_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rule, else by a list of URLs.

    The list holds the pages on spam hosts, and the ``url`` column of the Parquet table that the session
    setting ``spark.lakeline.blockedUrls`` names, if it is set.
    """
    pages = table(spark, root, "pages")
    listed, own = url_filter.spam_urls(pages), spark.conf.get("spark.lakeline.blockedUrls", None)
    if own:
        listed = listed.unionByName(url_filter.listed_urls(spark.read.parquet(own)))
    return url_filter.judge_urls(pages, listed)


def site_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is wanted, from its text and its site."""
    docs = table(spark, root, "documents")
    return site_quality.judge_documents(docs, site_quality.train(docs, table(spark, root, "labels"), wanted_text(), toxic=toxic_text()))


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, similar ones together."""
    return curve_packing.packed_digests(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by similar sets of five-word shingles."""
    return shingle_join.near_duplicate_groups(table(spark, root, "documents"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best other vectors, by inner product, of every vector whose id is divisible by 100."""
    vectors = inner_product_search.integer_vectors(table(spark, root, "embeddings"))
    return inner_product_search.top_by_inner_product(vectors, F.col("id") % 100 == 0)


def benchmark_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that share most words with each benchmark item."""
    return lexical_search.search_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return repeated_lines.kept_line_digests(table(spark, root, "documents"))


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents rearranged to train a model to fill gaps."""
    return fill_in_middle.fill_in_middle_digests(table(spark, root, "documents"))
