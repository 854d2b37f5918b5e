"""Data profile of tables, column by column, from one scan of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from lakeline.functions.time import iso_text
from lakeline.sources.files import load


def _as_text(value: Column, kind: DataType) -> Column:
    return iso_text(value) if isinstance(kind, (TimestampType, TimestampNTZType)) else value.cast("string")


def profile(table: DataFrame, name: str, error: float = 0.01) -> DataFrame:
    """One row per column of ``table``: rows, nulls, distinct values, least and greatest value, longest text.

    Distinct values are estimated with a sketch of fixed size for each column, of standard error ``error``.
    Sketches, counts and extremes are merged from partial ones, so each task sends a single row however
    large the table is.  Text columns have a greatest length in place of a least and greatest value.
    """
    sums, columns = [F.count("*").alias("n_rows")], []
    for i, f in enumerate(table.schema.fields):
        value, text = F.col(f"`{f.name}`"), isinstance(f.dataType, StringType)
        sums += [F.count(value).alias(f"filled{i}"), F.approx_count_distinct(value, error).alias(f"distinct{i}")]
        sums += [F.max(F.length(value)).alias(f"length{i}")] if text else [F.min(value).alias(f"least{i}"), F.max(value).alias(f"greatest{i}")]
        columns.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.col("n_rows"), (F.col("n_rows") - F.col(f"filled{i}")).alias("n_null"),
            F.col(f"distinct{i}").alias("n_distinct"),
            (F.lit(None).cast("string") if text else _as_text(F.col(f"least{i}"), f.dataType)).alias("min_value"),
            (F.lit(None).cast("string") if text else _as_text(F.col(f"greatest{i}"), f.dataType)).alias("max_value"),
            (F.col(f"length{i}").cast("long") if text else F.lit(None).cast("long")).alias("max_length")))
    return table.agg(*sums).select(F.inline(F.array(*columns)))


def profile_raw_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of purchases, customer records and lookup payloads."""
    purchases, shoppers, payloads = (profile(load(spark, root, name), name) for name in ("purchases", "shoppers", "lookup_payloads"))
    return purchases.unionByName(shoppers).unionByName(payloads)
