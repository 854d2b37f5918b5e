"""Declared schemas of the raw sources, processed tables and run log, and the ``Source`` record."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)

PURCHASES = StructType([
    StructField("sale_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("product", StringType()),
    StructField("amount", MONEY),
    StructField("sale_date", DateType()),
    StructField("postal_code", StringType()),
    StructField("source_file", StringType()),
    StructField("received_at", TimestampNTZType()),
])

SHOPPERS = StructType([
    StructField("customer_id", LongType()),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("phone", StringType()),
    StructField("postal_code", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("signup_date", DateType()),
    StructField("exported_at", TimestampNTZType()),
])

# A parsed postal-lookup record; fields of the open payload schema beyond the five known ones are
# kept in other_fields as compact JSON text.
LOOKUPS = StructType([
    StructField("landing_key", StringType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("postal_code", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("address", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("other_fields", MapType(StringType(), StringType())),
])

RUN_LOG = StructType([
    StructField("job_name", StringType()),
    StructField("execution_time", TimestampNTZType()),
    StructField("sales_count", LongType()),
    StructField("customers_count", LongType()),
    StructField("postal_count", LongType()),
    StructField("status", StringType()),
])

FETCH_OUTCOMES = StructType([
    StructField("request_id", LongType()),
    StructField("url", StringType()),
    StructField("status_code", IntegerType()),
    StructField("error", StringType()),
    StructField("landed", BooleanType()),
])

# Lineage columns added by consolidation; processed_at is the partition column.
LINEAGE = [StructField("source", StringType()), StructField("processed_at", StringType())]


def with_lineage(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + LINEAGE)


@dataclass(frozen=True)
class Source:
    """One raw dataset: where it lives, how it is laid out and what it holds.

    fmt is ``csv``, ``json`` or ``landing`` (one JSON payload per file).  layout applies to JSON:
    ``lines`` for JSON Lines, ``array`` for files holding one top-level array.  renames maps raw
    column names (for example from another language) to ours and is applied after the read.  With
    set_aside, CSV rows that hold unreadable values are set aside instead of failing the source.
    """

    name: str
    fmt: str
    path: str
    schema: StructType | None = None
    layout: str = "lines"
    renames: dict[str, str] = field(default_factory=dict)
    set_aside: bool = False


def default_sources(raw_root: str) -> list[Source]:
    """The three standard sources under one raw root."""
    root = raw_root.rstrip("/")
    return [
        Source("purchases", "csv", f"{root}/purchases", PURCHASES),
        Source("shoppers", "json", f"{root}/shoppers", SHOPPERS, layout="array"),
        Source("lookups", "landing", f"{root}/postal"),
    ]
