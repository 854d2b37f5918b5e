"""One wide table of sales for all reports: each sale once, with its customer and its looked-up place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.config import remove_own_dir, scratch_dir
from lakeline.functions.time import month_of
from lakeline.operators.latest import latest_per_key
from lakeline.plans.customers import CURRENT_SHOPPERS_SQL, current_shoppers
from lakeline.plans.lookups import LATEST_LOOKUPS_SQL, latest_lookups
from lakeline.sources.files import load, read_table
from lakeline.versions import publish

#: Of a sale's rows the one received last counts; the other columns only settle ties.
SALE_ORDER = ["received_at", "source_file", "amount", "customer_id", "sale_date", "postal_code", "product"]
VIEW_COLUMNS = ["sale_id", "product", "amount", "sale_date", "customer_id", "customer_name", "customer_email", "customer_city", "customer_state",
                "postal_code", "lookup_city", "lookup_state", "lookup_address"]


def build_sales_view(spark: SparkSession, purchases: DataFrame, shoppers: DataFrame, payloads: DataFrame, path: str) -> DataFrame:
    """Write the view as the next version of the table at ``path``, by sale month, and return it.

    A sale whose customer or postal code is unknown has nulls in their columns; no sale is lost or
    repeated.  Current customers and newest lookups are stored first and joined from there: their
    sizes are then known, so a small side is broadcast, and where a customer holds a large share of the
    sales, adaptive execution splits that customer's rows over several tasks.
    """
    parts = scratch_dir(spark, "sales-view")
    try:
        (current_shoppers(shoppers).select("customer_id", *[F.col(c).alias(f"customer_{c}") for c in ("name", "email", "city", "state")])
         .write.parquet(f"{parts}/customers"))
        (latest_lookups(payloads).select("postal_code", *[F.col(c).alias(f"lookup_{c}") for c in ("city", "state", "address")])
         .write.parquet(f"{parts}/lookups"))
        sales = latest_per_key(purchases.select("sale_id", *SALE_ORDER), ["sale_id"], SALE_ORDER)
        view = (sales.join(spark.read.parquet(f"{parts}/customers"), "customer_id", "left")
                .join(spark.read.parquet(f"{parts}/lookups"), "postal_code", "left")
                .select(*VIEW_COLUMNS, month_of(F.col("sale_date")).alias("sale_month")))
        # Each month is written in files of even size, however many of the sales it holds.
        publish(view.hint("rebalance", "sale_month"), path, ["sale_month"])
    finally:
        remove_own_dir(spark, parts)
    return read_table(spark, path).select(*VIEW_COLUMNS)


SALES_VIEW_SQL = f"""
SELECT s.sale_id, s.product, s.amount, s.sale_date, s.customer_id,
       c.name AS customer_name, c.email AS customer_email, c.city AS customer_city, c.state AS customer_state,
       s.postal_code, l.city AS lookup_city, l.state AS lookup_state, l.address AS lookup_address
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC NULLS LAST, source_file DESC NULLS LAST,
          amount DESC NULLS LAST, customer_id DESC NULLS LAST, sale_date DESC NULLS LAST, postal_code DESC NULLS LAST,
          product DESC NULLS LAST) AS rn FROM purchases) s
LEFT JOIN ({CURRENT_SHOPPERS_SQL}) c ON s.customer_id = c.customer_id
LEFT JOIN ({LATEST_LOOKUPS_SQL}) l ON s.postal_code = l.postal_code
WHERE s.rn = 1
"""


def build_consolidated_sales_view_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the view from the tables of ``root`` at ``out``, by default in a new work folder."""
    return build_sales_view(spark, load(spark, root, "purchases"), load(spark, root, "shoppers"), load(spark, root, "lookup_payloads"),
                            out or scratch_dir(spark, "sales-view-table"))
