"""The ten standard reports over purchases, customer records, postal lookups and the run log.

Sorts always name their null order (nulls last) and add tie-break keys before an ordered limit, so
a report answers the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeline.config import scratch_dir
from lakeline.functions.money import exact_total, mean_amount
from lakeline.functions.time import month_of
from lakeline.operators.skew import skew_aware_join
from lakeline.operators.topk import top_k
from lakeline.plans.lookups import latest_lookups, lookup_records, postal_history
from lakeline.sinks.writers import export_result
from lakeline.sources.files import load, read_csv


def sales_preview(sales: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` sales with all their columns, in no defined order."""
    return sales.limit(n)


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Count, exact total and mean amount per product; largest total first."""
    return (sales.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_sales"),
        exact_total(F.col("amount")).alias("total_amount"),
        mean_amount(F.col("amount")).alias("avg_amount"))
        .orderBy(F.col("total_amount").desc_nulls_last(), F.col("product").asc_nulls_last()))


def sales_by_postal_code(sales: DataFrame) -> DataFrame:
    """Count and exact total per delivery code, as stored; most sales first."""
    return (sales.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("n_sales"), exact_total(F.col("amount")).alias("total_amount"))
        .orderBy(F.col("n_sales").desc(), F.col("postal_code").asc_nulls_last()))


def sales_with_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each sale with every customer record of its id; unmatched sales kept; newest first."""
    c = customers.select("customer_id", F.col("name").alias("customer_name"),
                         F.col("email").alias("customer_email"), "city", "state")
    return (skew_aware_join(sales, c, "customer_id", "left")
            .select("sale_id", "product", "amount", "sale_date", "customer_name", "customer_email",
                    "city", "state")
            .orderBy(F.col("sale_date").desc_nulls_last()))


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Customer records per state, largest first."""
    return (customers.groupBy("state").agg(F.count(F.lit(1)).alias("n_customers"))
            .orderBy(F.col("n_customers").desc(), F.col("state").asc_nulls_last()))


def sales_with_location(sales: DataFrame, payloads: DataFrame, latest_only: bool = False) -> DataFrame:
    """Sales whose code has lookup data, with the looked-up city, state and address.

    By default every snapshot of the code pairs with the sale; ``latest_only`` first reduces the
    lookups to the newest snapshot per code.
    """
    lookups = latest_lookups(payloads) if latest_only else lookup_records(payloads, with_other_fields=False)
    lk = lookups.where(F.col("postal_code").isNotNull()).select(
        "postal_code", F.col("city").alias("lookup_city"), F.col("state").alias("lookup_state"),
        F.col("address").alias("lookup_address"))
    return (skew_aware_join(sales.where(F.col("postal_code").isNotNull()), lk, "postal_code")
            .select("product", "amount", "sale_date", "lookup_city", "lookup_state", "lookup_address"))


def recent_runs(run_log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest runs, ties at equal time to the smaller job name."""
    return top_k(run_log, n, F.col("execution_time").desc_nulls_last(), F.col("job_name").asc_nulls_last())


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sales and exact revenue per calendar month, oldest first; null month last."""
    return (sales.groupBy(month_of(F.col("sale_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"), exact_total(F.col("amount")).alias("revenue"))
        .orderBy(F.col("month").asc_nulls_last()))


def top_customers(customers: DataFrame, sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (name, email, city) groups with the highest total spent.

    Every customer record pairs with all sales of its id, so repeated exports multiply that
    customer's sales, and equal triples of different ids merge.  Sales are first reduced to one row
    per customer id, which keeps the join small even when one buyer holds many sales.
    """
    per_id = (sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spent")))
    groups = (customers.select("customer_id", "name", "email", "city")
              .join(per_id, "customer_id", "left")
              .groupBy("name", "email", "city")
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_purchases"),
                   F.sum("spent").cast("double").alias("total_spent")))
    return top_k(groups, k, F.col("total_spent").desc_nulls_last(), F.col("n_purchases").desc(),
                 F.col("name").asc_nulls_last(), F.col("email").asc_nulls_last(),
                 F.col("city").asc_nulls_last())


# ---- jobs over a table root -------------------------------------------------------------------

def report_sales_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_preview(load(spark, root, "purchases"))


def report_sales_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_product(load(spark, root, "purchases"))


def report_sales_by_postal_code_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_postal_code(load(spark, root, "purchases"))


def report_sales_with_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_with_customers(load(spark, root, "purchases"), load(spark, root, "shoppers"))


def report_customers_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_state(load(spark, root, "shoppers"))


def report_postal_lookups_job(spark: SparkSession, root: str) -> DataFrame:
    return postal_history(load(spark, root, "lookup_payloads"))


def report_sales_with_location_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_with_location(load(spark, root, "purchases"), load(spark, root, "lookup_payloads"))


def report_sales_with_location_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_with_location(load(spark, root, "purchases"), load(spark, root, "lookup_payloads"),
                               latest_only=True)


def report_recent_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_runs(load(spark, root, "job_runs"))


def report_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales(load(spark, root, "purchases"))


def report_top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(load(spark, root, "shoppers"), load(spark, root, "purchases"))


# Typed columns of an exported sales-by-product result.
SALES_BY_PRODUCT_EXPORT_SCHEMA = "product string, n_sales bigint, total_amount double, avg_amount double"


def export_report_result_job(spark: SparkSession, root: str, result_root: str | None = None,
                             query_id: str = "sales_by_product") -> DataFrame:
    """Export sales by product as headered CSV under ``result_root/query_id`` and read it back."""
    target = export_result(sales_by_product(load(spark, root, "purchases")),
                           result_root or scratch_dir(spark, "results"), query_id)
    return read_csv(spark, target, StructType.fromDDL(SALES_BY_PRODUCT_EXPORT_SCHEMA))


# ---- result SQL (DuckDB) -----------------------------------------------------------------------

SALES_BY_PRODUCT_SQL = """
SELECT product, count(*) AS n_sales, CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
FROM purchases GROUP BY product
ORDER BY total_amount DESC NULLS LAST, product NULLS LAST
"""

SALES_BY_POSTAL_CODE_SQL = """
SELECT postal_code, count(*) AS n_sales, CAST(sum(amount) AS DOUBLE) AS total_amount
FROM purchases GROUP BY postal_code ORDER BY n_sales DESC, postal_code NULLS LAST
"""

SALES_WITH_CUSTOMERS_SQL = """
SELECT p.sale_id, p.product, p.amount, p.sale_date, s.name AS customer_name,
       s.email AS customer_email, s.city, s.state
FROM purchases p LEFT JOIN shoppers s ON p.customer_id = s.customer_id
ORDER BY p.sale_date DESC NULLS LAST
"""

CUSTOMERS_BY_STATE_SQL = """
SELECT state, count(*) AS n_customers FROM shoppers GROUP BY state
ORDER BY n_customers DESC, state NULLS LAST
"""

SALES_WITH_LOCATION_SQL = """
SELECT p.product, p.amount, p.sale_date, l.city AS lookup_city, l.state AS lookup_state,
       l.address AS lookup_address
FROM purchases p JOIN (
  SELECT json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.cep') AS postal_code, json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.city') AS city,
         json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.state') AS state, json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.address') AS address
  FROM lookup_payloads WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT') l
ON p.postal_code = l.postal_code
"""

SALES_WITH_LOCATION_LATEST_SQL = """
SELECT p.product, p.amount, p.sale_date, l.city AS lookup_city, l.state AS lookup_state,
       l.address AS lookup_address
FROM purchases p JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY postal_code ORDER BY fetched_at DESC NULLS LAST,
        landing_key DESC NULLS LAST, body DESC NULLS LAST) AS rn
    FROM (SELECT landing_key, body, json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.cep') AS postal_code,
                 json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.city') AS city, json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.state') AS state,
                 json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.address') AS address,
                 TRY_CAST(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.fetched_at') AS TIMESTAMP) AS fetched_at
          FROM lookup_payloads WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT')
    WHERE postal_code IS NOT NULL) WHERE rn = 1) l
ON p.postal_code = l.postal_code
"""

RECENT_RUNS_SQL = """
SELECT * FROM job_runs ORDER BY execution_time DESC NULLS LAST, job_name NULLS LAST LIMIT 10
"""

MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS n_sales,
       CAST(sum(amount) AS DOUBLE) AS revenue
FROM purchases GROUP BY 1 ORDER BY 1 NULLS LAST
"""

TOP_CUSTOMERS_SQL = """
SELECT s.name, s.email, s.city, count(p.sale_id) AS n_purchases,
       CAST(sum(p.amount) AS DOUBLE) AS total_spent
FROM shoppers s LEFT JOIN purchases p ON s.customer_id = p.customer_id
GROUP BY s.name, s.email, s.city
ORDER BY total_spent DESC NULLS LAST, n_purchases DESC, s.name NULLS LAST, s.email NULLS LAST,
         s.city NULLS LAST
LIMIT 5
"""
