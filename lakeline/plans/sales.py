"""Sales analytics over purchase rows as they arrive: copies, resends, late files and orphans.

Purchases are the large, skewed table (one wholesale account holds a tenth of the rows).  Jobs that
relate purchases to customers or lookups first reduce purchases to one row per join key with
partial aggregation, then join the much smaller per-key result, so the hot key never crosses the
shuffle as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.codes import is_well_formed_code
from lakeline.functions.money import exact_total, mean_amount
from lakeline.functions.time import month_of
from lakeline.operators.dedupe import count_copies
from lakeline.operators.latest import latest_per_key
from lakeline.operators.skew import skew_aware_join
from lakeline.operators.topk import top_k
from lakeline.plans.customers import current_shoppers, identities
from lakeline.plans.lookups import latest_lookups, lookup_records
from lakeline.schemas import PURCHASES
from lakeline.sources.files import load

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]


def spend_per_customer(purchases: DataFrame) -> DataFrame:
    """customer_id, n (rows) and spent (exact decimal sum) per non-null customer id."""
    return (purchases.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spent")))


def orphan_purchases(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Purchase rows whose customer_id is null or matches no customer record."""
    known = shoppers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (skew_aware_join(purchases, known, "customer_id", "left_anti")
            .select("sale_id", "customer_id", "amount", "sale_date", "source_file"))


def idle_shoppers(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Customers without any purchase, with their record count and latest export time."""
    buyers = purchases.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (shoppers.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_records"), F.max("exported_at").alias("last_exported_at"))
            .join(buyers, "customer_id", "left_anti"))


def postal_codes_to_fetch(purchases: DataFrame, payloads: DataFrame) -> DataFrame:
    """Delivery codes used in sales that no lookup covers yet: the next request list."""
    looked_up = (lookup_records(payloads, with_other_fields=False).select("postal_code")
                 .where(F.col("postal_code").isNotNull()).distinct())
    return (purchases.where(F.col("postal_code").isNotNull())
            .groupBy("postal_code")
            .agg(F.count(F.lit(1)).alias("n_sales"), F.min("sale_date").alias("first_sale_date"))
            .join(looked_up, "postal_code", "left_anti"))


def sales_by_state(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Sales and revenue per state of each buyer's current record; unknown buyers under null."""
    per_customer = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spent"))
    states = current_shoppers(shoppers).select("customer_id", "state")
    return (per_customer.join(states, "customer_id", "left")
            .groupBy("state")
            .agg(F.sum("n").alias("n_sales"), F.sum("spent").cast("double").alias("revenue")))


def customer_purchase_summary(purchases: DataFrame) -> DataFrame:
    return (purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("sale_id").alias("n_distinct_sales"),
        exact_total(F.col("amount")).alias("total_amount"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date")))


def monthly_sales_by_product(purchases: DataFrame) -> DataFrame:
    return (purchases.groupBy(month_of(F.col("sale_date")).alias("month"), "product")
            .agg(F.count(F.lit(1)).alias("n_sales"), exact_total(F.col("amount")).alias("revenue")))


def daily_revenue(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_sales"),
        exact_total(F.col("amount")).alias("revenue"),
        F.count_distinct("customer_id").alias("n_customers"))


def revenue_by_lookup_city(purchases: DataFrame, payloads: DataFrame) -> DataFrame:
    """Revenue per (state, city) of each sale's postal-code newest lookup."""
    per_code = (purchases.where(F.col("postal_code").isNotNull()).groupBy("postal_code")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spent")))
    latest = latest_lookups(payloads).select(
        "postal_code", F.col("state").alias("lookup_state"), F.col("city").alias("lookup_city"))
    return (per_code.join(latest, "postal_code")
            .groupBy("lookup_state", "lookup_city")
            .agg(F.sum("n").alias("n_sales"), F.sum("spent").cast("double").alias("revenue"),
                 F.count(F.lit(1)).alias("n_codes")))


def lookup_coverage_by_month(purchases: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per sale month: rows and revenue, and the part whose delivery code has any lookup.

    Purchases are first reduced to one row per (month, code), so the join with the distinct lookup
    codes never sees the raw rows of a hot code.
    """
    codes = (lookup_records(payloads, with_other_fields=False).select("postal_code")
             .where(F.col("postal_code").isNotNull()).distinct().withColumn("_covered", F.lit(True)))
    per_code = (purchases.groupBy(month_of(F.col("sale_date")).alias("month"), "postal_code")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spent")))
    covered = F.coalesce(F.col("_covered"), F.lit(False))
    return (per_code.join(codes, "postal_code", "left").groupBy("month").agg(
        F.sum("n").alias("n_sales"),
        F.sum(F.when(covered, F.col("n")).otherwise(0)).alias("n_covered"),
        F.sum("spent").cast("double").alias("revenue"),
        F.sum(F.when(covered, F.col("spent"))).cast("double").alias("covered_revenue"))
        .withColumn("coverage", F.col("n_covered") / F.col("n_sales")))


def latest_purchase_per_sale(purchases: DataFrame) -> DataFrame:
    """The most recently received version of each sale_id and its number of distinct versions.

    Versions are ordered by received_at, then source_file, then amount (nulls lowest).
    """
    versions = count_copies(purchases.select(*PURCHASE_COLUMNS), count_as="_copies").drop("_copies")
    return latest_per_key(versions, ["sale_id"], ["received_at", "source_file", "amount"],
                          count_as="n_versions").select(*PURCHASE_COLUMNS, "n_versions")


def net_sales_by_product(purchases: DataFrame) -> DataFrame:
    """Sales by product counting each sale_id once, as its latest version."""
    return (latest_purchase_per_sale(purchases).groupBy("product").agg(
        F.count(F.lit(1)).alias("n_sales"),
        exact_total(F.col("amount")).alias("total_amount"),
        mean_amount(F.col("amount")).alias("avg_amount")))


def repeat_purchase_rate_by_cohort(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per signup month: customers, buyers, and the share who buy again within 30, 90 and 365 days.

    A resent sale counts once, as its latest version, and a customer by their latest record.  Sales are
    counted per customer and day first, so one with very many sales is at most one row a day from there.
    """
    sales = (latest_per_key(purchases.select("sale_id", "received_at", "source_file", "amount", "customer_id", "sale_date"), ["sale_id"],
                            ["received_at", "source_file", "amount", "customer_id", "sale_date"])
             .where("sale_date IS NOT NULL AND customer_id IS NOT NULL"))
    days = sales.groupBy("customer_id", "sale_date").agg(F.count(F.lit(1)).alias("n"))
    # The second sale is on the first day if that has several, else on the next day with any.
    buyers = (days.groupBy("customer_id").agg(F.min(F.struct("sale_date", "n")).alias("first"))
              .select("customer_id", F.col("first.sale_date").alias("first_day"), F.col("first.n").alias("n_first")))
    later = (days.join(buyers, "customer_id").where("sale_date > first_day")
             .groupBy("customer_id").agg(F.min(F.datediff("sale_date", "first_day")).alias("gap")))
    waits = buyers.join(later, "customer_id", "left").select("customer_id", F.when(F.col("n_first") > 1, 0).otherwise(F.col("gap")).alias("wait"))
    order = ["exported_at", "email", "phone", "name", "postal_code", "city", "state", "signup_date"]
    cohorts = (latest_per_key(shoppers.select("customer_id", *order).where("customer_id IS NOT NULL"), ["customer_id"], order)
               .select("customer_id", month_of(F.col("signup_date")).alias("cohort_month")))
    joined = cohorts.join(waits.withColumn("buyer", F.lit(1)), "customer_id", "left")
    return joined.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count("buyer").alias("n_buyers"),
        *[(F.count_if(F.col("wait") <= n) / F.count(F.lit(1))).alias(f"rate_{n}d") for n in (30, 90, 365)])


def sales_with_current_customers(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every purchase row with its buyer's current name, e-mail, city and state."""
    current = current_shoppers(shoppers).select(
        "customer_id", F.col("name").alias("customer_name"), F.col("email").alias("customer_email"),
        "city", "state")
    return (skew_aware_join(purchases, current, "customer_id", "left")
            .select("sale_id", "product", "amount", "sale_date", "customer_name", "customer_email",
                    "city", "state"))


def top_identities_by_spend(purchases: DataFrame, shoppers: DataFrame, k: int = 10) -> DataFrame:
    """The k resolved identities that spent the most, over every id linked to each."""
    ids = identities(shoppers)
    spend = spend_per_customer(purchases)
    per_identity = (ids.join(spend, "customer_id", "left").groupBy("identity_id").agg(
        F.max("group_size").alias("n_ids"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_purchases"),
        F.sum("spent").cast("double").alias("total_spent")))
    return top_k(per_identity, k, F.col("total_spent").desc_nulls_last(), F.col("identity_id").asc())


def purchase_file_arrivals(purchases: DataFrame) -> DataFrame:
    """Per incoming file: rows, distinct rows, arrival window and rows that landed late.

    A row is late when received at or after midnight of the second day after its sale date.
    """
    distinct_rows = count_copies(purchases.select(*PURCHASE_COLUMNS), count_as="copies")
    late = F.col("received_at") >= F.date_add("sale_date", 2).cast("timestamp_ntz")
    return distinct_rows.groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.sum(F.when(late, F.col("copies")).otherwise(0)).cast("bigint").alias("n_late"))


def malformed_postal_codes(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Codes that are not exactly eight digits, per table, with their row counts."""
    codes = (purchases.select(F.lit("purchases").alias("table_name"), "postal_code")
             .unionByName(shoppers.select(F.lit("shoppers").alias("table_name"), "postal_code")))
    return (codes.where(F.col("postal_code").isNotNull() & ~is_well_formed_code(F.col("postal_code")))
            .groupBy("table_name", "postal_code").agg(F.count(F.lit(1)).alias("n_rows")))


def approx_distinct_customers_by_month(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per sale month (relative std. error ``rsd``)."""
    return (purchases.groupBy(month_of(F.col("sale_date")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("n_customers_approx")))


def approx_amount_quantiles_by_product(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per product (mergeable sketches).

    Rank error is at most 1/accuracy of the group size; each answer is an amount of the group.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (purchases.groupBy("product")
            .agg(F.count("amount").alias("n"), q.alias("_q"))
            .select("product", "n", *[F.col("_q")[i].cast("decimal(12,2)").alias(name)
                                      for i, name in enumerate(["p50", "p90", "p99"])]))


def repaired_postal_code(code):
    """Eight-digit form of a delivery code: spaces and hyphens removed, lost leading zeros restored.

    Null when what is left is not one to eight ASCII digits.
    """
    digits = F.regexp_replace(code, r"[ -]", "")
    return F.when(digits.rlike(r"\A[0-9]{1,8}\z"), F.lpad(digits, 8, "0"))


def sales_by_repaired_postal_code(purchases: DataFrame) -> DataFrame:
    """Sales per repaired delivery code, with how many rows needed a repair; null for unusable codes."""
    fixed = repaired_postal_code(F.col("postal_code"))
    return (purchases.where(F.col("postal_code").isNotNull())
            .groupBy(fixed.alias("postal_code")).agg(
                F.count(F.lit(1)).alias("n_sales"),
                F.count_if(fixed.isNull() | (fixed != F.col("postal_code"))).alias("n_repaired"),
                exact_total(F.col("amount")).alias("total_amount")))


def late_purchase_share_by_day(purchases: DataFrame) -> DataFrame:
    """Per sale day: rows and revenue, and the part that arrived at or after midnight two days later.

    Shows how far back a daily report must be recomputed when late files arrive.
    """
    late = F.col("received_at") >= F.date_add("sale_date", 2).cast("timestamp_ntz")
    return (purchases.where(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count_if(late).alias("n_late"),
        exact_total(F.col("amount")).alias("revenue"),
        F.sum(F.when(late, F.col("amount"))).cast("double").alias("late_revenue"))
        .withColumn("late_share", F.col("n_late") / F.col("n_sales")))


# ---- jobs over a table root -------------------------------------------------------------------

def orphan_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_purchases(load(spark, root, "purchases"), load(spark, root, "shoppers"))


def idle_shoppers_job(spark: SparkSession, root: str) -> DataFrame:
    return idle_shoppers(load(spark, root, "shoppers"), load(spark, root, "purchases"))


def postal_codes_to_fetch_job(spark: SparkSession, root: str) -> DataFrame:
    return postal_codes_to_fetch(load(spark, root, "purchases"), load(spark, root, "lookup_payloads"))


def sales_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_state(load(spark, root, "purchases"), load(spark, root, "shoppers"))


def customer_purchase_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_purchase_summary(load(spark, root, "purchases"))


def monthly_sales_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_by_product(load(spark, root, "purchases"))


def daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue(load(spark, root, "purchases"))


def revenue_by_lookup_city_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_lookup_city(load(spark, root, "purchases"), load(spark, root, "lookup_payloads"))


def lookup_coverage_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return lookup_coverage_by_month(load(spark, root, "purchases"), load(spark, root, "lookup_payloads"))


def latest_purchase_per_sale_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_purchase_per_sale(load(spark, root, "purchases"))


def net_sales_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    return net_sales_by_product(load(spark, root, "purchases"))


def repeat_purchase_rate_by_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_purchase_rate_by_cohort(load(spark, root, "purchases"), load(spark, root, "shoppers"))


def sales_with_current_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_with_current_customers(load(spark, root, "purchases"), load(spark, root, "shoppers"))


def top_identities_by_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return top_identities_by_spend(load(spark, root, "purchases"), load(spark, root, "shoppers"))


def purchase_file_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return purchase_file_arrivals(load(spark, root, "purchases"))


def malformed_postal_codes_job(spark: SparkSession, root: str) -> DataFrame:
    return malformed_postal_codes(load(spark, root, "purchases"), load(spark, root, "shoppers"))


def dedupe_purchase_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return count_copies(load(spark, root, "purchases").select(*PURCHASE_COLUMNS))


def sales_by_repaired_postal_code_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_repaired_postal_code(load(spark, root, "purchases"))


def late_purchase_share_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return late_purchase_share_by_day(load(spark, root, "purchases"))


def approx_distinct_customers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_month(load(spark, root, "purchases"))


def approx_amount_quantiles_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles_by_product(load(spark, root, "purchases"))


# ---- result SQL (DuckDB) -----------------------------------------------------------------------

_LOOKUP_CODES_SQL = """
SELECT DISTINCT json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.cep') AS postal_code FROM lookup_payloads
WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
"""

ORPHAN_PURCHASES_SQL = """
SELECT sale_id, customer_id, amount, sale_date, source_file FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = p.customer_id)
"""

IDLE_SHOPPERS_SQL = """
SELECT customer_id, count(*) AS n_records, max(exported_at) AS last_exported_at FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = s.customer_id)
GROUP BY customer_id
"""

POSTAL_CODES_TO_FETCH_SQL = f"""
SELECT postal_code, count(*) AS n_sales, min(sale_date) AS first_sale_date FROM purchases p
WHERE postal_code IS NOT NULL
  AND postal_code NOT IN (SELECT postal_code FROM ({_LOOKUP_CODES_SQL}) WHERE postal_code IS NOT NULL)
GROUP BY postal_code
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = """
SELECT customer_id, count(*) AS n_purchases, count(DISTINCT sale_id) AS n_distinct_sales,
       CAST(sum(amount) AS DOUBLE) AS total_amount, min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

MONTHLY_SALES_BY_PRODUCT_SQL = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, product, count(*) AS n_sales,
       CAST(sum(amount) AS DOUBLE) AS revenue
FROM purchases GROUP BY 1, 2
"""

DAILY_REVENUE_SQL = """
SELECT sale_date, count(*) AS n_sales, CAST(sum(amount) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id) AS n_customers
FROM purchases GROUP BY sale_date
"""

LATEST_PURCHASE_PER_SALE_SQL = """
SELECT sale_id, customer_id, product, amount, sale_date, postal_code, source_file, received_at,
       n_versions FROM (
  SELECT *, count(*) OVER (PARTITION BY sale_id) AS n_versions,
         row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC NULLS LAST,
             source_file DESC NULLS LAST, amount DESC NULLS LAST, customer_id DESC NULLS LAST,
             product DESC NULLS LAST, sale_date DESC NULLS LAST, postal_code DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM purchases))
WHERE rn = 1
"""

NET_SALES_BY_PRODUCT_SQL = f"""
SELECT product, count(*) AS n_sales, CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
FROM ({LATEST_PURCHASE_PER_SALE_SQL}) GROUP BY product
"""

DEDUPE_PURCHASE_ROWS_SQL = """
SELECT sale_id, customer_id, product, amount, sale_date, postal_code, source_file, received_at,
       count(*) AS n_copies
FROM purchases GROUP BY ALL
"""

PURCHASE_FILE_ARRIVALS_SQL = """
SELECT p.source_file, p.n_rows, d.n_distinct_rows, p.first_received_at, p.last_received_at, p.n_late
FROM (SELECT source_file, count(*) AS n_rows, min(received_at) AS first_received_at,
             max(received_at) AS last_received_at,
             count(*) FILTER (WHERE received_at >= CAST(sale_date + INTERVAL 2 DAY AS TIMESTAMP)) AS n_late
      FROM purchases GROUP BY source_file) p
JOIN (SELECT source_file, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM purchases)
      GROUP BY source_file) d ON p.source_file IS NOT DISTINCT FROM d.source_file
"""

MALFORMED_POSTAL_CODES_SQL = """
SELECT table_name, postal_code, count(*) AS n_rows FROM (
  SELECT 'purchases' AS table_name, postal_code FROM purchases
  UNION ALL SELECT 'shoppers', postal_code FROM shoppers)
WHERE postal_code IS NOT NULL AND NOT regexp_full_match(postal_code, '[0-9]{8}')
GROUP BY 1, 2
"""

_CURRENT_STATE_SQL = """
SELECT customer_id, name, email, city, state FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC NULLS LAST,
      email DESC NULLS LAST, phone DESC NULLS LAST, name DESC NULLS LAST,
      postal_code DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
      signup_date DESC NULLS LAST) AS rn
  FROM shoppers) WHERE rn = 1
"""

SALES_BY_STATE_SQL = f"""
SELECT c.state, count(*) AS n_sales, CAST(sum(p.amount) AS DOUBLE) AS revenue
FROM purchases p LEFT JOIN ({_CURRENT_STATE_SQL}) c ON p.customer_id = c.customer_id
GROUP BY c.state
"""

SALES_WITH_CURRENT_CUSTOMERS_SQL = f"""
SELECT p.sale_id, p.product, p.amount, p.sale_date, c.name AS customer_name,
       c.email AS customer_email, c.city, c.state
FROM purchases p LEFT JOIN ({_CURRENT_STATE_SQL}) c ON p.customer_id = c.customer_id
"""

_LATEST_LOOKUP_SQL = """
SELECT postal_code, city, state FROM (
  SELECT *, row_number() OVER (PARTITION BY postal_code ORDER BY fetched_at DESC NULLS LAST,
      landing_key DESC NULLS LAST, body DESC NULLS LAST) AS rn
  FROM (SELECT landing_key, body, json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.cep') AS postal_code,
               json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.city') AS city, json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.state') AS state,
               TRY_CAST(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.fetched_at') AS TIMESTAMP) AS fetched_at
        FROM lookup_payloads
        WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT')
  WHERE postal_code IS NOT NULL) WHERE rn = 1
"""

REVENUE_BY_LOOKUP_CITY_SQL = f"""
SELECT l.state AS lookup_state, l.city AS lookup_city, count(*) AS n_sales,
       CAST(sum(p.amount) AS DOUBLE) AS revenue, count(DISTINCT p.postal_code) AS n_codes
FROM purchases p JOIN ({_LATEST_LOOKUP_SQL}) l ON p.postal_code = l.postal_code
GROUP BY 1, 2
"""

SALES_BY_REPAIRED_POSTAL_CODE_SQL = """
SELECT fixed AS postal_code, count(*) AS n_sales,
       count(*) FILTER (WHERE fixed IS NULL OR fixed <> postal_code) AS n_repaired,
       CAST(sum(amount) AS DOUBLE) AS total_amount
FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(postal_code, '[ -]', '', 'g'), '[0-9]{1,8}')
                     THEN lpad(regexp_replace(postal_code, '[ -]', '', 'g'), 8, '0') END AS fixed
      FROM purchases WHERE postal_code IS NOT NULL)
GROUP BY fixed
"""

LATE_PURCHASE_SHARE_BY_DAY_SQL = """
SELECT sale_date, count(*) AS n_sales, count(*) FILTER (WHERE late) AS n_late,
       CAST(sum(amount) AS DOUBLE) AS revenue, CAST(sum(amount) FILTER (WHERE late) AS DOUBLE) AS late_revenue,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM (SELECT *, received_at >= CAST(sale_date + INTERVAL 2 DAY AS TIMESTAMP) AS late FROM purchases
      WHERE sale_date IS NOT NULL)
GROUP BY sale_date
"""

LOOKUP_COVERAGE_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', p.sale_date) AS DATE) AS month, count(*) AS n_sales,
       count(*) FILTER (WHERE c.postal_code IS NOT NULL) AS n_covered,
       CAST(sum(p.amount) AS DOUBLE) AS revenue,
       CAST(sum(p.amount) FILTER (WHERE c.postal_code IS NOT NULL) AS DOUBLE) AS covered_revenue,
       count(*) FILTER (WHERE c.postal_code IS NOT NULL) / count(*) AS coverage
FROM purchases p
LEFT JOIN (SELECT postal_code FROM ({_LOOKUP_CODES_SQL}) WHERE postal_code IS NOT NULL) c
  ON p.postal_code = c.postal_code
GROUP BY 1
"""

REPEAT_PURCHASE_RATE_BY_COHORT_SQL = """
WITH sales AS (
    SELECT customer_id, sale_id, sale_date FROM purchases
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC NULLS LAST, source_file DESC NULLS LAST,
        amount DESC NULLS LAST, customer_id DESC NULLS LAST, sale_date DESC NULLS LAST) = 1),
ranked AS (
    SELECT customer_id, sale_date, row_number() OVER (PARTITION BY customer_id ORDER BY sale_date, sale_id) AS i
    FROM sales WHERE sale_date IS NOT NULL),
waits AS (
    SELECT customer_id, max(sale_date) FILTER (WHERE i = 2) - min(sale_date) FILTER (WHERE i = 1) AS wait
    FROM ranked GROUP BY customer_id),
customers AS (
    SELECT customer_id, signup_date FROM shoppers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC NULLS LAST, email DESC NULLS LAST,
        phone DESC NULLS LAST, name DESC NULLS LAST, postal_code DESC NULLS LAST, city DESC NULLS LAST,
        state DESC NULLS LAST, signup_date DESC NULLS LAST) = 1)
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS n_customers, count(w.customer_id) AS n_buyers,
    count(*) FILTER (WHERE wait <= 30) / count(*) AS rate_30d, count(*) FILTER (WHERE wait <= 90) / count(*) AS rate_90d,
    count(*) FILTER (WHERE wait <= 365) / count(*) AS rate_365d
FROM customers c LEFT JOIN waits w ON c.customer_id = w.customer_id GROUP BY 1
"""
