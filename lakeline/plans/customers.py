"""Customer records from repeated full exports: current table, history, identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.config import scratch_dir
from lakeline.functions.codes import normal_email, normal_phone
from lakeline.functions.time import month_of
from lakeline.operators.components import connected_components
from lakeline.operators.latest import latest_per_key
from lakeline.schemas import SHOPPERS
from lakeline.sources.files import load
from lakeline.versions import current_version, publish

# Order that decides which record of a customer is current: latest export first, then the
# greatest attribute tuple (nulls lowest) among records of the same export time.
CURRENT_ORDER = ["exported_at", "email", "phone", "name", "postal_code", "city", "state", "signup_date"]
ATTRIBUTES = ["name", "email", "phone", "postal_code", "city", "state", "signup_date"]


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """One record per customer_id: the current one by ``CURRENT_ORDER``; values unchanged."""
    cols = [f.name for f in SHOPPERS.fields]
    return latest_per_key(shoppers.select(*cols), ["customer_id"], CURRENT_ORDER).select(*cols)


def upsert_current(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Merge exports into the current-customer table at ``path`` and return the new table.

    The table is kept as numbered versions (``path/version=N``).  A merge reads the newest committed
    version, applies the updates by customer_id and writes a new one, so an interrupted merge leaves
    the table readable and its unfinished version is passed over.  Re-applying the same exports, in
    any batching, yields the same rows.
    """
    newest = current_version(spark, path)
    base = None if newest is None else spark.read.schema(SHOPPERS).parquet(newest)
    merged = updates if base is None else base.unionByName(updates.select(*base.columns))
    return spark.read.schema(SHOPPERS).parquet(publish(current_shoppers(merged), path))


def version_history(shoppers: DataFrame) -> DataFrame:
    """Type-2 history: each distinct version of a customer record with its validity period.

    Exact copies count once; consecutive records that differ only in exported_at merge into one
    version starting at the earliest.  valid_to is the next version's start, null for the current
    one.  The window is per customer, whose record count follows the number of exports.
    """
    w = Window.partitionBy("customer_id").orderBy(*[F.col(c).asc_nulls_first() for c in CURRENT_ORDER])
    attrs = F.struct(*ATTRIBUTES)
    d = shoppers.distinct()
    starts = (d.withColumn("_prev", F.lag(attrs).over(w))
              .where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(attrs)))
    w2 = Window.partitionBy("customer_id").orderBy(*[F.col(c).asc_nulls_first() for c in CURRENT_ORDER])
    return starts.select(
        "customer_id", *ATTRIBUTES,
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(w2).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def identities(shoppers: DataFrame) -> DataFrame:
    """Group customer ids that share a normalized e-mail or phone, directly or through a chain.

    identity_id is the smallest id of the group; group_size the number of ids in it.
    """
    links = shoppers.select(
        F.col("customer_id").alias("node"),
        F.explode(F.array(
            F.concat(F.lit("e:"), normal_email(F.col("email"))),
            F.concat(F.lit("p:"), normal_phone(F.col("phone"))))).alias("token"))
    nodes = shoppers.select(F.col("customer_id").alias("node")).where(F.col("node").isNotNull())
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("customer_id"), F.col("component").alias("identity_id"),
                    "group_size"))


def customers_by_state_current(shoppers: DataFrame) -> DataFrame:
    return (current_shoppers(shoppers).groupBy("state")
            .agg(F.count(F.lit(1)).alias("n_customers"))
            .orderBy(F.col("n_customers").desc(), F.col("state").asc_nulls_last()))


def signups_by_month(shoppers: DataFrame) -> DataFrame:
    return (current_shoppers(shoppers).groupBy(month_of(F.col("signup_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_customers")))


# ---- jobs over a table root -------------------------------------------------------------------

def upsert_current_shoppers_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Apply all exports of the root to a current-customer table (a new one by default)."""
    return upsert_current(spark, load(spark, root, "shoppers"), path or scratch_dir(spark, "current_shoppers"))


def shopper_version_history_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the history table and return it as stored."""
    target = path or scratch_dir(spark, "shopper_history")
    version_history(load(spark, root, "shoppers")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def resolve_shopper_identities_job(spark: SparkSession, root: str) -> DataFrame:
    return identities(load(spark, root, "shoppers"))


def customers_by_state_current_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_state_current(load(spark, root, "shoppers"))


def signups_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return signups_by_month(load(spark, root, "shoppers"))


# ---- result SQL (DuckDB) -----------------------------------------------------------------------

CURRENT_SHOPPERS_SQL = """
SELECT customer_id, name, email, phone, postal_code, city, state, signup_date, exported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC NULLS LAST,
      email DESC NULLS LAST, phone DESC NULLS LAST, name DESC NULLS LAST,
      postal_code DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
      signup_date DESC NULLS LAST) AS rn
  FROM shoppers)
WHERE rn = 1
"""

CUSTOMERS_BY_STATE_CURRENT_SQL = f"""
SELECT state, count(*) AS n_customers FROM ({CURRENT_SHOPPERS_SQL}) GROUP BY state
"""

SIGNUPS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS n_customers
FROM ({CURRENT_SHOPPERS_SQL}) GROUP BY 1
"""

VERSION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM shoppers),
o AS (SELECT *, lag({'n': name, 'e': email, 'p': phone, 'z': postal_code, 'c': city, 's': state,
                     'd': signup_date}) OVER w AS prev,
             {'n': name, 'e': email, 'p': phone, 'z': postal_code, 'c': city, 's': state,
              'd': signup_date} AS cur
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at NULLS FIRST, email NULLS FIRST,
          phone NULLS FIRST, name NULLS FIRST, postal_code NULLS FIRST, city NULLS FIRST,
          state NULLS FIRST, signup_date NULLS FIRST)),
s AS (SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT customer_id, name, email, phone, postal_code, city, state, signup_date,
       exported_at AS valid_from, lead(exported_at) OVER w AS valid_to,
       lead(exported_at) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY exported_at NULLS FIRST, email NULLS FIRST,
          phone NULLS FIRST, name NULLS FIRST, postal_code NULLS FIRST, city NULLS FIRST,
          state NULLS FIRST, signup_date NULLS FIRST)
"""
