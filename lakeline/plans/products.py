"""Products: one name for all their spellings, and which are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.config import scratch_dir
from lakeline.functions.names import clean_forms
from lakeline.sources.files import load, read_table
from lakeline.versions import publish

#: Products of one customer that are paired in one go; a customer with more is shared out.
BASKET_PART = 500


def standard_names(purchases: DataFrame) -> DataFrame:
    """One row per spelling of a product: product, standard_name, n_rows, n_spellings.

    Spellings are of one product if they differ in case, in white space at the ends or in how accents are
    stored.  Its standard name is the clean form found in most rows, the least text among equals.
    """
    forms = clean_forms(purchases, "product")
    names = (forms.groupBy("folded", "clean").agg(F.sum("n_rows").alias("n"), F.count("*").alias("spellings"))
             .groupBy("folded").agg(F.min(F.struct(-F.col("n"), "clean")).alias("best"), F.sum("spellings").alias("n_spellings")))
    return forms.join(names, "folded").select("product", F.col("best.clean").alias("standard_name"), "n_rows", "n_spellings")


def bought_together(purchases: DataFrame, least_customers: int = 2, basket_part: int = BASKET_PART) -> DataFrame:
    """Pairs of products with the customers who bought both, those of each, and the lift.

    A customer's purchases first shrink to the distinct products, so an account with a tenth of all sales
    is no larger than the catalogue.  Where that is still many, the second product of its pairs is dealt
    to parts of about ``basket_part`` products, which are paired in different tasks.  Products with fewer than
    ``least_customers`` buyers are in no such pair and are left out of the baskets.
    """
    forms = clean_forms(purchases, "product").select("product", "folded")
    bought = (purchases.where("customer_id IS NOT NULL AND product IS NOT NULL").select("customer_id", "product").distinct()
              .join(forms, "product").select("customer_id", F.col("folded").alias("product")).distinct())
    buyers = bought.groupBy("product").agg(F.count("*").alias("n"))
    shared = bought.join(buyers.where(F.col("n") >= least_customers), "product", "left_semi")
    parts = shared.groupBy("customer_id").agg(F.ceil(F.count("*") / basket_part).cast("int").alias("parts"))
    baskets = shared.join(parts, "customer_id")
    first = baskets.select("customer_id", F.col("product").alias("product_a"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    second = baskets.select("customer_id", F.col("product").alias("product_b"), F.pmod(F.xxhash64("product"), F.col("parts")).cast("int").alias("part"))
    pairs = (first.join(second, ["customer_id", "part"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= least_customers))
    customers = bought.select(F.count_distinct("customer_id")).scalar()
    return (pairs.join(buyers.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(buyers.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "n_both", "n_a", "n_b",
                    ((F.col("n_both") * customers).cast("double") / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def standardize_product_names_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the map of product names, for reports to join, and return it."""
    target = out or scratch_dir(spark, "product-names")
    publish(standard_names(load(spark, root, "purchases")), target)
    return read_table(spark, target)


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(load(spark, root, "purchases"))


_CLEAN = r"nfc_normalize(trim(product, E' \t\r\n\x0b\x0c'))"

STANDARD_NAMES_SQL = f"""
WITH forms AS (SELECT product, {_CLEAN} AS clean, count(*) AS n_rows FROM purchases WHERE product IS NOT NULL GROUP BY product),
names AS (SELECT lower(clean) AS folded, clean, sum(n_rows) AS n, count(*) AS spellings FROM forms GROUP BY ALL)
SELECT product, (SELECT first(clean ORDER BY n DESC, clean) FROM names WHERE folded = lower(f.clean)) AS standard_name, n_rows,
       CAST((SELECT sum(spellings) FROM names WHERE folded = lower(f.clean)) AS BIGINT) AS n_spellings
FROM forms f
"""

BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_id, lower({_CLEAN}) AS product FROM purchases WHERE customer_id IS NOT NULL AND product IS NOT NULL),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_both
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product < b.product GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, n_both, a.n AS n_a, b.n AS n_b,
       CAST(n_both * (SELECT count(DISTINCT customer_id) FROM bought) AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs JOIN buyers a ON a.product = product_a JOIN buyers b ON b.product = product_b
"""
