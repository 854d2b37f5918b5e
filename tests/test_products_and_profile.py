"""Product names and pairs, table profiles and stale periods on small made-up rows."""

from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from lakeline.plans import products, runs
from lakeline.plans.profile import profile
from lakeline.schemas import RUN_LOG
from lakeline.sources.files import load


def test_spellings_share_a_standard_name(spark):
    texts = ["Café", "Café ", "Café", "CAFÉ", "\tcafé\n", "cafe", "Caf é", None, "b", "B"]
    rows = spark.createDataFrame([(t,) for t in texts + ["Café"]], "product string")
    got = {r["product"]: (r.standard_name, r.n_rows, r.n_spellings) for r in products.standard_names(rows).collect()}
    assert {got[t][0] for t in texts[:5]} == {"Café"} and got["Café"] == ("Café", 2, 5)
    assert got["cafe"] == ("cafe", 1, 1) and got["Caf é"] == ("Caf é", 1, 1)
    assert got["b"] == ("B", 1, 2) and None not in got


def test_large_baskets_are_paired_in_parts(spark):
    """One customer with all products, dealt to many parts, gives each pair once."""
    baskets = {1: range(40), 2: range(0, 40, 3), 3: [5], 4: []}
    rows = [(c, f"p{p:02d}") for c, own in baskets.items() for p in own] * 2 + [(None, "p01"), (4, None)]
    table = spark.createDataFrame(rows, "customer_id long, product string")
    got = {(r.product_a, r.product_b): (r.n_both, r.n_a, r.n_b, r.lift) for r in products.bought_together(table, basket_part=7).collect()}
    want = {(f"p{a:02d}", f"p{b:02d}") for a, b in combinations(range(0, 40, 3), 2)}
    assert set(got) == want and set(got.values()) == {(2, 2, 2, 2 * 3 / 4)}


def test_profile(spark, data_dir):
    table = load(spark, f"{data_dir}/odd", "purchases")
    got = {r.column_name: r for r in profile(table, "purchases").collect()}
    assert list(got) == table.columns
    n = table.count()
    for c in table.columns:
        distinct, filled = table.agg(F.count_distinct(c), F.count(c)).first()
        assert (got[c].n_rows, got[c].n_null) == (n, n - filled)
        assert abs(got[c].n_distinct - distinct) <= max(2, 0.05 * distinct)
    longest, least, first, last = table.agg(F.max(F.length("product")), F.min("amount"), F.min("sale_date"), F.max("received_at")).first()
    assert (got["product"].max_length, got["product"].min_value, got["amount"].max_length) == (longest, None, None)
    assert (got["amount"].min_value, got["sale_date"].min_value) == (str(least), str(first))
    assert got["received_at"].max_value == last.isoformat(timespec="microseconds")
    empty = {r.column_name: r for r in profile(table.where("false"), "purchases").collect()}
    assert (empty["amount"].n_rows, empty["amount"].min_value, empty["product"].max_length) == (0, None, None)


def test_stale_period_over_several_months(spark):
    start = datetime(2024, 1, 5)
    counts = [0, 3, *[0] * 20, 7, 0]  # ten days apart: the long stretch covers seven months
    log = [("j", start + timedelta(days=10 * i), n, 1, 1, "SUCCESS") for i, n in enumerate(counts)]
    got = sorted(tuple(r) for r in runs.stale_periods(spark.createDataFrame(log * 2, RUN_LOG)).collect())
    at = [row[1] for row in log]
    assert got == [("j", "purchases", at[0], at[0], 1, None, at[1]), ("j", "purchases", at[2], at[21], 20, at[1], at[22]),
                   ("j", "purchases", at[23], at[23], 1, at[22], None)]


def test_products_of_one_buyer_are_in_no_pair_but_their_buyers_count(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (1, "only one buyer"), (3, "the same here")]
    got = products.bought_together(spark.createDataFrame(rows, "customer_id long, product string"), basket_part=1).collect()
    assert [tuple(r) for r in got] == [("a", "b", 2, 2, 2, 1.5)]
