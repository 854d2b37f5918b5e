"""Operators checked against brute-force Python versions on small made-up data."""

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from lakeline.operators.components import component_labels, connected_components
from lakeline.operators.latest import latest_per_key
from lakeline.operators.sequence import with_previous
from lakeline.plans.customers import current_shoppers, identities, upsert_current, version_history
from lakeline.plans.sales import approx_amount_quantiles_by_product
from tests.test_reports_semantics import CUST_SCHEMA, SALES_SCHEMA


def brute_components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for n, t in links:
        if t is not None:
            by_token.setdefault(t, []).append(n)
    for members in by_token.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(200))
    links = [(n, f"t{rng.randrange(150)}") for n in nodes for _ in range(rng.randrange(3))]
    links += [(i, f"chain{i // 2}") for i in range(100, 140)] + [(i + 1, f"chain{i // 2}") for i in range(100, 140, 2)]
    links += [(5, None)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                               spark.createDataFrame(links, "node bigint, token string"))
    assert {r.node: r.component for r in got.collect()} == brute_components(nodes, links)


def test_long_chain_is_one_group(spark):
    """A thousand ids linked in falling order, and one token that very many ids share."""
    edges = spark.range(999).selectExpr("1000 - id AS a", "999 - id AS b").unionByName(spark.range(2000, 7000).selectExpr("id AS a", "2000L AS b"))
    got = component_labels(edges).groupBy("component").count().collect()
    assert sorted(map(tuple, got)) == [(1, 1000), (2000, 5000)]


def test_unfinished_customer_version_is_passed_over(spark, tmp):
    t = datetime(2024, 1, 1)
    rows = [(i, "n", None, None, None, None, None, None, t) for i in range(4)]
    upsert_current(spark, spark.createDataFrame(rows, CUST_SCHEMA), tmp)
    os.makedirs(f"{tmp}/version=2")  # what a merge leaves behind that was stopped halfway
    merged = upsert_current(spark, spark.createDataFrame([(9, *rows[0][1:])], CUST_SCHEMA), tmp)
    assert sorted(r.customer_id for r in merged.collect()) == [0, 1, 2, 3, 9]


def test_identities_normalize_and_chain(spark):
    t = datetime(2024, 1, 1)
    rows = [(1, "a", "\t A@x.COM ", "(11) 9999-0000", None, None, None, None, t),
            (2, "b", "a@x.com", None, None, None, None, None, t),
            (3, "c", "c@x", "11 99990000", None, None, None, None, t),
            (4, "d", "", "", None, None, None, None, t),
            (5, "e", None, None, None, None, None, None, t)]
    got = {r.customer_id: (r.identity_id, r.group_size)
           for r in identities(spark.createDataFrame(rows, CUST_SCHEMA)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_with_previous_matches_sorted_pairs(spark):
    rng = random.Random(3)
    base = datetime(2024, 1, 1)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b"]), base + timedelta(hours=rng.randrange(24 * 20)), i)
            for i in range(400)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v bigint")
    got = {(r.k, r.ts, r.v): (r.previous_ts, r.previous_v)
           for r in with_previous(df, "k", ["ts", "v"], F.to_date("ts"), ["v"]).collect()}
    exp = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))
        prev = None
        for r in seq:
            exp[r] = (prev[1], prev[2]) if prev else (None, None)
            prev = r
    assert got == exp


def test_latest_per_key_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 3, "b"), (2, None, "x"), (2, None, "y")], "k int, t int, v string")
    got = {r.k: (r.t, r.v, r.n) for r in latest_per_key(df, ["k"], ["t"], count_as="n").collect()}
    assert got == {1: (3, "b", 2), 2: (None, "y", 2)}


def shoppers(spark, rows):
    return spark.createDataFrame(rows, CUST_SCHEMA)


def test_upsert_is_repeatable_in_any_batching(spark, tmp):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    rows = [(1, "Ana", "a@x", None, None, None, None, None, t1), (1, "Ana", "new@x", None, None, None, None, None, t2),
            (2, "Bo", "b@x", None, None, None, None, None, t1), (2, "Bo", "c@x", None, None, None, None, None, t1),
            (2, "Bo", "c@x", None, None, None, None, None, t1)]
    once = sorted(upsert_current(spark, shoppers(spark, rows), f"{tmp}/a").collect())
    upsert_current(spark, shoppers(spark, rows[:2]), f"{tmp}/b")
    upsert_current(spark, shoppers(spark, rows[2:]), f"{tmp}/b")
    twice = sorted(upsert_current(spark, shoppers(spark, rows), f"{tmp}/b").collect())
    assert once == twice
    assert [(r.customer_id, r.email) for r in once] == [(1, "new@x"), (2, "c@x")]


def test_history_closes_versions_and_merges_repeats(spark):
    t = [datetime(2024, m, 1) for m in (1, 2, 3, 4)]
    rows = [(1, "Ana", "a@x", None, None, None, None, None, t[0]), (1, "Ana", "a@x", None, None, None, None, None, t[1]),
            (1, "Ana", "b@x", None, None, None, None, None, t[2]), (1, "Ana", "a@x", None, None, None, None, None, t[3]),
            (1, "Ana", "a@x", None, None, None, None, None, t[3])]
    s = shoppers(spark, rows)
    got = [(r.email, r.valid_from, r.valid_to, r.is_current) for r in version_history(s).orderBy("valid_from").collect()]
    assert got == [("a@x", t[0], t[2], False), ("b@x", t[2], t[3], False), ("a@x", t[3], None, True)]
    cur = current_shoppers(s).first()
    assert (cur.email, cur.exported_at) == ("a@x", t[3])


def test_quantiles_are_group_values_within_rank_bounds(spark):
    rng = random.Random(11)
    amounts = [Decimal(rng.randrange(1, 100000)) / 100 for _ in range(3000)]
    rows = [(i, 1, "p", a, None, None, "f", datetime(2024, 1, 1)) for i, a in enumerate(amounts)]
    rows.append((9999, 1, "empty", None, None, None, "f", datetime(2024, 1, 1)))
    got = {r.product: r for r in approx_amount_quantiles_by_product(spark.createDataFrame(rows, SALES_SCHEMA)).collect()}
    srt = sorted(amounts)
    n = len(srt)
    for q, v in ((0.5, got["p"].p50), (0.9, got["p"].p90), (0.99, got["p"].p99)):
        assert v in set(srt)
        exact = -(-int(q * n * 1000) // 1000)
        ranks = [i + 1 for i, a in enumerate(srt) if a == v]
        assert min(abs(r - exact) for r in ranks) <= 0.01 * n + 1
    assert got["empty"].n == 0 and got["empty"].p50 is None


def test_skew_aware_join_equals_plain_join(spark):
    from lakeline.operators.skew import skew_aware_join

    rng = random.Random(5)
    left = [(rng.choice([1] * 30 + [2, 3, 4, None]), i) for i in range(300)]
    right = [(1, "a"), (1, "b"), (2, "c"), (5, "d"), (None, "e")]
    ldf = spark.createDataFrame(left, "k bigint, v bigint")
    rdf = spark.createDataFrame(right, "k bigint, w string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = sorted(skew_aware_join(ldf, rdf, "k", how, fraction=0.05, buckets=8).collect(), key=str)
        exp = sorted(ldf.join(rdf, "k", how).collect(), key=str)
        assert got == exp
