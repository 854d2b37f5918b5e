"""Jobs without a SQL statement, checked on the given tables against plain Python versions."""

import json
import math
from collections import Counter
from datetime import datetime

import pytest

from lakeline.plans import customers, lookups, reports, sales
from lakeline.sources.files import load
from tests.test_operators import brute_components

SCALES = ["sf0.001", "odd"]


def _reject_constant(name):
    raise ValueError(name)


def python_object(body):
    """The body as a dict when it is exactly one strict JSON object, else None."""
    if body is None:
        return None
    try:
        value = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def python_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def python_time(text):
    try:
        return datetime.fromisoformat(text) if isinstance(text, str) else None
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_parse_lookup_payloads_matches_python_json(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    payloads = load(spark, root, "lookup_payloads").collect()
    expected = Counter()
    for p in payloads:
        obj = python_object(p.body)
        if obj is None:
            continue
        others = tuple(sorted((k, json.dumps(v, sort_keys=True)) for k, v in obj.items()
                              if k not in ("cep", "city", "state", "address", "fetched_at")))
        expected[(p.landing_key, p.landed_at, python_text(obj.get("cep")), python_text(obj.get("city")),
                  python_text(obj.get("state")), python_text(obj.get("address")),
                  python_time(obj.get("fetched_at")), others)] += 1
    got = Counter()
    for r in lookups.parse_lookup_payloads_job(spark, root).collect():
        others = tuple(sorted((k, json.dumps(json.loads(v), sort_keys=True)) for k, v in r.other_fields.items()))
        got[(r.landing_key, r.landed_at, r.postal_code, r.city, r.state, r.address, r.fetched_at, others)] += 1
    assert got == expected


def normal_email(e):
    if e is None:
        return None
    e = e.strip(" \t\n\r\x0b\x0c").lower()
    return e or None


def normal_phone(p):
    if p is None:
        return None
    d = "".join(ch for ch in p if "0" <= ch <= "9")
    return d or None


def python_identities(shoppers):
    ids = sorted({r.customer_id for r in shoppers})
    links = []
    for r in shoppers:
        e, p = normal_email(r.email), normal_phone(r.phone)
        links += [(r.customer_id, "e:" + e) if e else (r.customer_id, None),
                  (r.customer_id, "p:" + p) if p else (r.customer_id, None)]
    comp = brute_components(ids, links)
    size = Counter(comp.values())
    return {i: (comp[i], size[comp[i]]) for i in ids}


@pytest.mark.parametrize("scale", SCALES)
def test_identities_match_union_find(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    exp = python_identities(load(spark, root, "shoppers").collect())
    got = {r.customer_id: (r.identity_id, r.group_size)
           for r in customers.resolve_shopper_identities_job(spark, root).collect()}
    assert got == exp


@pytest.mark.parametrize("scale", SCALES)
def test_top_identities_match_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    ident = python_identities(load(spark, root, "shoppers").collect())
    agg = {}
    for comp, size in ident.values():
        agg.setdefault(comp, [size, 0, None])
    for r in load(spark, root, "purchases").collect():
        if r.customer_id in ident:
            a = agg[ident[r.customer_id][0]]
            a[1] += 1
            if r.amount is not None:
                a[2] = (a[2] or 0) + r.amount
    ranked = sorted(agg.items(), key=lambda kv: (kv[1][2] is None, -(kv[1][2] or 0), kv[0]))[:10]
    exp = [(k, v[0], v[1], None if v[2] is None else float(v[2])) for k, v in ranked]
    got = [(r.identity_id, r.n_ids, r.n_purchases, r.total_spent)
           for r in sales.top_identities_by_spend_job(spark, root).collect()]
    assert got == exp


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    exact = {}
    for r in load(spark, root, "purchases").collect():
        month = None if r.sale_date is None else r.sale_date.replace(day=1)
        exact.setdefault(month, set())
        if r.customer_id is not None:
            exact[month].add(r.customer_id)
    got = {r.month: r.n_customers_approx for r in sales.approx_distinct_customers_by_month_job(spark, root).collect()}
    assert set(got) == set(exact)
    for m, ids in exact.items():
        assert abs(got[m] - len(ids)) <= max(2, 0.05 * len(ids))


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_within_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    groups = {}
    for r in load(spark, root, "purchases").collect():
        groups.setdefault(r.product, [])
        if r.amount is not None:
            groups[r.product].append(r.amount)
    got = {r.product: r for r in sales.approx_amount_quantiles_by_product_job(spark, root).collect()}
    assert set(got) == set(groups)
    for product, values in groups.items():
        row, srt, n = got[product], sorted(values), len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if n == 0:
                assert v is None
                continue
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(srt) if a == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_preview_rows_come_from_the_table(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    table = Counter(tuple(r) for r in load(spark, root, "purchases").collect())
    got = Counter(tuple(r) for r in reports.report_sales_preview_job(spark, root).collect())
    assert sum(got.values()) == min(10, sum(table.values()))
    assert all(table[row] >= n for row, n in got.items())
