"""Streaming jobs across micro-batches and restarts give the batch answers."""

import os
import uuid
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from lakeline.schemas import PURCHASES, Source
from lakeline.sources.http import Response
from lakeline.streaming.jobs import (
    daily_revenue_stream,
    dedupe_stream,
    file_stream,
    latest_lookup_stream,
    sales_by_product_stream,
)

T0 = datetime(2024, 1, 1)


def purchase_rows(lo, hi):
    rows = []
    for i in range(lo, hi):
        row = (i % 7, i % 3, ["a", "b", None][i % 3], Decimal(i % 5) if i % 4 else None,
               (T0 + timedelta(days=i // 10)).date(), "00000001", f"f{i // 10}", T0 + timedelta(hours=i))
        rows.append(row)
        if i % 6 == 0:
            rows.append(row)
    return rows


def land(spark, path, rows):
    spark.createDataFrame(rows, PURCHASES).coalesce(1).write.mode("append").parquet(path)


def run_phases(spark, tmp, job):
    src = Source("purchases", "parquet", f"{tmp}/in", PURCHASES)
    all_rows = []
    for lo, hi in ((0, 40), (40, 90), (90, 90), (90, 120)):
        rows = purchase_rows(lo, hi)
        all_rows += rows
        if rows:
            land(spark, f"{tmp}/in/{lo}", rows)
        job(file_stream(spark, src, max_files_per_trigger=1))
    return all_rows


def test_dedupe_emits_each_row_once(spark, tmp):
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    rows = run_phases(spark, tmp, lambda s: dedupe_stream(s, out, ckpt))
    got = sorted(spark.read.schema(PURCHASES).parquet(out).collect(), key=str)
    assert len(got) == len(set(rows))
    assert sorted(set(tuple(r) for r in got), key=str) == sorted(set(rows), key=str)


def test_sales_by_product_survives_restarts(spark, tmp):
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    rows = run_phases(spark, tmp, lambda s: sales_by_product_stream(s, out, ckpt))
    exp = {}
    for r in rows:
        n, t = exp.get(r[2], (0, None))
        exp[r[2]] = (n + 1, t if r[3] is None else (t or 0) + float(r[3]))
    got = {r.product: (r.n_sales, r.total_amount) for r in spark.read.parquet(out).collect()}
    assert got == exp


def test_daily_revenue_closes_days(spark, tmp):
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    run_phases(spark, tmp, lambda s: daily_revenue_stream(s, out, ckpt, lateness="1 day"))
    got = {r.sale_date: r.n_sales for r in spark.read.parquet(out).collect()}
    assert got and max(got) < (T0 + timedelta(days=11)).date()
    assert got[T0.date()] == len(purchase_rows(0, 10))


def test_sales_dated_ahead_close_no_day_early(spark, tmp):
    """One file a day; each holds sales of the last three days, one dated five days ahead and one undated."""
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    src = Source("purchases", "parquet", f"{tmp}/in", PURCHASES)
    for day in range(12):
        at = T0 + timedelta(days=day)
        dates = [*[(at - timedelta(days=d)).date() for d in (0, 1, 2)], (at + timedelta(days=5)).date(), None]
        land(spark, f"{tmp}/in/{day}", [(day, 1, "a", Decimal(1), d, "00000001", "f", at) for d in dates])
        daily_revenue_stream(file_stream(spark, src), out, ckpt, lateness="3 days")
    rows = spark.read.parquet(out).collect()
    days = {r.sale_date: r.n_sales for r in rows if r.counted_on is None}
    assert days == {(T0 + timedelta(days=d)).date(): {-2: 1, -1: 2}.get(d, 3) for d in range(-2, 9)}
    ahead = [(r.sale_date - r.counted_on).days for r in rows if r.counted_on and r.sale_date]
    assert ahead == [5] * 9 and sum(r.sale_date is None for r in rows) == 9


def test_latest_lookup_ignores_late_older_snapshot(spark, tmp):
    schema = "landing_key string, body string, landed_at timestamp_ntz"
    newer = [("k2", '{"cep": "1", "city": "new", "fetched_at": "2024-02-01T00:00:00"}', T0)]
    older = [("k1", '{"cep": "1", "city": "old", "fetched_at": "2024-01-01T00:00:00"}', T0),
             ("k3", '{"cep": "2", "city": "x"}', T0), ("k4", "[1]", T0)]
    out, ckpt = f"{tmp}/out", f"{tmp}/ckpt"
    src = Source("lookups", "parquet", f"{tmp}/in", spark.createDataFrame([], schema).schema)
    for i, rows in enumerate((newer, older)):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp}/in/{i}")
        latest_lookup_stream(file_stream(spark, src), out, ckpt)
    got = {r.postal_code: (r.city, r.n_snapshots) for r in spark.read.parquet(out).collect()}
    assert got == {"1": ("new", 2), "2": ("x", 1)}


def test_api_stream_lands_each_good_payload_once(spark, tmp):
    from lakeline.streaming.jobs import api_ingestion_stream
    from tests.test_ingestion import ANSWERS, CannedTransport, canned_clock

    schema = "request_id bigint, url string"
    src = Source("requests", "parquet", f"{tmp}/in", spark.createDataFrame([], schema).schema)
    ids = sorted(ANSWERS)
    for i, part in enumerate((ids[:3], ids[3:], [])):
        if part:
            spark.createDataFrame([(r, f"https://lookup.invalid/{r}") for r in part], schema) \
                .write.mode("append").parquet(f"{tmp}/in/{i}")
        api_ingestion_stream(file_stream(spark, src, max_files_per_trigger=1), f"{tmp}/landing",
                             f"{tmp}/outcomes", f"{tmp}/ckpt", CannedTransport, canned_clock)
    out = spark.read.parquet(f"{tmp}/outcomes").collect()
    assert sorted(r.request_id for r in out) == ids
    assert {r.request_id for r in out if r.landed} == {1, 5}
    assert spark.read.option("recursiveFileLookup", "true").text(f"{tmp}/landing").count() == 2


def test_replayed_api_batch_sends_no_request_again(spark, tmp):
    """A batch that stops after its requests were answered is finished from the stored answers."""
    from lakeline.streaming.jobs import api_ingestion_stream
    from tests.test_ingestion import canned_clock

    calls = f"{tmp}/calls"
    os.makedirs(calls)

    class Counting:
        def __call__(self, request):
            with open(f"{calls}/{uuid.uuid4().hex}", "w"):
                return Response(200, "{}", None)

    schema = "request_id bigint, url string"
    src = Source("requests", "parquet", f"{tmp}/in", spark.createDataFrame([], schema).schema)
    spark.createDataFrame([(i, "https://lookup.invalid/") for i in range(5)], schema).write.parquet(f"{tmp}/in/0")
    blocked = f"{tmp}/blocked"
    with open(blocked, "w"):
        pass  # a file where the outcomes' folder should be makes the batch fail after the fetch
    run = [f"{tmp}/landing", f"{tmp}/ckpt", Counting, canned_clock]
    with pytest.raises(Exception):
        api_ingestion_stream(file_stream(spark, src), run[0], blocked, *run[1:])
    assert len(os.listdir(calls)) == 5
    api_ingestion_stream(file_stream(spark, src), run[0], f"{tmp}/outcomes", *run[1:])
    assert len(os.listdir(calls)) == 5
    assert spark.read.parquet(f"{tmp}/outcomes").count() == 5
