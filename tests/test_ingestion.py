"""API ingestion through a stand-in transport, and incremental file ingestion across restarts."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeline.plans.catalog import discover
from lakeline.plans.consolidation import consolidate
from lakeline.plans.ingest import ingest_api, ingest_api_with_retries
from lakeline.schemas import PURCHASES, Source
from lakeline.sources.files import read_source, read_table
from lakeline.sources.http import Response, fetch
from lakeline.streaming.jobs import ingest_new_files
from tests.test_readers_writers import HEADER, write

FETCHED = datetime(2024, 5, 6, 7, 8, 9, 10)

# Made-up service answers for the test, keyed by request id.
ANSWERS = {
    1: (200, '{"cep": "01001000", "city": "S\\u00e3o Paulo", "state": "SP"}', None),
    2: (500, "{}", None),
    3: (200, "not json", None),
    4: (200, "[1, 2]", None),
    5: (200, "{}", None),
    6: (None, None, "connection refused"),
    7: (404, "missing", None),
}


class CannedTransport:
    def __call__(self, request):
        status, body, error = ANSWERS[int(request["request_id"])]
        return Response(status, body, error)


class CodeTransport:
    def __call__(self, request):
        return Response(200, f'{{"cep": "{request["request_id"]:08d}"}}', None)


def canned_clock(_request):
    return FETCHED


def requests_df(spark):
    return spark.createDataFrame([(i, f"https://lookup.invalid/{i}") for i in ANSWERS], "request_id bigint, url string")


def test_outcomes_and_landing(spark, tmp):
    landing = f"{tmp}/landing"
    out = {r.request_id: r for r in ingest_api(spark, requests_df(spark), landing, CannedTransport,
                                               canned_clock, partitions=3).collect()}
    assert {i: out[i].status_code for i in out} == {1: 200, 2: 500, 3: 500, 4: 500, 5: 200, 6: 500, 7: 500}
    assert {i for i in out if out[i].landed} == {1, 5}
    assert all(out[i].error for i in out if not out[i].landed)
    assert "500" in out[2].error and "404" in out[7].error
    assert out[1].error is None
    lines = spark.read.option("recursiveFileLookup", "true").text(landing).collect()
    docs = sorted((json.loads(r.value) for r in lines), key=lambda d: len(d))
    assert docs == [{"fetched_at": "2024-05-06T07:08:09.000010"},
                    {"cep": "01001000", "city": "São Paulo", "state": "SP", "fetched_at": "2024-05-06T07:08:09.000010"}]
    assert any("São" in r.value for r in lines)


def test_two_runs_in_one_second_both_land(spark, tmp):
    landing = f"{tmp}/landing"
    one = spark.createDataFrame([(5, "https://lookup.invalid/5")], "request_id bigint, url string")
    ingest_api(spark, one, landing, CannedTransport, canned_clock)
    ingest_api(spark, one, landing, CannedTransport, canned_clock)
    assert spark.read.option("recursiveFileLookup", "true").text(landing).count() == 2


def test_landed_payloads_reach_the_lookup_table(spark, tmp):
    """Many payloads per landing file, plus a payload over several lines, each give one lookup."""
    # Made-up requests whose answers all carry another code.
    requests = spark.range(40).select(F.col("id").alias("request_id"), F.lit("https://lookup.invalid/").alias("url"))
    ingest_api(spark, requests, f"{tmp}/landing", CodeTransport, canned_clock, partitions=2)
    write(f"{tmp}/landing/b", "one.json", '{\n "cep": "99999999"\n}\n')
    source = Source("lookups", "landing", f"{tmp}/landing")
    (run,) = consolidate(spark, "c", [source], f"{tmp}/out", f"{tmp}/out/run_log", FETCHED).collect()
    assert (run.postal_count, run.status) == (41, "SUCCESS")
    codes = {f"{i:08d}" for i in [*range(40), 99999999]}
    assert {r.postal_code for r in read_table(spark, f"{tmp}/out/lookups").collect()} == codes
    ingest_new_files(spark, source, f"{tmp}/stream", f"{tmp}/ckpt")
    rows = spark.read.parquet(f"{tmp}/stream").collect()
    assert len(rows) == len({r.landing_key for r in rows}) == 41 and {r.postal_code for r in rows} == codes


def test_requests_of_one_partition_are_spread(spark):
    one = spark.range(40).coalesce(1).selectExpr("id AS request_id", "'x' AS url")
    tasks = fetch(one, CodeTransport, canned_clock).groupBy(F.spark_partition_id()).count()
    assert tasks.count() > 1


def test_landing_file_with_a_sequence_of_texts(spark, tmp):
    """Made-up payloads over several lines, cut off or empty share a file, and each is read as it is."""
    bodies = ['{\n "cep": "1"\n}', '{"cep": "2', "", '{"cep": "3", "late": 1}', "[1]\n\n"]
    write(f"{tmp}/raw/landing/a", "many.json", "".join(f"\x1e{b}\n" for b in bodies))
    write(f"{tmp}/raw/landing/a", "one.json", '{\n "cep": "4"\n}\n')
    rows = read_source(spark, Source("lookups", "landing", f"{tmp}/raw/landing")).collect()
    assert {r.landing_key: r.body for r in rows} == {f"many.json#{i}": f"{b}\n" for i, b in enumerate(bodies, 1)} | {"one.json": '{\n "cep": "4"\n}\n'}
    assert {("json:document", "cep"), ("json:document", "late")} <= {(r.format, r.column) for r in discover(spark, f"{tmp}/raw").collect()}


def test_missing_landing_location_fails_before_fetching(spark):
    calls = []

    class Recording:
        def __call__(self, request):
            calls.append(request)
            return Response(200, "{}", None)

    with pytest.raises(ValueError):
        ingest_api(spark, requests_df(spark), "", Recording)
    assert calls == []


def test_incremental_files_are_processed_once(spark, tmp):
    incoming, out, ckpt = f"{tmp}/in", f"{tmp}/out", f"{tmp}/ckpt"
    write(f"{incoming}/d1", "a.csv", HEADER + "1,1,p,1.00,2024-01-01,00000001,a,2024-01-01T00:00:00\n"
          + "1,1,p,1.00,2024-01-01,00000001,a,2024-01-01T00:00:00\n")
    src = Source("purchases", "csv", incoming, PURCHASES)
    ingest_new_files(spark, src, out, ckpt)
    assert spark.read.parquet(out).count() == 2
    ingest_new_files(spark, src, out, ckpt)
    assert spark.read.parquet(out).count() == 2
    write(f"{incoming}/d2", "b.csv", HEADER + "2,1,q,2.00,2024-01-02,00000002,b,2024-01-02T00:00:00\n")
    ingest_new_files(spark, src, out, ckpt)
    rows = spark.read.parquet(out)
    assert rows.count() == 3 and rows.where(F.col("sale_id") == 2).first().postal_code == "00000002"


def test_incremental_landing_files_parse_and_skip_bad(spark, tmp):
    landing, out, ckpt = f"{tmp}/landing", f"{tmp}/out", f"{tmp}/ckpt"
    write(f"{landing}/a", "1.json", '{\n "cep": "01001000",\n "fetched_at": "2024-01-01T00:00:00"\n}\n')
    write(f"{landing}/a", "2.json", '{"cep": "0100')
    src = Source("lookups", "landing", landing)
    ingest_new_files(spark, src, out, ckpt)
    write(f"{landing}/b", "3.json", '{"cep": "02002000", "extra": {"k": 1}}')
    ingest_new_files(spark, src, out, ckpt)
    ingest_new_files(spark, src, out, ckpt)
    rows = sorted(spark.read.parquet(out).collect(), key=lambda r: r.postal_code)
    assert [r.postal_code for r in rows] == ["01001000", "02002000"]
    assert json.loads(rows[1].other_fields["extra"]) == {"k": 1}
    assert not os.path.exists(f"{tmp}/unused")


class FlakyTransport:
    """Made-up service: request n fails n times; 9 is always redirected, 8 once; calls leave a file each."""

    def __init__(self, calls):
        self.calls = calls

    def __call__(self, request):
        number, attempt = int(request["request_id"]), int(request["attempt"])
        open(f"{self.calls}/{number}-{attempt}-{request['url'].rsplit('/', 1)[-1]}", "x").close()
        if number == 9 or (number == 8 and attempt == 1):
            return Response(301, "", None, f"https://lookup.invalid/moved{attempt}")
        if number < 8 and attempt <= number:
            return Response(None, None, "connection reset")
        return Response(404 if number == 7 else 200, f'{{"cep": "{number}"}}')


def test_only_failed_requests_are_tried_again(spark, tmp):
    os.makedirs(f"{tmp}/calls")
    calls = f"{tmp}/calls"
    requests = spark.createDataFrame([(i, f"https://lookup.invalid/{i}") for i in (0, 1, 3, 4, 8, 9)], "request_id bigint, url string")

    def run():
        out = ingest_api_with_retries(spark, requests, f"{tmp}/landing", f"{tmp}/runs/r1", lambda: FlakyTransport(calls), canned_clock, pause=0, partitions=2)
        return {r.request_id: (r.url, r.n_attempts, r.http_status, r.status_code, r.landed) for r in out.collect()}

    want = {0: (1, 200, 200, True), 1: (2, 200, 200, True), 3: (4, 200, 200, True), 4: (4, None, 500, False), 8: (2, 200, 200, True), 9: (4, 301, 500, False)}
    want = {i: (f"https://lookup.invalid/{i}", *row) for i, row in want.items()}
    assert run() == want
    sent = sorted(os.listdir(calls))
    assert len(sent) == 17 and "8-2-moved1" in sent and "9-4-moved3" in sent
    # Started again after a stop: the rounds that were stored send nothing, the last one is repeated.
    os.remove(f"{tmp}/runs/r1/attempt=4/_SUCCESS")
    for name in sent:
        if name[2] == "4":
            os.remove(f"{calls}/{name}")
    assert run() == want and sorted(os.listdir(calls)) == sent
    lines = spark.read.option("recursiveFileLookup", "true").text(f"{tmp}/landing").collect()
    assert sorted(json.loads(r.value)["cep"] for r in lines) == ["0", "1", "3", "8"]
