"""Whole-body JSON checks, field decoding, the open-schema census and payload stamping."""

import json

from pyspark.sql import functions as F

from lakeline.functions.json import object_fields, stamp_fields
from lakeline.plans.lookups import lookup_records, parse_payloads, payload_fields, quarantined

# Made-up payload bodies for the test, covering the dirty shapes landing files can have.
BODIES = [
    ("k1", '{"cep": "01001000", "city": "S\\u00e3o Paulo", "state": "SP", "fetched_at": "2024-01-01T10:00:00.123456"}'),
    ("k2", '{"cep": "01001000", "city": "São Paulo", "state": "SP", "fetched_at": "2024-01-01T11:00:00"}'),
    ("k3", '{}'),
    ("k4", '{\n  "cep": "20000-000",\n  "meta": {"b": 1, "a": [1, 2]},\n  "address": null\n}\n'),
    ("k5", '{"cep": "0100'),
    ("k6", '[{"cep": "01001000"}]'),
    ("k7", '{"cep": "1"} trailing'),
    ("k8", ''),
    ("k9", '"just a string"'),
    ("k10", '{"a": 1}, {"b": 2}'),
    ("k11", '{"cep": "3", "fetched_at": "not a time", "n": 1.5, "t": true}'),
]


def payloads(spark):
    return spark.createDataFrame([(k, b, None) for k, b in BODIES], "landing_key string, body string, landed_at timestamp_ntz")


def test_only_whole_objects_are_records(spark):
    out = {r.landing_key: r.reason for r in parse_payloads(payloads(spark)).collect()}
    assert out == {"k1": None, "k2": None, "k3": None, "k4": None, "k5": "not_json", "k6": "not_object",
                   "k7": "not_json", "k8": "not_json", "k9": "not_object", "k10": "not_json", "k11": None}


def test_records_and_quarantine_make_up_the_table(spark):
    p = payloads(spark)
    assert lookup_records(p).count() + quarantined(p).count() == len(BODIES)


def test_fields_decode_escaped_and_literal_accents_alike(spark):
    recs = {r.landing_key: r for r in lookup_records(payloads(spark)).collect()}
    assert recs["k1"].city == recs["k2"].city == "São Paulo"
    assert recs["k1"].fetched_at.microsecond == 123456
    assert recs["k2"].fetched_at.hour == 11
    assert recs["k11"].fetched_at is None
    assert recs["k4"].postal_code == "20000-000" and recs["k4"].address is None
    assert json.loads(recs["k4"].other_fields["meta"]) == {"b": 1, "a": [1, 2]}
    assert recs["k3"].other_fields == {} and recs["k3"].postal_code is None


def test_field_census(spark):
    got = {r.field: (r.n_payloads, r.n_null, list(r.value_types)) for r in payload_fields(payloads(spark)).collect()}
    assert got["cep"] == (4, 0, ["string"])
    assert got["address"] == (1, 1, [])
    assert got["meta"] == (1, 0, ["object"])
    assert got["n"] == (1, 0, ["number"]) and got["t"] == (1, 0, ["boolean"])


def test_stamp_keeps_fields_and_accents(spark):
    df = spark.createDataFrame([('{"cep": "1", "city": "S\\u00e3o", "fetched_at": "old", "x": {"y": null}}',)], "body string")
    text = df.select(stamp_fields(object_fields(F.col("body")), F.lit("2024-02-03T04:05:06.000007")).alias("s")).first().s
    assert "\n" not in text and "São" in text
    assert json.loads(text) == {"cep": "1", "city": "São", "fetched_at": "2024-02-03T04:05:06.000007", "x": {"y": None}}


def test_open_fields_do_not_parse_the_body_again(spark):
    def parses(with_other_fields):
        plan = parse_payloads(payloads(spark), with_other_fields)._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("end-of-body")

    assert 0 < parses(True) == parses(False)
