"""Readers and writers with real files: layouts, exact text, failures and round trips."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from lakeline.schemas import PURCHASES, SHOPPERS
from lakeline.sinks.writers import export_result
from lakeline.sources.files import read_csv, read_json

HEADER = "sale_id,customer_id,product,amount,sale_date,postal_code,source_file,received_at\n"


def write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_keeps_codes_and_text(spark, tmp):
    # Made-up rows: a zero-padded code and product text with spaces, a tab and a decomposed accent.
    write(f"{tmp}/day1", "a.csv", HEADER + '1,7," Cafe\\u0301\tX ",10.50,2024-01-31,00420001,f1,2024-02-01T00:00:00.000001\n'
          .replace("\\u0301", "́") + "2,,,,,,f1,2024-02-01T00:00:00\n")
    rows = sorted(read_csv(spark, tmp, PURCHASES).collect())
    assert rows[0].postal_code == "00420001"
    assert rows[0].product == " Café\tX "
    assert rows[0].amount == Decimal("10.50") and rows[0].sale_date == date(2024, 1, 31)
    assert rows[1].customer_id is None and rows[1].product is None


def test_csv_reordered_header_fails(spark, tmp):
    write(tmp, "a.csv", HEADER + "1,7,p,1.00,2024-01-01,00000001,f,2024-01-01T00:00:00\n")
    cols = HEADER.strip().split(",")
    write(tmp, "b.csv", ",".join([cols[1], cols[0]] + cols[2:]) + "\n7,1,p,1.00,2024-01-01,00000001,f,2024-01-01T00:00:00\n")
    with pytest.raises(Exception):
        read_csv(spark, tmp, PURCHASES).collect()


def test_csv_bad_number_fails(spark, tmp):
    # Made-up file with a deliberately unparseable amount.
    write(tmp, "a.csv", HEADER + "1,7,p,abc,2024-01-01,00000001,f,2024-01-01T00:00:00\n")
    with pytest.raises(Exception):
        read_csv(spark, tmp, PURCHASES).collect()


SHOPPER_OBJS = [
    '{"customer_id": 1, "name": "Ana", "email": null, "phone": "1", "postal_code": "00420001", '
    '"city": "Belém", "state": "PA", "signup_date": "2020-01-02", "exported_at": "2024-01-01T00:00:00.000001"}',
    '{"customer_id": 2, "name": " Bo ", "email": "b@x", "phone": null, "postal_code": null, '
    '"city": null, "state": null, "signup_date": null, "exported_at": "2024-01-01T00:00:00"}',
]


def test_json_array_and_lines_read_the_same(spark, tmp):
    write(f"{tmp}/array", "a.json", "[\n  " + ",\n  ".join(SHOPPER_OBJS) + "\n]\n")
    write(f"{tmp}/lines", "a.json", "\n".join(SHOPPER_OBJS) + "\n")
    a = sorted(read_json(spark, f"{tmp}/array", SHOPPERS, layout="array").collect())
    b = sorted(read_json(spark, f"{tmp}/lines", SHOPPERS, layout="lines").collect())
    assert a == b and len(a) == 2
    assert a[0].postal_code == "00420001" and a[0].exported_at == datetime(2024, 1, 1, 0, 0, 0, 1)


def test_export_round_trip_keeps_text(spark, tmp):
    df = spark.createDataFrame([("  lead\ttab ", 1, 2.5), ("Café, \"q\"", 2, None), (None, 3, 1.0)],
                               "product string, n_sales bigint, total_amount double")
    target = export_result(df, tmp, "q1")
    assert target == f"{tmp}/q1"
    back = read_csv(spark, target, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
