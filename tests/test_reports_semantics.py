"""Report semantics on small made-up tables: nulls, ties, months, fan-out and merges."""

from datetime import date, datetime
from decimal import Decimal

from lakeline.plans import reports, sales

SALES_SCHEMA = ("sale_id bigint, customer_id bigint, product string, amount decimal(12,2), sale_date date, "
                "postal_code string, source_file string, received_at timestamp_ntz")
CUST_SCHEMA = ("customer_id bigint, name string, email string, phone string, postal_code string, city string, "
               "state string, signup_date date, exported_at timestamp_ntz")
T = datetime(2024, 3, 1)


def sales_df(spark, rows):
    full = [(i, c, p, None if a is None else Decimal(a), d, z, "f", T) for i, c, p, a, d, z in rows]
    return spark.createDataFrame(full, SALES_SCHEMA)


def test_money_is_exact_and_mean_ignores_nulls(spark):
    s = sales_df(spark, [(1, 1, "p", "0.10", None, None), (2, 1, "p", "0.20", None, None), (3, 1, "p", None, None, None)])
    (r,) = reports.sales_by_product(s).collect()
    assert (r.n_sales, r.total_amount, r.avg_amount) == (3, 0.3, 0.15)


def test_null_totals_sort_last(spark):
    s = sales_df(spark, [(1, 1, None, None, None, None), (2, 1, "a", "1.00", None, None), (3, 1, "b", "2.00", None, None)])
    assert [r.product for r in reports.sales_by_product(s).collect()] == ["b", "a", None]


def test_months_are_dates(spark):
    s = sales_df(spark, [(1, 1, "p", "1", date(2024, 1, 31), None), (2, 1, "p", "1", date(2024, 2, 1), None),
                         (3, 1, "p", "1", date(2024, 2, 29), None), (4, 1, "p", "1", None, None)])
    got = [(r.month, r.n_sales) for r in reports.monthly_sales(s).collect()]
    assert got == [(date(2024, 1, 1), 1), (date(2024, 2, 1), 2), (None, 1)]


def test_location_fans_out_per_snapshot_unless_latest(spark):
    s = sales_df(spark, [(1, 1, "p", "1", None, "00420001"), (2, 1, "q", "1", None, "00420001")])
    bodies = [(f"k{i}", f'{{"cep": "00420001", "city": "c{i}", "fetched_at": "2024-01-0{i}T00:00:00"}}', None)
              for i in (1, 2, 3)]
    p = spark.createDataFrame(bodies, "landing_key string, body string, landed_at timestamp_ntz")
    assert reports.sales_with_location(s, p).count() == 6
    latest = reports.sales_with_location(s, p, latest_only=True).collect()
    assert len(latest) == 2 and {r.lookup_city for r in latest} == {"c3"}


def test_top_customers_merge_triples_and_keep_idle(spark):
    c = spark.createDataFrame([
        (1, "Ana", "a@x", None, None, "Rio", None, None, T),
        (2, "Ana", "a@x", None, None, "Rio", None, None, T),
        (3, "Bo", "b@x", None, None, "SP", None, None, T)], CUST_SCHEMA)
    s = sales_df(spark, [(10, 1, "p", "5.00", None, None), (11, 2, "p", "7.00", None, None)])
    got = [(r.name, r.n_purchases, r.total_spent) for r in reports.top_customers(c, s).collect()]
    assert got == [("Ana", 2, 12.0), ("Bo", 0, None)]


def test_recent_runs_tie_goes_to_smaller_job(spark):
    rows = [(f"job{i}", datetime(2024, 1, 1, i % 3), 0, 0, 0, "SUCCESS") for i in range(12)]
    log = spark.createDataFrame(rows, "job_name string, execution_time timestamp_ntz, sales_count bigint, "
                                      "customers_count bigint, postal_count bigint, status string")
    got = [r.job_name for r in reports.recent_runs(log).collect()]
    assert got == ["job11", "job2", "job5", "job8", "job1", "job10", "job4", "job7", "job0", "job3"]


def test_orphans_keep_null_and_unknown_ids(spark):
    c = spark.createDataFrame([(1, "a", None, None, None, None, None, None, T)], CUST_SCHEMA)
    s = sales_df(spark, [(1, 1, "p", "1", None, None), (2, None, "p", "1", None, None), (3, 5, "p", "1", None, None)])
    assert sorted(r.sale_id for r in sales.orphan_purchases(s, c).collect()) == [2, 3]


def test_customers_who_buy_again_by_signup_month(spark):
    def sale(i, c, day, received=T):
        return (i, c, "p", Decimal("1"), day, None, "f", received)

    first = date(2024, 1, 10)
    purchases = spark.createDataFrame([
        sale(1, 1, first), sale(1, 1, date(2024, 1, 20), datetime(2024, 3, 2)),  # sent again: one sale, the later date
        sale(2, 2, first), sale(3, 2, first),  # twice on one day
        sale(4, 3, first), sale(5, 3, date(2024, 2, 10)), sale(6, 3, None),  # 31 days later
        sale(7, None, first), sale(8, 99, first)], SALES_SCHEMA)
    people = [(c, None, None, None, None, None, None, day, at) for c, day, at in [
        (1, date(2023, 5, 2), T), (2, date(2023, 5, 9), T), (3, date(2023, 4, 1), T), (3, date(2023, 5, 1), datetime(2024, 3, 2)),
        (4, date(2023, 5, 30), T), (5, None, T)]]
    got = {tuple(r) for r in sales.repeat_purchase_rate_by_cohort(purchases, spark.createDataFrame(people, CUST_SCHEMA)).collect()}
    assert got == {(date(2023, 5, 1), 4, 3, 0.25, 0.5, 0.5), (None, 1, 0, 0.0, 0.0, 0.0)}
