"""Plan shape: no Python in the report paths, filters and columns reach the scan, no shuffle on write."""

from lakeline.plans import reports, sales
from lakeline.sources.files import load


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (reports.report_sales_by_product_job, reports.report_sales_with_location_latest_job,
                sales.revenue_by_lookup_city_job, sales.top_identities_by_spend_job):
        text = plan(job(spark, root))
        assert "PythonUDF" not in text and "MapInPandas" not in text and "BatchEvalPython" not in text


def test_column_pruning_and_pushdown(spark, data_dir):
    df = reports.sales_by_postal_code(load(spark, f"{data_dir}/sf0.001", "purchases").where("sale_date >= '2024-01-01'"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date" in text
    assert "ReadSchema: struct<amount:decimal(12,2),sale_date:date,postal_code:string>" in text


def test_top_k_is_take_ordered(spark, data_dir):
    text = plan(reports.report_top_customers_job(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text


def test_hot_key_aggregates_partially(spark, data_dir):
    text = plan(sales.sales_by_state_job(spark, f"{data_dir}/sf0.001"))
    assert "partial_sum" in text and "partial_count" in text


def test_snapshot_write_needs_no_shuffle(spark, tmp):
    from datetime import datetime

    from lakeline.schemas import PURCHASES
    from lakeline.sinks.writers import tag_lineage
    from lakeline.sources.files import read_csv
    from tests.test_readers_writers import HEADER, write

    write(tmp, "a.csv", HEADER + "1,1,p,1.00,2024-01-01,00000001,f,2024-01-01T00:00:00\n")
    tagged = tag_lineage(read_csv(spark, tmp, PURCHASES), "purchases", datetime(2025, 1, 1))
    text = plan(tagged)
    assert "Exchange" not in text and "processed_at" in text
