"""Each job over the given tables equals its result SQL evaluated by DuckDB."""

import pytest

from lakeline.plans import customers, fetches, lookups, products, reports, runs, sales, sales_view
from tests.conftest import as_rows, duck

CASES = [
    (reports.report_sales_by_product_job, reports.SALES_BY_PRODUCT_SQL),
    (reports.report_sales_by_postal_code_job, reports.SALES_BY_POSTAL_CODE_SQL),
    (reports.report_sales_with_customers_job, reports.SALES_WITH_CUSTOMERS_SQL),
    (reports.report_customers_by_state_job, reports.CUSTOMERS_BY_STATE_SQL),
    (reports.report_postal_lookups_job, lookups.POSTAL_HISTORY_SQL),
    (reports.report_sales_with_location_job, reports.SALES_WITH_LOCATION_SQL),
    (reports.report_sales_with_location_latest_job, reports.SALES_WITH_LOCATION_LATEST_SQL),
    (reports.report_recent_runs_job, reports.RECENT_RUNS_SQL),
    (reports.report_monthly_sales_job, reports.MONTHLY_SALES_SQL),
    (reports.report_top_customers_job, reports.TOP_CUSTOMERS_SQL),
    (reports.export_report_result_job, reports.SALES_BY_PRODUCT_SQL),
    (sales.orphan_purchases_job, sales.ORPHAN_PURCHASES_SQL),
    (sales.idle_shoppers_job, sales.IDLE_SHOPPERS_SQL),
    (sales.postal_codes_to_fetch_job, sales.POSTAL_CODES_TO_FETCH_SQL),
    (sales.sales_by_state_job, sales.SALES_BY_STATE_SQL),
    (sales.customer_purchase_summary_job, sales.CUSTOMER_PURCHASE_SUMMARY_SQL),
    (sales.monthly_sales_by_product_job, sales.MONTHLY_SALES_BY_PRODUCT_SQL),
    (sales.daily_revenue_job, sales.DAILY_REVENUE_SQL),
    (sales.revenue_by_lookup_city_job, sales.REVENUE_BY_LOOKUP_CITY_SQL),
    (sales.lookup_coverage_by_month_job, sales.LOOKUP_COVERAGE_BY_MONTH_SQL),
    (sales.net_sales_by_product_job, sales.NET_SALES_BY_PRODUCT_SQL),
    (sales.sales_with_current_customers_job, sales.SALES_WITH_CURRENT_CUSTOMERS_SQL),
    (sales.repeat_purchase_rate_by_cohort_job, sales.REPEAT_PURCHASE_RATE_BY_COHORT_SQL),
    (sales.purchase_file_arrivals_job, sales.PURCHASE_FILE_ARRIVALS_SQL),
    (sales.malformed_postal_codes_job, sales.MALFORMED_POSTAL_CODES_SQL),
    (sales.dedupe_purchase_rows_job, sales.DEDUPE_PURCHASE_ROWS_SQL),
    (sales.latest_purchase_per_sale_job, sales.LATEST_PURCHASE_PER_SALE_SQL),
    (sales.sales_by_repaired_postal_code_job, sales.SALES_BY_REPAIRED_POSTAL_CODE_SQL),
    (sales.late_purchase_share_by_day_job, sales.LATE_PURCHASE_SHARE_BY_DAY_SQL),
    (customers.customers_by_state_current_job, customers.CUSTOMERS_BY_STATE_CURRENT_SQL),
    (customers.signups_by_month_job, customers.SIGNUPS_BY_MONTH_SQL),
    (customers.upsert_current_shoppers_job, customers.CURRENT_SHOPPERS_SQL),
    (customers.shopper_version_history_job, customers.VERSION_HISTORY_SQL),
    (lookups.quarantine_bad_lookup_payloads_job, lookups.QUARANTINE_SQL),
    (lookups.latest_lookup_per_code_job, lookups.LATEST_LOOKUPS_SQL),
    (lookups.lookup_address_changes_job, lookups.ADDRESS_CHANGES_SQL),
    (lookups.lookup_payload_fields_job, lookups.PAYLOAD_FIELDS_SQL),
    (lookups.missed_hourly_fetches_job, lookups.MISSED_HOURLY_FETCHES_SQL),
    (runs.run_history_by_job_job, runs.RUN_HISTORY_BY_JOB_SQL),
    (runs.run_schedule_gaps_job, runs.RUN_SCHEDULE_GAPS_SQL),
    (fetches.fetch_outcomes_by_day_job, fetches.FETCH_OUTCOMES_BY_DAY_SQL),
    (fetches.fetch_retry_candidates_job, fetches.FETCH_RETRY_CANDIDATES_SQL),
    (fetches.fetch_success_by_hour_job, fetches.FETCH_SUCCESS_BY_HOUR_SQL),
    (lookups.lookup_freshness_by_code_job, lookups.LOOKUP_FRESHNESS_SQL),
    (sales_view.build_consolidated_sales_view_job, sales_view.SALES_VIEW_SQL),
    (products.standardize_product_names_job, products.STANDARD_NAMES_SQL),
    (products.products_bought_together_job, products.BOUGHT_TOGETHER_SQL),
    (runs.stale_source_periods_job, runs.STALE_PERIODS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, data_dir, scale, job, sql):
    sf_dir = f"{data_dir}/{scale}"
    got = as_rows(job(spark, sf_dir).collect())
    exp = as_rows(duck(sf_dir).execute(sql).fetchall())
    assert got == exp


TIME_SENSITIVE = [c for c in CASES if c[0].__name__ in {
    "report_monthly_sales_job", "missed_hourly_fetches_job", "run_schedule_gaps_job", "fetch_outcomes_by_day_job",
    "report_postal_lookups_job", "lookup_address_changes_job", "purchase_file_arrivals_job",
    "late_purchase_share_by_day_job", "shopper_version_history_job"}]


@pytest.mark.parametrize("job,sql", TIME_SENSITIVE, ids=[c[0].__name__ for c in TIME_SENSITIVE])
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, job, sql):
    sf_dir = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = as_rows(job(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == as_rows(duck(sf_dir).execute(sql).fetchall())
