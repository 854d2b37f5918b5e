"""Run-log analytics: per-job history and schedule gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions.time import month_of
from lakeline.operators.sequence import with_previous
from lakeline.sources.files import load

# Consecutive runs further apart than this break the two-hour schedule.
MAX_GAP_HOURS = 2.5


def distinct_runs(run_log: DataFrame) -> DataFrame:
    """A run logged twice is stored as identical rows; keep each run once."""
    return run_log.distinct()


def run_history_by_job(run_log: DataFrame) -> DataFrame:
    return distinct_runs(run_log).groupBy("job_name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == "PARTIAL").alias("n_partial"),
        F.min("execution_time").alias("first_run"),
        F.max("execution_time").alias("last_run"),
        F.sum("sales_count").cast("bigint").alias("total_sales"),
        F.sum("customers_count").cast("bigint").alias("total_customers"),
        F.sum("postal_count").cast("bigint").alias("total_postal"))


def run_schedule_gaps(run_log: DataFrame, max_gap_hours: float = MAX_GAP_HOURS) -> DataFrame:
    """Consecutive runs of a job more than ``max_gap_hours`` apart, with the gap in hours."""
    runs = distinct_runs(run_log).select("job_name", "execution_time").distinct()
    paired = with_previous(runs, "job_name", ["execution_time"], F.to_date("execution_time"), [])
    gap = F.timestamp_diff("MICROSECOND", F.col("previous_execution_time"), F.col("execution_time")) / 3.6e9
    return (paired.where(F.col("previous_execution_time").isNotNull())
            .select("job_name", F.col("previous_execution_time").alias("previous_run"),
                    F.col("execution_time").alias("next_run"), gap.alias("gap_hours"))
            .where(F.col("gap_hours") > max_gap_hours))


def stale_periods(run_log: DataFrame) -> DataFrame:
    """Unbroken stretches of runs in which a source came in empty, so that its older data stayed.

    A stretch belongs to the last run before it that brought data, and so does the run that ends it, so
    one grouping by that run gives the whole row.  That run is looked up within a month of runs, and from
    a one-row summary of each earlier month: a job's runs are never sorted in one piece.
    """
    counts = {"purchases": "sales_count", "shoppers": "customers_count", "lookups": "postal_count"}
    runs = (distinct_runs(run_log).select("job_name", "execution_time", F.explode(F.array(*[
        F.struct(F.lit(source).alias("source"), (F.col(count) == 0).alias("empty")) for source, count in counts.items()])).alias("s"))
        .select("job_name", "execution_time", "s.source", "s.empty", month_of(F.col("execution_time")).alias("month")))
    brought = F.when(~F.col("empty"), F.col("execution_time"))
    key = ["job_name", "source"]
    months = runs.groupBy(*key, "month").agg(F.max(brought).alias("last"))
    earlier = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*key, "month").orderBy("execution_time").rowsBetween(Window.unboundedPreceding, -1)
    dated = (runs.withColumn("own", F.max(brought).over(within))
             .join(months.select(*key, "month", F.max("last").over(earlier).alias("before")), [*key, "month"])
             .withColumn("data_from", F.coalesce("own", "before")))
    empty = F.when(F.col("empty"), F.col("execution_time"))
    return (dated.groupBy(*key, "data_from").agg(F.min(empty).alias("stale_from"), F.max(empty).alias("stale_to"), F.count(empty).alias("n_runs"),
                                                 F.max(brought).alias("refreshed_at"))
            .where("n_runs > 0").select(*key, "stale_from", "stale_to", "n_runs", "data_from", "refreshed_at"))


def stale_source_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_periods(load(spark, root, "job_runs"))


def run_history_by_job_job(spark: SparkSession, root: str) -> DataFrame:
    return run_history_by_job(load(spark, root, "job_runs"))


def run_schedule_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return run_schedule_gaps(load(spark, root, "job_runs"))


RUN_HISTORY_BY_JOB_SQL = """
SELECT job_name, count(*) AS n_runs, count(*) FILTER (WHERE status = 'PARTIAL') AS n_partial,
       min(execution_time) AS first_run, max(execution_time) AS last_run,
       CAST(sum(sales_count) AS BIGINT) AS total_sales,
       CAST(sum(customers_count) AS BIGINT) AS total_customers,
       CAST(sum(postal_count) AS BIGINT) AS total_postal
FROM (SELECT DISTINCT * FROM job_runs) GROUP BY job_name
"""

RUN_SCHEDULE_GAPS_SQL = """
SELECT job_name, previous_run, next_run, gap_hours FROM (
  SELECT job_name, lag(execution_time) OVER w AS previous_run, execution_time AS next_run,
         (epoch_us(execution_time) - epoch_us(lag(execution_time) OVER w)) / 3.6e9 AS gap_hours
  FROM (SELECT DISTINCT job_name, execution_time FROM job_runs)
  WINDOW w AS (PARTITION BY job_name ORDER BY execution_time))
WHERE gap_hours > 2.5
"""

STALE_PERIODS_SQL = """
WITH runs AS (
  SELECT DISTINCT job_name, execution_time, source, n = 0 AS empty
  FROM (SELECT job_name, execution_time, sales_count AS purchases, customers_count AS shoppers, postal_count AS lookups FROM job_runs)
  UNPIVOT (n FOR source IN (purchases, shoppers, lookups))),
dated AS (
  SELECT *, lag(execution_time) OVER w AS previous, lead(execution_time) OVER w AS next,
         row_number() OVER w - row_number() OVER (PARTITION BY job_name, source, empty ORDER BY execution_time) AS stretch
  FROM runs WINDOW w AS (PARTITION BY job_name, source ORDER BY execution_time))
SELECT job_name, source, min(execution_time) AS stale_from, max(execution_time) AS stale_to, count(*) AS n_runs,
       arg_min_null(previous, execution_time) AS data_from, arg_max_null(next, execution_time) AS refreshed_at
FROM dated WHERE empty GROUP BY job_name, source, stretch
"""
