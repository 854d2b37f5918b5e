"""Health of the lookup API ingestion, read from the stored request/response log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.json import object_fields
from lakeline.sources.files import load


def succeeded(status: Column, body: Column) -> Column:
    """A request succeeds on HTTP 200 with a body that is one JSON object (``{}`` included)."""
    return F.coalesce((status == 200) & object_fields(body).isNotNull(), F.lit(False))


def fetch_outcomes_by_day(responses: DataFrame) -> DataFrame:
    ok = succeeded(F.col("status"), F.col("body"))
    return responses.groupBy(F.to_date("requested_at").alias("request_date")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(ok).alias("n_success"),
        F.count_if((F.col("status") == 200) & ~ok).alias("n_bad_body"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("n_http_error"),
        F.count_if(F.col("status").isNull()).alias("n_transport_error"))


def fetch_success_by_hour(responses: DataFrame) -> DataFrame:
    """Requests and outcomes per hour of day (0-23) of requested_at, to pick the fetch schedule."""
    ok = succeeded(F.col("status"), F.col("body"))
    return (responses.groupBy(F.hour("requested_at").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(ok).alias("n_success"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("n_http_error"),
        F.count_if(F.col("status").isNull()).alias("n_transport_error"))
        .withColumn("success_rate", F.col("n_success") / F.col("n_requests")))


def fetch_retry_candidates(responses: DataFrame) -> DataFrame:
    """Codes whose latest request (by requested_at, then request_id) failed.

    One aggregation per code: the latest request travels as ``max(struct)`` and the failure count as
    a sum, both reduced map-side, so a code that gets a tenth of all requests stays cheap.
    """
    failed = ~succeeded(F.col("status"), F.col("body"))
    last = F.struct("requested_at", "request_id", "status", failed.alias("failed"))
    agg = responses.groupBy("postal_code").agg(
        F.max(last).alias("last"), F.count_if(failed).alias("n_failures"))
    return (agg.where(F.col("last.failed"))
            .select("postal_code", F.col("last.request_id").alias("last_request_id"),
                    F.col("last.requested_at").alias("last_requested_at"),
                    F.col("last.status").alias("last_status"), "n_failures"))


def fetch_outcomes_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_outcomes_by_day(load(spark, root, "fetch_responses"))


def fetch_success_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_success_by_hour(load(spark, root, "fetch_responses"))


def fetch_retry_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_retry_candidates(load(spark, root, "fetch_responses"))


_OK_SQL = "(status = 200 AND COALESCE(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false))"

FETCH_OUTCOMES_BY_DAY_SQL = f"""
SELECT CAST(requested_at AS DATE) AS request_date, count(*) AS n_requests,
       count(*) FILTER (WHERE {_OK_SQL}) AS n_success,
       count(*) FILTER (WHERE status = 200 AND NOT {_OK_SQL}) AS n_bad_body,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS n_http_error,
       count(*) FILTER (WHERE status IS NULL) AS n_transport_error
FROM fetch_responses GROUP BY 1
"""

FETCH_RETRY_CANDIDATES_SQL = f"""
SELECT postal_code, request_id AS last_request_id, requested_at AS last_requested_at,
       status AS last_status, n_failures FROM (
  SELECT *, row_number() OVER (PARTITION BY postal_code ORDER BY requested_at DESC, request_id DESC) AS rn,
         count(*) FILTER (WHERE NOT COALESCE({_OK_SQL}, false)) OVER (PARTITION BY postal_code) AS n_failures,
         COALESCE({_OK_SQL}, false) AS ok
  FROM fetch_responses)
WHERE rn = 1 AND NOT ok
"""

FETCH_SUCCESS_BY_HOUR_SQL = f"""
SELECT hour(requested_at) AS hour_of_day, count(*) AS n_requests,
       count(*) FILTER (WHERE {_OK_SQL}) AS n_success,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS n_http_error,
       count(*) FILTER (WHERE status IS NULL) AS n_transport_error,
       count(*) FILTER (WHERE {_OK_SQL}) / count(*) AS success_rate
FROM fetch_responses GROUP BY 1
"""
