"""API ingestion: fetch a table of lookup requests, classify, stamp and land the good payloads.

A request succeeds only on HTTP 200 with a body that is one JSON object (``{}`` included).  Anything
else, including a transport error, becomes status code 500 with an error text and lands nothing.
A bad row never fails the job.  Responses are checkpointed once, so landing and reporting read the
same responses and each request is issued once (a retried task may repeat its own requests).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.config import is_complete, work_root
from lakeline.functions.json import json_value, stamp_fields
from lakeline.functions.time import iso_text, landing_label
from lakeline.sinks.writers import land_json
from lakeline.sources.http import Response, fetch, utc_clock


def classify(responses: DataFrame) -> DataFrame:
    """Add ``status_code``, ``error``, ``landed`` and the stamped ``payload`` to raw responses."""
    v = json_value(F.col("body"))
    r = responses.withColumn("_v", v).withColumn(
        "_f", F.try_variant_get(F.col("_v"), "$", "map<string,variant>"))
    ok = (F.col("status") == 200) & F.col("_f").isNotNull()
    error = (F.when(F.col("status").isNull(),
                    F.concat(F.lit("transport error: "), F.coalesce(F.col("error"), F.lit("no response"))))
             .when(F.col("status") != 200, F.concat(F.lit("HTTP status "), F.col("status").cast("string")))
             .when(F.col("_v").isNull(), F.lit("body is not valid JSON"))
             .when(F.col("_f").isNull(), F.lit("body is not a JSON object")))
    return r.select(
        *[c for c in responses.columns if c not in ("error",)],
        F.when(ok, 200).otherwise(500).cast("int").alias("status_code"),
        F.when(~ok, error).alias("error"),
        F.coalesce(ok, F.lit(False)).alias("landed"),
        F.when(ok, stamp_fields(F.col("_f"), iso_text(F.col("fetched_at")))).alias("payload"),
    )


def ingest_api(spark: SparkSession, requests: DataFrame, landing_path: str,
               transport_factory: Callable[[], Callable[[dict], Response]],
               clock: Callable[[dict], datetime] = utc_clock, partitions: int | None = None,
               prefix: str = "postal_") -> DataFrame:
    """Fetch every request once, land good payloads as one-line JSON, return one outcome per request.

    ``requests`` needs ``request_id`` and ``url``; other columns are passed to the transport.
    Payloads land under ``landing_path/<prefix><yyyyMMdd_HHmmss>`` of the run's start; Spark names
    the files, so two runs in the same second both keep their payloads.  Returns
    ``request_id, url, status_code, error, landed``.  Fails before any request when the landing
    location is missing.
    """
    if not landing_path:
        raise ValueError("a landing location is required before fetching")
    work_root(spark)
    label = landing_label(prefix, utc_clock({}))
    responses = fetch(requests, transport_factory, clock, partitions).checkpoint(eager=True)
    outcomes = classify(responses)
    land_json(outcomes.where(F.col("landed")), f"{landing_path.rstrip('/')}/{label}")
    return outcomes.select("request_id", "url", "status_code", "error", "landed")


def fetch_with_retries(spark: SparkSession, requests: DataFrame, run_path: str, transport_factory: Callable[[], Callable[[dict], Response]],
                       clock: Callable[[dict], datetime] = utc_clock, retries: int = 3, pause: float = 5.0,
                       partitions: int | None = None) -> DataFrame:
    """Fetch in rounds, each with only the requests that need another attempt; returns the last response of each.

    A transport error is tried again, and a redirect that names a target is followed, ``retries`` times in
    all; any other answer is final.  Rounds are ``pause`` seconds apart, so that a short fault can pass.
    Every round is stored under ``run_path`` before the next begins.  A run that was stopped and is
    started again with the same ``run_path`` reads the stored rounds and sends only what is missing.

    The transport sees each request's columns and ``attempt`` (from 1); it should make one attempt a call
    (``HttpTransport(retries=0, redirects=0)``).  The result has ``n_attempts`` and the response columns.
    """
    pending = requests.withColumn("asked_url", F.col("url"))
    final = None
    for attempt in range(1, retries + 2):
        stored = f"{run_path.rstrip('/')}/attempt={attempt}"
        if not is_complete(spark, stored):
            if attempt > 1:
                time.sleep(pause)
            fetch(pending.withColumn("attempt", F.lit(attempt)), transport_factory, clock, partitions).write.mode("overwrite").parquet(stored)
        answers = spark.read.parquet(stored).withColumn("attempt", F.lit(attempt))
        again = (F.col("status").isNull() | F.col("location").isNotNull()) & F.lit(attempt <= retries)
        done = answers.where(~again)
        final = done if final is None else final.unionByName(done)
        pending = answers.where(again).withColumn("url", F.coalesce("location", "url")).select(*requests.columns, "asked_url")
        if pending.isEmpty():
            break
    return final.withColumn("url", F.col("asked_url")).drop("asked_url").withColumnRenamed("attempt", "n_attempts")


def ingest_api_with_retries(spark: SparkSession, requests: DataFrame, landing_path: str, run_path: str,
                            transport_factory: Callable[[], Callable[[dict], Response]], clock: Callable[[dict], datetime] = utc_clock,
                            retries: int = 3, pause: float = 5.0, partitions: int | None = None) -> DataFrame:
    """:func:`ingest_api` with the attempts of :func:`fetch_with_retries`, safe to start again after a stop.

    Good payloads land in a folder named after the run, the last part of ``run_path``; the same run
    writes that folder anew and so lands each payload once.  Returns ``request_id, url, n_attempts,
    http_status, status_code, error, landed``.
    """
    if not landing_path:
        raise ValueError("a landing location is required before fetching")
    outcomes = classify(fetch_with_retries(spark, requests, run_path, transport_factory, clock, retries, pause, partitions))
    land_json(outcomes.where(F.col("landed")), f"{landing_path.rstrip('/')}/{run_path.rstrip('/').rsplit('/', 1)[-1]}", mode="overwrite")
    return outcomes.select("request_id", "url", "n_attempts", F.col("status").alias("http_status"), "status_code", "error", "landed")
