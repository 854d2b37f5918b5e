"""Postal-lookup payloads: parsing the open JSON schema, quarantine, current lookups and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.config import scratch_dir
from lakeline.functions.json import (
    field_text,
    json_kind,
    json_value,
    object_fields,
    other_fields,
    to_timestamp_text,
)
from lakeline.functions.time import hour_of
from lakeline.operators.latest import latest_per_key
from lakeline.operators.sequence import with_previous
from lakeline.sources.files import load

# Payload fields with a column of their own; all others go to other_fields.
KNOWN_FIELDS = ["cep", "city", "state", "address", "fetched_at"]


def parse_payloads(payloads: DataFrame, with_other_fields: bool = True) -> DataFrame:
    """Every landing row with its parse outcome; each body is parsed exactly once.

    ``reason`` is null for a body that is one JSON object, else ``not_json`` or ``not_object``.
    The typed record columns are null when the body is not an object.  The parse runs in one
    projection and is expanded with ``inline``: columns made from its outcome, and filters on them, then
    stay above the expansion instead of holding further copies of the parse.
    """
    keep = ["landing_key", "landed_at", "body"]
    v = json_value(F.col("body"))
    outcome = F.struct(v.isNotNull().alias("_is_json"), F.try_variant_get(v, "$", "map<string,variant>").alias("_fields"))
    fields = F.col("_fields")
    parts = [
        F.when(~F.col("_is_json"), F.lit("not_json")).when(fields.isNull(), F.lit("not_object")).alias("reason"),
        field_text(fields, "cep").alias("postal_code"),
        field_text(fields, "city").alias("city"),
        field_text(fields, "state").alias("state"),
        field_text(fields, "address").alias("address"),
        to_timestamp_text(field_text(fields, "fetched_at")).alias("fetched_at"),
    ]
    if with_other_fields:
        parts.append(other_fields(fields, KNOWN_FIELDS).alias("other_fields"))
    else:
        parts.append(F.lit(None).cast("map<string,string>").alias("other_fields"))
    return (payloads.select(*keep, outcome.alias("_outcome"))
            .select(*keep, F.inline(F.array(F.col("_outcome"))))
            .select(*keep, *parts))


def lookup_records(payloads: DataFrame, keep_body: bool = False, with_other_fields: bool = True) -> DataFrame:
    """One typed record per payload whose whole body is one JSON object (copies kept).

    postal_code, city, state and address are the decoded top-level strings cep, city, state and
    address; fetched_at is read from ISO text.  Every other field survives in ``other_fields``
    (left null when ``with_other_fields`` is false, for jobs that do not need it).
    """
    cols = ["landing_key", "landed_at", "postal_code", "city", "state", "address", "fetched_at",
            "other_fields"]
    if keep_body:
        cols.append("body")
    return parse_payloads(payloads, with_other_fields).where(F.col("reason").isNull()).select(*cols)


def quarantined(payloads: DataFrame) -> DataFrame:
    """Payloads that are not one JSON object, with reason ``not_json`` or ``not_object``."""
    return (parse_payloads(payloads, with_other_fields=False).where(F.col("reason").isNotNull())
            .select("landing_key", "body", "landed_at", "reason"))


def postal_history(payloads: DataFrame) -> DataFrame:
    """Every stored lookup snapshot, newest first (nulls last)."""
    return (lookup_records(payloads, with_other_fields=False)
            .select("postal_code", "city", "state", "address", "fetched_at")
            .orderBy(F.col("fetched_at").desc_nulls_last()))


def latest_lookups(payloads: DataFrame) -> DataFrame:
    """Newest snapshot per postal code, with the code's number of snapshots.

    Newest is the greatest fetched_at (null lowest), then landing_key, then body text.
    """
    recs = (lookup_records(payloads, keep_body=True, with_other_fields=False)
            .where(F.col("postal_code").isNotNull()))
    best = latest_per_key(recs.select("postal_code", "fetched_at", "landing_key", "body",
                                      "city", "state", "address"),
                          ["postal_code"], ["fetched_at", "landing_key", "body"],
                          count_as="n_snapshots")
    return best.select("postal_code", "city", "state", "address", "fetched_at", "n_snapshots")


def lookup_freshness(payloads: DataFrame, max_age_days: int = 30, as_of=None) -> DataFrame:
    """Age of each code's newest snapshot at ``as_of`` and whether it needs a new fetch.

    ``as_of`` defaults to the newest fetch time in the payloads (a scalar subquery of the plan).  A code is stale when
    its newest snapshot is older than ``max_age_days`` or has no readable fetch time.
    """
    latest = latest_lookups(payloads)
    if as_of is None:
        ref = latest.select(F.max("fetched_at")).scalar()
    else:
        ref = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    age = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), ref) / 3.6e9
    return latest.select(
        "postal_code", "fetched_at", age.alias("age_hours"),
        (F.col("fetched_at").isNull() | (age > max_age_days * 24)).alias("is_stale"))


def address_changes(payloads: DataFrame) -> DataFrame:
    """Consecutive snapshots of a code whose (address, city, state) differ, nulls equal.

    Snapshots are ordered by fetched_at, landing_key and body; exact copies count once.  The
    pairing is bucketed by fetch day, so an hourly-fetched code is spread over many tasks.
    """
    recs = (lookup_records(payloads, keep_body=True, with_other_fields=False)
            .where(F.col("postal_code").isNotNull() & F.col("fetched_at").isNotNull())
            .select("postal_code", "fetched_at", "landing_key", "body", "address", "city", "state")
            .distinct())
    paired = with_previous(recs, "postal_code", ["fetched_at", "landing_key", "body"],
                           F.to_date("fetched_at"), ["address", "city", "state"])
    before = F.struct("previous_address", "previous_city", "previous_state")
    after = F.struct("address", "city", "state")
    return (paired.where(F.col("previous_fetched_at").isNotNull() & ~before.eqNullSafe(after))
            .select("postal_code", F.col("previous_fetched_at"), "fetched_at",
                    "previous_address", "address"))


def payload_fields(payloads: DataFrame) -> DataFrame:
    """Census of top-level payload keys: presence, JSON nulls and the kinds of non-null values."""
    fields = payloads.select(F.explode(object_fields(F.col("body"))).alias("field", "value"))
    return (fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.count_if(F.is_variant_null("value")).alias("n_null"),
        F.array_sort(F.collect_set(json_kind(F.col("value")))).alias("value_types")))


def snapshot_hours(payloads: DataFrame) -> DataFrame:
    """``postal_code, hour_start, n``: lookup records per code and whole UTC hour of fetch time."""
    return (lookup_records(payloads, with_other_fields=False)
            .where(F.col("postal_code").isNotNull() & F.col("fetched_at").isNotNull())
            .groupBy("postal_code", hour_of(F.col("fetched_at")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def hourly_gaps(spark: SparkSession, hours: DataFrame, postal_code: str) -> DataFrame:
    """Whole UTC hours, between the first and last snapshot of ``postal_code``, with no snapshot.

    ``hours`` is ``snapshot_hours``.  The hour grid is generated with ``spark.range`` over the span
    (its size follows the time span, not the data) and anti-joined with the hours that hold a
    snapshot.
    """
    seen = hours.where(F.col("postal_code") == postal_code).select("hour_start")
    span = seen.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")).first()
    if span is None or span["lo"] is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz")
    lo, hi = span["lo"], span["hi"]
    n_hours = int((hi - lo).total_seconds() // 3600) + 1
    grid = (spark.range(n_hours)
            .select(F.timestamp_add("HOUR", F.col("id"), F.lit(lo.isoformat()).cast("timestamp_ntz"))
                    .alias("hour_start")))
    return grid.join(seen, "hour_start", "left_anti")


def busiest_code(payloads: DataFrame) -> str | None:
    """The postal code with the most lookup records, ties to the smaller code."""
    top = (lookup_records(payloads, with_other_fields=False).where(F.col("postal_code").isNotNull())
           .groupBy("postal_code").count()
           .orderBy(F.col("count").desc(), F.col("postal_code").asc()).limit(1).first())
    return None if top is None else top["postal_code"]


# ---- jobs over a table root -------------------------------------------------------------------

def parse_lookup_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return lookup_records(load(spark, root, "lookup_payloads"))


def quarantine_bad_lookup_payloads_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantined payloads to their own location and return them from there."""
    target = out or scratch_dir(spark, "quarantine")
    quarantined(load(spark, root, "lookup_payloads")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def latest_lookup_per_code_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_lookups(load(spark, root, "lookup_payloads"))


def lookup_address_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return address_changes(load(spark, root, "lookup_payloads"))


def lookup_freshness_by_code_job(spark: SparkSession, root: str) -> DataFrame:
    return lookup_freshness(load(spark, root, "lookup_payloads"))


def lookup_payload_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return payload_fields(load(spark, root, "lookup_payloads"))


def missed_hourly_fetches_job(spark: SparkSession, root: str, postal_code: str | None = None) -> DataFrame:
    """Missed hours of one code; by default the code with the most snapshots."""
    payloads = load(spark, root, "lookup_payloads")
    code = postal_code or busiest_code(payloads)
    if code is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz")
    return hourly_gaps(spark, snapshot_hours(payloads), code)


# ---- result SQL (DuckDB) -----------------------------------------------------------------------

# Payload rows whose body is one JSON object, with the known fields extracted.
LOOKUP_RECORDS_SQL = """
SELECT landing_key, landed_at, body,
       json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.cep') AS postal_code,
       json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.city') AS city,
       json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.state') AS state,
       json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.address') AS address,
       TRY_CAST(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.fetched_at') AS TIMESTAMP) AS fetched_at
FROM lookup_payloads
WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
"""

POSTAL_HISTORY_SQL = f"""
SELECT postal_code, city, state, address, fetched_at FROM ({LOOKUP_RECORDS_SQL})
"""

LATEST_LOOKUPS_SQL = f"""
SELECT postal_code, city, state, address, fetched_at, n_snapshots FROM (
  SELECT *, count(*) OVER (PARTITION BY postal_code) AS n_snapshots,
         row_number() OVER (PARTITION BY postal_code ORDER BY fetched_at DESC NULLS LAST,
             landing_key DESC NULLS LAST, body DESC NULLS LAST, city DESC NULLS LAST,
             state DESC NULLS LAST, address DESC NULLS LAST) AS rn
  FROM ({LOOKUP_RECORDS_SQL}) WHERE postal_code IS NOT NULL)
WHERE rn = 1
"""

ADDRESS_CHANGES_SQL = f"""
SELECT postal_code, previous_fetched_at, fetched_at, previous_address, address FROM (
  SELECT *, lag(fetched_at) OVER w AS previous_fetched_at, lag(address) OVER w AS previous_address,
         lag(city) OVER w AS previous_city, lag(state) OVER w AS previous_state,
         row_number() OVER w AS rn
  FROM (SELECT DISTINCT postal_code, fetched_at, landing_key, body, address, city, state
        FROM ({LOOKUP_RECORDS_SQL}) WHERE postal_code IS NOT NULL AND fetched_at IS NOT NULL)
  WINDOW w AS (PARTITION BY postal_code ORDER BY fetched_at, landing_key, body))
WHERE rn > 1 AND (previous_address IS DISTINCT FROM address OR previous_city IS DISTINCT FROM city
                  OR previous_state IS DISTINCT FROM state)
"""

QUARANTINE_SQL = """
SELECT landing_key, body, landed_at,
       CASE WHEN json_valid(body) THEN 'not_object' ELSE 'not_json' END AS reason
FROM lookup_payloads
WHERE NOT json_valid(body) OR (CASE WHEN json_valid(body) THEN json_type(body) END) <> 'OBJECT'
"""

PAYLOAD_FIELDS_SQL = """
SELECT key AS field, count(*) AS n_payloads, count(*) FILTER (WHERE type = 'NULL') AS n_null,
       list_sort(list_distinct(list(CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN NULL
            ELSE 'number' END))) AS value_types
FROM (SELECT body FROM lookup_payloads
      WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'), json_each(body)
GROUP BY key
"""

MISSED_HOURLY_FETCHES_SQL = f"""
WITH recs AS (SELECT postal_code, fetched_at FROM ({LOOKUP_RECORDS_SQL})),
code AS (SELECT postal_code FROM recs WHERE postal_code IS NOT NULL
         GROUP BY postal_code ORDER BY count(*) DESC, postal_code LIMIT 1),
hours AS (SELECT DISTINCT date_trunc('hour', fetched_at) AS hour_start FROM recs
          WHERE postal_code = (SELECT postal_code FROM code) AND fetched_at IS NOT NULL),
grid AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
         FROM hours)
SELECT hour_start FROM grid EXCEPT SELECT hour_start FROM hours
"""

LOOKUP_FRESHNESS_SQL = f"""
WITH latest AS ({LATEST_LOOKUPS_SQL}),
ref AS (SELECT max(fetched_at) AS as_of FROM latest)
SELECT postal_code, fetched_at, (epoch_us(as_of) - epoch_us(fetched_at)) / 3.6e9 AS age_hours,
       fetched_at IS NULL OR (epoch_us(as_of) - epoch_us(fetched_at)) / 3.6e9 > 720 AS is_stale
FROM latest, ref
"""
