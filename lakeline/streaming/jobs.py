"""Streaming jobs over purchase rows, landed lookup files and lookup requests."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeline.config import is_complete
from lakeline.plans.ingest import classify
from lakeline.plans.lookups import parse_payloads
from lakeline.schemas import PURCHASES, Source
from lakeline.sinks.writers import land_json, tag_lineage
from lakeline.sources.files import CSV_TEXT_OPTIONS, landed_payloads
from lakeline.sources.http import Response, fetch, utc_clock

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]


def _run(writer, trigger: dict | None) -> StreamingQuery:
    q = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def file_stream(spark: SparkSession, source: Source, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of new files in a raw folder, read with the source's declared schema.

    Landing sources give ``landing_key, body, landed_at`` with one row per payload.
    """
    r = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source.fmt == "csv":
        if source.schema is None:
            raise ValueError("a streamed CSV source needs a declared schema")
        return (r.options(**CSV_TEXT_OPTIONS).option("enforceSchema", "false").option("mode", "FAILFAST")
                .schema(source.schema).csv(source.path))
    if source.fmt == "json":
        return (r.option("multiLine", str(source.layout != "lines").lower()).option("mode", "FAILFAST")
                .schema(source.schema).json(source.path))
    if source.fmt == "landing":
        return landed_payloads(r.text(source.path, wholetext=True))
    if source.fmt == "parquet":
        return r.schema(source.schema).parquet(source.path)
    raise ValueError(f"unknown source format {source.fmt!r}")


def ingest_new_files(spark: SparkSession, source: Source, out_path: str, checkpoint: str,
                     run_ts: datetime | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append the rows of files not seen before to ``out_path`` (its own location).

    The file source records processed files in the checkpoint, so a restart picks up only new
    files.  Landing payloads are parsed; bodies that are not one JSON object give no row.  With
    ``run_ts`` the rows are tagged with lineage.
    """
    df = file_stream(spark, source)
    if source.fmt == "landing":
        df = (parse_payloads(df).where(F.col("reason").isNull())
              .select("landing_key", "landed_at", "postal_code", "city", "state", "address", "fetched_at",
                      "other_fields"))
    if run_ts is not None:
        df = tag_lineage(df, source.name, run_ts)
    w = df.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return _run(w.outputMode("append"), trigger)


def dedupe_stream(rows: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit each distinct row once, across batches and restarts; copies arriving later are dropped.

    The set of emitted rows lives in the state store (keyed by the full row), so it is spread over
    the state partitions and survives restarts through the checkpoint.
    """
    w = (rows.dropDuplicates(rows.columns).writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(w, trigger)


def _overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def sales_by_product_stream(rows: DataFrame, out_path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Running count and exact total per product; the result table is rewritten each batch."""
    agg = rows.groupBy("product").agg(F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("_total"))
    out = agg.select("product", "n_sales", F.col("_total").cast("double").alias("total_amount"))
    w = (out.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_overwrite_each_batch(out_path)))
    return _run(w, trigger)


def latest_lookup_stream(payloads: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Current lookup per postal code as landing rows arrive, in any order.

    The per-code state is ``max(struct(fetched_at, landing_key, body, ...))``: a late file with an
    older fetch time never replaces a newer snapshot, and the snapshot count is a running count.
    """
    recs = parse_payloads(payloads).where(F.col("reason").isNull() & F.col("postal_code").isNotNull())
    best = F.max(F.struct("fetched_at", "landing_key", "body", "city", "state", "address")).alias("_best")
    agg = recs.groupBy("postal_code").agg(best, F.count(F.lit(1)).alias("n_snapshots"))
    out = agg.select("postal_code", "_best.city", "_best.state", "_best.address", "_best.fetched_at",
                     "n_snapshots")
    w = (out.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_overwrite_each_batch(out_path)))
    return _run(w, trigger)


def daily_revenue_stream(rows: DataFrame, out_path: str, checkpoint: str, lateness: str = "3 days",
                         trigger: dict | None = None) -> StreamingQuery:
    """Daily count and revenue by sale date, emitted once a day is closed.

    The watermark trails the newest day seen by ``lateness``; a day closes (and is written) once the
    watermark passes it, and rows for a closed day are dropped.  State is therefore bounded to the
    open days.  The day key is a date, so no time zone enters.

    A sale dated after its arrival must not close the days before it.  Such sales, and those without
    a date, count towards the day on which they arrived: they are written as rows of their own, with
    that day in ``counted_on`` (null in all ordinary rows).
    """
    arrived = F.col("received_at").cast("date")
    ordinary = F.col("sale_date").isNotNull() & (F.col("sale_date") <= F.coalesce(arrived, "sale_date"))
    ev = rows.withColumns({"_day": F.least("sale_date", arrived).cast("timestamp"), "counted_on": F.when(~ordinary, arrived)})
    agg = (ev.withWatermark("_day", lateness).groupBy("_day", "sale_date", "counted_on")
           .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("_total")))
    out = agg.select("sale_date", "counted_on", "n_sales",
                     F.col("_total").cast("double").alias("revenue"))
    w = (out.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(w, trigger)


def api_ingestion_stream(requests: DataFrame, landing_path: str, outcomes_path: str, checkpoint: str,
                         transport_factory: Callable[[], Callable[[dict], Response]],
                         clock: Callable[[dict], datetime] = utc_clock,
                         trigger: dict | None = None) -> StreamingQuery:
    """Fetch, classify and land lookup responses as request rows arrive.

    Each micro-batch writes its landing files and outcomes under ``batch_id=<n>``, replacing that
    folder, so a batch replayed after a failure rewrites its own output instead of adding copies.
    Its responses are stored beside the stream's checkpoint first; a replay reads them there and
    sends no request again.
    """
    if not landing_path:
        raise ValueError("a landing location is required before fetching")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, stored = batch.sparkSession, f"{checkpoint}/responses/batch_id={batch_id}"
        if not is_complete(spark, stored):
            fetch(batch, transport_factory, clock).write.mode("overwrite").parquet(stored)
        outcomes = classify(spark.read.parquet(stored))
        land_json(outcomes.where(F.col("landed")), f"{landing_path}/batch_id={batch_id}", mode="overwrite")
        (outcomes.select("request_id", "url", "status_code", "error", "landed")
         .write.mode("overwrite").parquet(f"{outcomes_path}/batch_id={batch_id}"))

    w = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _run(w, trigger)
