"""Writers for the landing zone, processed snapshots, the run log and exported results.

None of these writes needs a shuffle: Spark writes each input partition as it is.  The snapshot
writer never repartitions by ``processed_at``, which is one constant per run and would send every
row to a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.time import iso_literal
from lakeline.schemas import RUN_LOG
from lakeline.sources.files import CSV_TEXT_OPTIONS
from lakeline.versions import UNMARKED, current_version, next_version, switch_to

# Timestamps in exported CSV: ISO text with six fraction digits, no zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


#: Payloads per landing file; readers take a landing file as a whole, so its size must stay bounded.
PAYLOADS_PER_FILE = 10_000


def land_json(payloads: DataFrame, path: str, column: str = "payload", mode: str = "append") -> None:
    """Write one-line JSON payloads to the landing folder, many payloads per file."""
    if not path:
        raise ValueError("a landing location is required")
    (payloads.select(F.col(column).alias("value")).write.mode(mode)
     .option("maxRecordsPerFile", str(PAYLOADS_PER_FILE)).text(path))


def tag_lineage(df: DataFrame, source: str, run_ts: datetime) -> DataFrame:
    """Add the constant ``source`` label and the run's ``processed_at`` text, replacing any."""
    return df.withColumns({"source": F.lit(source), "processed_at": F.lit(iso_literal(run_ts))})


def write_snapshot(spark: SparkSession, df: DataFrame, path: str, keep_history: bool = False,
                   keep: Column | None = None, columns: list[str] | None = None,
                   set_aside: Callable[[DataFrame], None] | None = None) -> int:
    """Write a processed snapshot partitioned by ``processed_at`` and return its row count.

    The rows are written once, as the next version of the table (see ``lakeline.versions``), and
    readers switch to it when all is done.  A source that fails midway therefore leaves the previous
    snapshot as it was.  With ``keep_history`` the run's own partition is added to the current version,
    or replaced there; Spark moves it in place only after the last row was written.

    ``keep`` selects the rows that form the table (the count covers only those) and ``columns`` its
    columns.  The others go to ``set_aside``, before the switch; the source is read a second time for
    them, only if there are any.  Without a single row to keep, the previous snapshot stays.
    """
    seen = Observation()
    kept = F.lit(True) if keep is None else keep
    table = df.observe(seen, F.count_if(kept).alias("kept"), F.count_if(~kept).alias("others"))
    if keep is not None:
        table = table.where(keep)
    if columns is not None:
        table = table.select(*columns)
    current = current_version(spark, path) if keep_history else None
    if current:
        folder, writer = current, table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        folder = next_version(spark, path)
        writer = table.write.options(**UNMARKED)
    writer.partitionBy("processed_at").parquet(folder)
    counts = seen.get
    if counts["others"] and set_aside is not None:
        set_aside(df.where(~kept))
    if counts["kept"] and not current:
        switch_to(spark, folder)
    return counts["kept"]


def append_run_log(spark: SparkSession, path: str, job_name: str, run_ts: datetime,
                   counts: dict[str, int], status: str) -> DataFrame:
    """Append one run row (job, time, three counts, status) and return it as a DataFrame."""
    row = (job_name, run_ts, int(counts.get("purchases", 0)), int(counts.get("shoppers", 0)),
           int(counts.get("lookups", 0)), status)
    df = spark.createDataFrame([row], RUN_LOG)
    df.write.mode("append").parquet(path)
    return df


def export_result(df: DataFrame, root: str, query_id: str) -> str:
    """Save a query result as headered CSV under ``root/query_id`` and return that folder.

    Text is written exactly (no trimming, quotes escaped by doubling) so that it reads back equal.
    """
    target = f"{root.rstrip('/')}/{query_id}"
    (df.write.mode("overwrite").options(**CSV_TEXT_OPTIONS)
     .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT).csv(target))
    return target
