"""Consolidation: raw sources to processed Parquet snapshots plus one run-log row per run.

Each source is read with its declared layout and schema, checked for emptiness by its first row, tagged with lineage and written as a new version of its table (see
``write_snapshot``), which also yields its row count.  Sources are independent: a source that is
missing or empty counts 0 and keeps its previous output; a source that fails marks the run
``PARTIAL`` and keeps its previous output as well.  Lookup payloads that are not one JSON object
are set aside in a quarantine table instead of entering the processed table, and so are the rows with
unreadable values of a CSV source that allows it, with their text and the names of the bad columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.config import small_files
from lakeline.plans.lookups import parse_payloads, quarantined
from lakeline.schemas import LOOKUPS, RUN_LOG, Source, with_lineage
from lakeline.sinks.writers import append_run_log, tag_lineage, write_snapshot
from lakeline.sources.files import read_or_empty, read_table

# Processed table columns of the lookup source (records plus lineage).
LOOKUP_TABLE_COLUMNS = [f.name for f in with_lineage(LOOKUPS).fields]


@dataclass
class SourceOutcome:
    name: str
    rows: int = 0
    error: str | None = None
    written: bool = False


def consolidate_source(spark: SparkSession, source: Source, table_path: str, run_ts: datetime,
                       keep_history: bool = False, quarantine_path: str | None = None) -> SourceOutcome:
    """Read, tag and write one source; never raises for a data problem."""
    out = SourceOutcome(source.name)
    df, err = read_or_empty(spark, source)
    if err:
        out.error = err
        return out

    def divert(rows: DataFrame) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("processed_at").parquet(quarantine_path))

    try:
        if not df.take(1):  # isEmpty would open every file
            return out
        set_aside = divert if quarantine_path else None
        if source.fmt == "landing":
            rows = tag_lineage(parse_payloads(df), source.name, run_ts)
            out.rows = write_snapshot(
                spark, rows, table_path, keep_history, F.col("reason").isNull(), LOOKUP_TABLE_COLUMNS,
                set_aside and (lambda _: set_aside(tag_lineage(quarantined(df), source.name, run_ts).drop("source"))))
        elif source.set_aside:
            rows = tag_lineage(df, source.name, run_ts)
            out.rows = write_snapshot(spark, rows, table_path, keep_history, F.col("bad_text").isNull(),
                                      [c for c in rows.columns if c not in ("bad_text", "bad_columns")], set_aside)
        else:
            out.rows = write_snapshot(spark, tag_lineage(df, source.name, run_ts), table_path, keep_history)
        out.written = True
    except Exception as e:  # a failed source must not stop the others
        out.rows, out.error = 0, f"{type(e).__name__}: {e}"[:2000]
    return out


def consolidate(spark: SparkSession, job_name: str, sources: list[Source], processed_root: str,
                run_log_path: str, run_ts: datetime, keep_history: bool = False) -> DataFrame:
    """Refresh one processed table per source and log the run; returns the run-log row.

    Tables go to ``<processed_root>/<source name>`` (read them with ``read_table``); what was set aside
    to ``<processed_root>/quarantine/<source name>``.  No row is logged (and an empty frame is
    returned) when every source is empty without error.
    """
    root = processed_root.rstrip("/")
    with small_files(spark):
        outcomes = [consolidate_source(spark, s, f"{root}/{s.name}", run_ts, keep_history,
                                       quarantine_path=f"{root}/quarantine/{s.name}")
                    for s in sources]
    if all(o.rows == 0 and o.error is None for o in outcomes):
        return spark.createDataFrame([], RUN_LOG)
    status = "PARTIAL" if any(o.error for o in outcomes) else "SUCCESS"
    return append_run_log(spark, run_log_path, job_name, run_ts,
                          {o.name: o.rows for o in outcomes}, status)


def snapshot_counts(spark: SparkSession, processed_root: str, tables: list[str]) -> DataFrame:
    """Rows per table and ``processed_at`` snapshot, read from the processed folders."""
    root = processed_root.rstrip("/")
    frames = [read_table(spark, f"{root}/{t}").groupBy("processed_at").count()
              .select(F.lit(t).alias("table_name"), F.col("processed_at").cast("string"),
                      F.col("count").alias("n_rows"))
              for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
