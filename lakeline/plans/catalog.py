"""Catalog jobs: discover dataset schemas, register tables, evolve schemas, sync partitions, run SQL.

Tables are external Parquet tables over the processed folders, registered in the session catalog.
Only metadata (folder listings, file footers, inferred schemas) passes through the driver; row
counts are Spark aggregations.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from lakeline.config import list_dirs, list_files, small_files
from lakeline.functions.json import object_fields
from lakeline.sources.files import RECORD_START
from lakeline.versions import table_path

_REPORT_SCHEMA = "dataset string, format string, column string, type string"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _union_all(spark: SparkSession, frames: list[DataFrame], schema: str) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- discovery ----------------------------------------------------------------------------------

def _json_layout(spark: SparkSession, path: str) -> str:
    """``lines`` (a JSON object on every line), ``array`` (an array in every file) or ``document``
    (files of one JSON document or of a sequence of them, each over any number of lines).

    Every file counts; the texts are looked at on the executors.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    filled = F.trim("value") != ""
    if reader.text(path).where(filled & object_fields(F.col("value")).isNull()).isEmpty():
        return "lines"
    others = reader.text(path, wholetext=True).where(filled & ~F.col("value").rlike(r"\A\s*\["))
    return "array" if others.isEmpty() else "document"


def _dataset_format(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """(format, layout) of the data files under ``path``; None without data files."""
    files = list_files(spark, path)
    if not files:
        return None
    name = files[0].rsplit("/", 1)[-1].lower()
    if ".parquet" in name:
        return "parquet", ""
    if ".csv" in name:
        return "csv", ""
    return "json", _json_layout(spark, path)


def _datasets(spark: SparkSession, root: str) -> list[str]:
    """Dataset folders: the direct sub-folders of ``root``, each read recursively."""
    return [f"{root.rstrip('/')}/{name}" for name in list_dirs(spark, root)]


def infer_schema(spark: SparkSession, path: str, fmt: str, layout: str = "lines") -> StructType:
    """Schema inferred by Spark's readers from every file; for Parquet this reads the footers only.

    Files of JSON arrays are read as text first; from their folder, the reader would take in all of them in
    one task.
    """
    if fmt == "parquet":
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    reader = spark.read.option("recursiveFileLookup", "true")
    if fmt == "csv":
        return reader.options(header="true", inferSchema="true").csv(path).schema
    if layout == "array":
        files = reader.text(path, wholetext=True).select(F.regexp_replace("value", r"\A\uFEFF", ""))
        return spark.read.option("inferTimestamp", "true").json(files.rdd.map(lambda row: row[0])).schema
    if layout == "document":  # a file without the mark is one record, whatever its lines
        reader = reader.option("lineSep", RECORD_START)
    return reader.option("inferTimestamp", "true").json(path).schema


def discover(spark: SparkSession, root: str) -> DataFrame:
    """One row per dataset column under ``root``: ``dataset, format, column, type``."""
    rows = []
    base = root.rstrip("/")
    for dataset in _datasets(spark, base):
        path = table_path(spark, dataset)
        with small_files(spark):
            kind = _dataset_format(spark, path)
            if kind is None:
                continue
            fmt, layout = kind
            schema = infer_schema(spark, path, fmt, layout)
        rel = dataset[len(base) + 1:]
        label = f"{fmt}:{layout}" if layout else fmt
        rows.extend((rel, label, f.name, f.dataType.simpleString()) for f in schema.fields)
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


# ---- registration -------------------------------------------------------------------------------

def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a registered table, or None when the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return None if row is None else row[1]


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return p.replace("file:///", "/").replace("file:/", "/").rstrip("/")
    return norm(a) == norm(b)


def register_table(spark: SparkSession, name: str, path: str, schema: StructType,
                   partition_by: list[str] | None = None) -> None:
    """Create an external Parquet table over ``path`` and pick up its partitions.

    Registering the same table at the same path again changes nothing; at another path, the
    table is re-pointed (dropping an external table removes only its catalog entry).
    """
    current = table_location(spark, name)
    if current is not None and not _same_path(current, path):
        spark.sql(f"DROP TABLE {name}")
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def register(spark: SparkSession, database: str, tables: dict[str, tuple[str, StructType, list[str]]],
             prefix: str = "") -> DataFrame:
    """Register tables ``{name: (path, schema, partition columns)}`` in ``database``.

    Creates the database if absent.  A path with versions is registered at its current one, so register
    again after a refresh.  Idempotent: registering again in the same session changes
    nothing.  Returns ``table_name, n_rows`` with one row per table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    frames = []
    for name, (path, schema, parts) in tables.items():
        full = f"{_quote(database)}.{_quote(prefix + name)}"
        register_table(spark, full, table_path(spark, path), schema, parts)
        frames.append(spark.table(full).groupBy().count()
                      .select(F.lit(prefix + name).alias("table_name"), F.col("count").alias("n_rows")))
    return _union_all(spark, frames, "table_name string, n_rows bigint")


def sync_partitions(spark: SparkSession, table: str, partition_col: str = "processed_at",
                    drop_missing: bool = False) -> DataFrame:
    """Add partitions written since registration (and drop vanished ones only when asked).

    Returns ``processed_at, n_rows``: the rows of each partition visible through the catalog.
    """
    if drop_missing:
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    else:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return (spark.table(table).groupBy(partition_col).count()
            .select(F.col(partition_col).cast("string").alias(partition_col), F.col("count").alias("n_rows")))


# ---- schema evolution ---------------------------------------------------------------------------

_INTEGRAL_RANK = {ShortType: 1, IntegerType: 2, LongType: 3}


def widens(old: DataType, new: DataType) -> bool:
    """True when every value of ``old`` is exactly representable in ``new``."""
    if old == new:
        return False
    ro, rn = _INTEGRAL_RANK.get(type(old)), _INTEGRAL_RANK.get(type(new))
    if ro and rn:
        return rn > ro
    if isinstance(old, FloatType) and isinstance(new, DoubleType):
        return True
    if ro and isinstance(new, DoubleType):
        return ro <= 2
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return new.scale >= old.scale and (new.precision - new.scale) >= (old.precision - old.scale)
    if ro and isinstance(new, DecimalType):
        digits = {1: 5, 2: 10, 3: 20}[ro]
        return new.precision - new.scale >= digits
    return False


def _merged_types(spark: SparkSession, path: str, levels: int) -> dict[str, DataType]:
    """Column types over all files below ``path``, which has ``levels`` levels of partition folders.

    All footers are merged in one distributed pass.  Only where files disagree on a type are the
    partitions looked at one by one; the widest type counts, or else that of the newest partition.
    """
    try:
        return {f.name: f.dataType for f in infer_schema(spark, path, "parquet").fields}
    except Py4JJavaError as err:
        if not levels or "CANNOT_MERGE_SCHEMAS" not in str(err):
            raise
    types: dict[str, DataType] = {}
    for folder in list_dirs(spark, path):
        for name, kind in _merged_types(spark, f"{path}/{folder}", levels - 1).items():
            if name not in types or not widens(kind, types[name]):
                types[name] = kind
    return types


def evolve(spark: SparkSession, table: str, path: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Apply added and widened columns of the dataset at ``path`` to the registered ``table``.

    A column is added or widened if any file of the dataset calls for it, and has vanished if no file
    of the newest partition holds it.
    Added columns are appended with ``ALTER TABLE ADD COLUMNS``; a widened column re-registers the
    table with the wider type (Parquet readers upcast older files).  Vanished columns stay in the
    table and are only reported.  Returns ``column, old_type, new_type, change``.
    """
    parts = partition_cols or []
    old = spark.table(table).schema
    newest = path
    for _ in parts:
        dirs = list_dirs(spark, newest)
        if not dirs:
            break
        newest = f"{newest}/{dirs[-1]}"
    held = set(infer_schema(spark, newest, "parquet").names)
    merged = _merged_types(spark, path, len(parts))
    old_types = {f.name: f.dataType for f in old.fields}
    new_types = {n: t for n, t in merged.items() if n not in parts and (n in held or n not in old_types)}
    rows, added, widened = [], [], {}
    for f in old.fields:
        if f.name in parts:
            continue
        if f.name not in new_types:
            rows.append((f.name, f.dataType.simpleString(), None, "vanished"))
        elif new_types[f.name] == f.dataType:
            rows.append((f.name, f.dataType.simpleString(), f.dataType.simpleString(), "unchanged"))
        elif widens(f.dataType, new_types[f.name]):
            widened[f.name] = new_types[f.name]
            rows.append((f.name, f.dataType.simpleString(), new_types[f.name].simpleString(), "widened"))
        else:
            rows.append((f.name, f.dataType.simpleString(), new_types[f.name].simpleString(), "incompatible"))
    for name, kind in new_types.items():
        if name not in old_types:
            added.append((name, kind))
            rows.append((name, None, kind.simpleString(), "added"))
    if widened:
        data_cols = [(f.name, widened.get(f.name, f.dataType)) for f in old.fields if f.name not in parts]
        location = table_location(spark, table)
        spark.sql(f"DROP TABLE {table}")
        schema = StructType.fromJson({"type": "struct", "fields": [
            {"name": n, "type": t.jsonValue(), "nullable": True, "metadata": {}} for n, t in data_cols]
            + [{"name": p, "type": old_types[p].jsonValue(), "nullable": True, "metadata": {}} for p in parts]})
        register_table(spark, table, location, schema, parts)
    if added:
        cols = ", ".join(f"{_quote(name)} {kind.simpleString()}" for name, kind in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(table)
    return spark.createDataFrame(rows, "column string, old_type string, new_type string, change string")


def run_sql(spark: SparkSession, sql: str, database: str | None = None) -> DataFrame:
    """Run ad hoc Spark SQL against the registered tables (optionally in ``database``).

    Names are resolved at once, so the session's current database is the same afterwards.
    """
    before = spark.catalog.currentDatabase()
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(before)
