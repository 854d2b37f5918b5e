"""File readers for the raw zone and processed tables.

Reads are declarative scans: Spark splits files across tasks, prunes columns and pushes filters.
Raw folders are read recursively (one sub-folder per arrival day is normal), without partition
discovery, so folder names never turn into columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeline.functions.json import json_value
from lakeline.functions.time import utc_wall_clock
from lakeline.schemas import Source
from lakeline.versions import table_path

# CSV options that keep text exactly as written: no trimming, RFC 4180 quote escaping.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


# Starts every text of a JSON text sequence (RFC 7464); JSON itself never holds it unescaped.
RECORD_START = "\x1e"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Read every headered CSV file under ``path``.

    With a schema, each file's header must name the schema's columns in order
    (``enforceSchema=false``) and any value that does not parse fails the read (``FAILFAST``), so a
    reordered header or a bad number never silently swaps or nulls values.  Without a schema the
    types are inferred.
    """
    r = spark.read.options(**CSV_TEXT_OPTIONS).option("recursiveFileLookup", "true")
    if multiline:
        r = r.option("multiLine", "true")
    if schema is not None:
        r = r.schema(schema).option("enforceSchema", "false").option("mode", "FAILFAST")
    else:
        r = r.option("inferSchema", "true")
    return r.csv(path)


def read_csv_with_faults(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV files whose rows may hold values that are not of their column's type.

    The columns of ``schema`` are followed by ``bad_columns`` and ``bad_text``, both null for a good row.
    A bad row has null in place of each unreadable value; ``bad_columns`` names those columns in
    alphabetical order, and ``bad_text`` is the row's text in the file.  A row with too many or too few
    fields is bad as well, with the columns that it lacks, if any, as bad ones.  An empty field is a null and no
    fault.  Rows are judged by the same reader as in :func:`read_csv`, and a reordered header still
    fails the read.
    """
    rows = (spark.read.options(**CSV_TEXT_OPTIONS).option("recursiveFileLookup", "true").option("enforceSchema", "false")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "bad_text")
            .schema(StructType([*schema.fields, StructField("bad_text", StringType())])).csv(path))
    fields = F.split(F.regexp_replace("bad_text", r'"(?:[^"]|"")*"', "x"), ",", -1)
    as_text = F.from_csv("bad_text", ", ".join(f"`{f.name}` string" for f in schema.fields), {k: v for k, v in CSV_TEXT_OPTIONS.items() if k != "header"})
    # One struct for the whole row, so that its text is split once and not once for each column.
    unread = F.transform(F.array(F.struct(as_text.alias("raw"), F.size(fields).alias("n"))), lambda x: F.array_compact(F.array(*[
        F.when(F.col(f.name).isNull() & (x["raw"][f.name].isNotNull() | (x["n"] <= i)), F.lit(f.name)) for i, f in enumerate(schema.fields)])))
    return rows.select(*schema.names, F.when(F.col("bad_text").isNotNull(), F.array_sort(unread[0])).alias("bad_columns"), "bad_text")


def read_json(spark: SparkSession, path: str, schema: StructType | None = None,
              layout: str = "lines") -> DataFrame:
    """Read JSON files: ``lines`` (one object per line), ``array`` (one top-level array per file) or
    ``document`` (one JSON document per file, possibly spread over many lines).

    The layout is declared, never guessed: reading JSON Lines as multi-line JSON keeps only the
    first record of each file.
    """
    if layout not in ("lines", "array", "document"):
        raise ValueError(f"unknown JSON layout {layout!r}")
    r = spark.read.option("recursiveFileLookup", "true").option("multiLine", str(layout != "lines").lower())
    if schema is not None:
        r = r.schema(schema).option("mode", "FAILFAST")
    return r.json(path)


def landed_payloads(files: DataFrame) -> DataFrame:
    """One row per payload of whole landing files: ``landing_key, body, landed_at``.

    A file whose first line is a complete JSON value holds one payload per line, as ``land_json``
    writes them.  A file that begins with ``RECORD_START`` is a JSON text sequence: a payload, possibly
    over many lines, after each such mark.  Any other file is one payload.  ``landing_key`` is the
    file name, with ``#<n>`` for the line or text when the file holds several payloads, and ``landed_at``
    the file's modification time.
    """
    one = F.array(F.struct(F.col("value").alias("body"), F.lit("").alias("line")))
    lines = F.filter(F.transform(F.split("value", r"\r?\n"), lambda x, i: F.struct(
        x.alias("body"), F.concat(F.lit("#"), (i + 1).cast("string")).alias("line"))), lambda x: F.trim(x["body"]) != "")
    many = (F.size(lines) > 1) & json_value(F.get(lines, F.lit(0))["body"]).isNotNull()
    texts = F.transform(F.split(F.substr("value", F.lit(2)), RECORD_START), lambda x, i: F.struct(
        x.alias("body"), F.concat(F.lit("#"), (i + 1).cast("string")).alias("line")))
    return files.select(
        F.col("_metadata.file_name").alias("_file"),
        utc_wall_clock(F.col("_metadata.file_modification_time")).alias("landed_at"),
        F.inline(F.when(F.col("value").startswith(RECORD_START), texts).when(many, lines).otherwise(one)),
    ).select(F.concat("_file", "line").alias("landing_key"), "body", "landed_at")


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read landed payload files, one row per payload (see :func:`landed_payloads`)."""
    return landed_payloads(spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True))


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table; a schema fixes the types of partition columns as well."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def read_table(spark: SparkSession, name_or_path: str, schema: StructType | None = None) -> DataFrame:
    """A processed table by catalog name, or by path when the argument contains a slash (its current version)."""
    if "/" in name_or_path:
        return read_parquet(spark, table_path(spark, name_or_path), schema)
    return spark.table(name_or_path)


def load(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One Parquet table of a table root: ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read one declared source with its layout and schema, then apply its renames."""
    if source.fmt == "csv":
        read = read_csv_with_faults if source.set_aside else read_csv
        df = read(spark, source.path, source.schema)
    elif source.fmt == "json":
        df = read_json(spark, source.path, source.schema, source.layout)
    elif source.fmt == "landing":
        df = read_landing(spark, source.path)
    elif source.fmt == "parquet":
        df = read_parquet(spark, source.path, source.schema)
    else:
        raise ValueError(f"unknown source format {source.fmt!r}")
    for old, new in source.renames.items():
        df = df.withColumnRenamed(old, new)
    return df


def is_missing_path_error(err: Exception) -> bool:
    return isinstance(err, AnalysisException) and "PATH_NOT_FOUND" in (err.getCondition() or str(err))


def read_or_empty(spark: SparkSession, source: Source,
                  empty_schema: StructType | None = None) -> tuple[DataFrame, str | None]:
    """Read a source, treating failure as an empty table so that other sources can proceed.

    Returns ``(df, error)``.  A missing folder is simply empty (error ``None``); any other failure
    to plan the read gives an empty frame and the error text.  Errors in the data itself surface
    later, when the frame is evaluated.
    """
    schema = empty_schema or source.schema or StructType([])
    try:
        return read_source(spark, source), None
    except Exception as err:
        if is_missing_path_error(err):
            return spark.createDataFrame([], schema), None
        return spark.createDataFrame([], schema), f"{type(err).__name__}: {err}"[:2000]
