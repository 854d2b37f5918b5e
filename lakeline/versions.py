"""Tables kept as numbered versions, with one atomic switch from one to the next.

Version ``n`` of a table lies in ``<path>/version=<n>``.  It counts from the moment its ``_SUCCESS``
marker exists, and readers take the newest that counts, so they find a whole table at all times: a
version that is being written, or whose writer stopped midway, is passed over.  Earlier versions stay
for readers that are under way.  Nothing here deletes them; give the storage a rule for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeline.config import create_marker, is_complete, list_dirs

#: Keeps Spark from setting the marker itself, for writers that have more to do before the switch.
UNMARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def _numbers(spark: SparkSession, path: str) -> list[int]:
    names = [name.removeprefix("version=") for name in list_dirs(spark, path) if name.startswith("version=")]
    return sorted((int(n) for n in names if n.isdigit()), reverse=True)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest whole version of the table at ``path``, or None without one."""
    folders = (f"{path.rstrip('/')}/version={n}" for n in _numbers(spark, path))
    return next((folder for folder in folders if is_complete(spark, folder)), None)


def table_path(spark: SparkSession, path: str) -> str:
    """Where to read the table at ``path``: its current version, or ``path`` itself if it has no versions."""
    return current_version(spark, path) or path


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder for the next version.  Two writers that get the same one cannot both write to it."""
    return f"{path.rstrip('/')}/version={max(_numbers(spark, path), default=0) + 1}"


def switch_to(spark: SparkSession, folder: str) -> None:
    """Make the version in ``folder`` the current one, in one step."""
    create_marker(spark, folder)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path``, switch to it and return its folder."""
    spark = df.sparkSession
    folder = next_version(spark, path)
    df.write.options(**UNMARKED).partitionBy(*partition_by or []).parquet(folder)
    switch_to(spark, folder)
    return folder
