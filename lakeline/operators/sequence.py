"""Consecutive-row pairs within a key, safe for keys that hold a large share of the rows.

A window partitioned by the key alone would place every row of a hot key in one task.  Instead the
rows are windowed by ``(key, bucket)`` where the bucket is a coarse slice of the ordering (for
example the day), and the first row of each bucket is paired with the last row of the previous
non-empty bucket through a small per-bucket summary.  The summary has one row per key and bucket, so
its size follows the time span, not the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                  carry: Sequence[str]) -> DataFrame:
    """Add ``previous_<c>`` for each column in ``order`` and ``carry``: the prior row of the same key.

    Rows are ordered by ``order`` ascending (nulls first); ``bucket`` must be non-decreasing in that
    order.  The first row of each key gets nulls.
    """
    cols = list(dict.fromkeys(list(order) + list(carry)))
    b = df.withColumn("_bucket", bucket)
    row = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols if c not in order])
    w = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inner = b.withColumn("_prev", F.lag(row).over(w))

    last_of_bucket = b.groupBy(key, "_bucket").agg(F.max(row).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    carry_in = last_of_bucket.select(
        key, "_bucket", F.lag("_last").over(wb).alias("_prev_bucket_last"))

    joined = inner.join(carry_in, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    out = joined.select(*[F.col(c) for c in df.columns],
                        *[prev[c].alias(f"previous_{c}") for c in cols])
    return out
