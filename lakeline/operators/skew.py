"""Equi-joins that stay balanced when one key holds a large share of the rows.

Keys that hold at least ``fraction`` of the left rows are found with one aggregation; there are at
most ``1 / fraction`` of them, so that key list is small by construction and is broadcast.  Rows
of hot keys are spread over ``buckets`` tasks by a salt (a hash of the row, so retries reproduce
it), and the right-hand rows of those keys are replicated once per bucket.  All other keys take
the ordinary shuffle join.  No row is dropped or capped: the two parts are disjoint and together
give exactly the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, fraction: float = 0.01) -> DataFrame:
    """Non-null keys holding at least ``fraction`` of the rows of ``df`` (at most 1/fraction keys).

    The row total is a scalar subquery of the same plan, so no separate job or driver round trip
    is needed to find the threshold.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(2), F.lit(fraction) * total)
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= threshold).select(key))


def skew_aware_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
                    fraction: float = 0.01, buckets: int = 64) -> DataFrame:
    """``left.join(right, key, how)`` with hot left keys salted.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``: joins whose result rows each come
    from one left row, so salting the left side and replicating the right side is exact.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("skew_aware_join supports inner, left, left_semi and left_anti joins")
    hot = F.broadcast(hot_keys(left, key, fraction))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets)).cast("int")
    left_hot = left.join(hot, key, "left_semi").withColumn("_salt", salt)
    right_hot = (right.join(hot, key, "left_semi")
                 .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))
    cold = left.join(hot, key, "left_anti").join(right.join(hot, key, "left_anti"), key, how)
    warm = left_hot.join(right_hot, [key, "_salt"], how).drop("_salt")
    return cold.unionByName(warm)
