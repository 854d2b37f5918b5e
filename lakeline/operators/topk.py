"""Ordered limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as ``TakeOrderedAndProject``.

    Each task keeps only its own best ``k`` rows, so nothing but ``k`` rows per task reaches the
    final merge.  Callers add tie-break keys so that the cut is deterministic.
    """
    return df.orderBy(*order).limit(k)
