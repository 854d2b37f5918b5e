"""Exact-copy removal with copy counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_copies(df: DataFrame, columns: Sequence[str] | None = None, count_as: str = "n_copies") -> DataFrame:
    """One row per distinct row over ``columns`` (all by default), nulls equal, with its count.

    A grouping aggregate: copies collapse in the map-side partial aggregation, so a file loaded
    twice costs one shuffled row per map task, not two.
    """
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_as))
