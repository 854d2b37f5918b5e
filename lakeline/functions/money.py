"""Money aggregates: exact decimal sums reported as doubles, and the mean derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_total(amount: Column) -> Column:
    """Sum as decimals (exact, order independent), then report as double; null if no value."""
    return F.sum(amount).cast("double")


def mean_amount(amount: Column) -> Column:
    """Exact total divided by the number of non-null amounts; null when there are none."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))
