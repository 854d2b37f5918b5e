"""Pick one row per key by an ordering, as an aggregation rather than a window.

``max(struct(order..., payload...))`` is evaluated with partial (map-side) aggregation, so a hot
key is reduced to one candidate per map task before the shuffle.  A ``row_number`` window would
instead send every row of the hot key to a single task.  Struct comparison puts nulls lowest, which
is the tie rule the reports use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   count_as: str | None = None, count_distinct_rows_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (nulls lowest).

    Remaining columns break any leftover tie, so the choice is deterministic.  ``count_as`` adds the
    number of rows of the key.  ``count_distinct_rows_as`` adds the number of distinct rows.
    """
    keys = list(keys)
    named = [c for c in order if isinstance(c, str)]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Order columns that are plain columns travel once, under their own name.
    order_fields = [col.alias(c if isinstance(c, str) else f"_o{i}") for i, (c, col) in enumerate(zip(order, order_cols))]
    payload = [c for c in df.columns if c not in keys and c not in named]
    order_struct = F.struct(*order_fields, *[F.col(c) for c in payload])
    aggs = [F.max(order_struct).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    if count_distinct_rows_as:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias(count_distinct_rows_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in df.columns
                                       if c not in keys]
    if count_as:
        cols.append(F.col(count_as))
    if count_distinct_rows_as:
        cols.append(F.col(count_distinct_rows_as))
    return out.select(*cols)
