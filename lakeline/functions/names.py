"""Names as people type them: white space at the ends, accents and case."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.config import ship_package

WHITE_SPACE = " \t\r\n\x0b\x0c"


def _composed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield rows.assign(clean=rows["clean"].map(lambda text: unicodedata.normalize("NFC", text)))


def clean_forms(texts: DataFrame, column: str) -> DataFrame:
    """The distinct non-null texts of ``column`` (copies counted in ``n_rows``) with two standard forms.

    ``clean`` has no white space at its ends and its accents composed (Unicode NFC); ``folded`` is that
    in lower case.  Spark has no function for composing accents, so texts that are not plain ASCII pass
    through Python, each distinct one once.
    """
    ship_package(texts.sparkSession)
    forms = (texts.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n_rows"))
             .withColumn("clean", F.btrim(F.col(column), F.lit(WHITE_SPACE))))
    ascii_only = F.octet_length("clean") == F.length("clean")
    composed = forms.where(~ascii_only).mapInPandas(_composed, forms.schema)
    return forms.where(ascii_only).unionByName(composed).withColumn("folded", F.lower("clean"))
