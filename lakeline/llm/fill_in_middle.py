"""Fill-in-the-middle texts: a document is cut in three, and its middle is moved to the end.

Cuts are drawn in characters, but texts are stored as UTF-8.  A batch therefore keeps a sparse index:
the position of every character of more than one byte, and how many bytes such characters have added
up to there.  A binary search in it turns characters into bytes and back.  Between two entries one
character is one byte, so English text needs almost no entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.config import ship_package
from lakeline.llm.text import slices

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


class LongCharacters:
    """The characters of more than one byte in UTF-8 ``data``."""

    def __init__(self, data: np.ndarray):
        self.byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte]
        self.added = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.character = self.byte - self.added[:-1]

    def to_characters(self, byte: np.ndarray) -> np.ndarray:
        """How many characters end before each byte position."""
        return byte - self.added[np.searchsorted(self.byte, byte)]

    def to_bytes(self, character: np.ndarray) -> np.ndarray:
        """The byte position at which each character begins."""
        return character + self.added[np.searchsorted(self.character, character)]


def rearrange(texts: list[bytes], draws: np.ndarray, rate: int, suffix_first: int,
              markers: tuple[str, ...]) -> tuple[np.ndarray, list[str], list[int | None], list[int | None], list[bytes]]:
    """Length, form, prefix length, middle length (all in characters) and new text of each text.

    ``draws`` has four random numbers for each text: two for the cuts, one for whether the text is
    cut at all, one for the order of its parts.
    """
    ends = np.cumsum([0, *map(len, texts)])
    index = LongCharacters(np.frombuffer(b"".join(texts), np.uint8))
    first = index.to_characters(ends)
    length = np.diff(first)
    cuts = np.sort(draws[:, :2] % (length + 1)[:, None], axis=1)
    at = index.to_bytes(first[:-1, None] + cuts) - ends[:-1, None]
    before_prefix, before_suffix, before_middle = marks = [m.encode() for m in markers]
    forms, prefixes, middles, outputs = [], [], [], []
    for text, (a, b), (low, high), (cut, order) in zip(texts, at.tolist(), cuts.tolist(), (draws[:, 2:] % 100).tolist(), strict=True):
        if not text or cut >= rate or any(m in text for m in marks):
            forms.append("plain")
            prefixes.append(None)
            middles.append(None)
            outputs.append(text)
            continue
        prefix, suffix = before_prefix + text[:a], before_suffix + text[b:]
        forms.append("spm" if order < suffix_first else "psm")
        prefixes.append(low)
        middles.append(high - low)
        outputs.append((suffix + prefix if order < suffix_first else prefix + suffix) + before_middle + text[a:b])
    return length, forms, prefixes, middles, outputs


def fill_in_middle(docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1, markers: tuple[str, ...] = MARKERS,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n (characters), form, prefix_chars, middle_chars, output.

    ``rate`` percent of the texts are rearranged: ``suffix_first`` percent of these as suffix, prefix,
    middle (form ``spm``), the others as prefix, suffix, middle (``psm``).  The rest stay as they are
    (``plain``), and so do empty or null texts and texts that hold a marker.  All draws come from a
    hash of ``seed`` and the key, so a repeated run or task gives the same texts; rows with one key
    share their draws, and a null key counts as an empty one.  Other columns are not carried, so they
    may have any name.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            drawn = np.column_stack([batch.column(f"draw{i}").to_numpy(zero_copy_only=False) for i in range(4)])
            length, forms, prefixes, middles, outputs = rearrange(texts, drawn, rate, suffix_first, markers)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(length), pa.array(forms), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()),
                 pa.array(outputs, pa.binary())], ["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"), digest.alias("digest")).select("key", "text", *draws)
    return (rows.mapInArrow(run, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
            .withColumn("output", F.col("output").cast("string")).withColumnRenamed("key", key))


def original_text(output: Column, form: Column, markers: tuple[str, ...] = MARKERS) -> Column:
    """The text that was rearranged; exact, because such a text holds no marker itself."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle_digests(docs: DataFrame) -> DataFrame:
    """The rows of :func:`fill_in_middle` with digests of the output, and of the text restored from it."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
