"""URL filtering: allow and block rules, then a list of blocked URLs behind a blocked Bloom filter.

The filter is a table of 64-bit blocks.  A URL sets, or must find set, a few bits of one block.  It
has a fixed number of blocks, so it may be broadcast whatever the length of the list; a longer list
only lets more URLs through to the exact join, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 4
#: Blocks of the filter: 2^16 rows of 16 bytes, about 1 MB when broadcast.
BLOCKS = 1 << 16

#: Words between hyphens or dots of a host that mark sites of these trades.
SPAM_HOST_WORDS = {
    "gambling": ["bet", "bets", "betting", "bingo", "casino", "casinos", "gambling", "jackpot", "lottery", "poker", "roulette", "slot", "slots", "wager"],
    "medicines": ["cialis", "diet", "pharmacy", "pill", "pills", "steroids", "viagra", "weightloss"],
    "advertising": ["ad", "ads", "adserver", "banner", "banners", "clicks", "popup", "popups", "tracker", "trackers"],
    "spam": ["backlinks", "giveaway", "linkfarm", "prizes", "spam", "warez"],
    "loans": ["cash", "forex", "loan", "loans", "payday"],
    "adult": ["adult", "cams", "escort", "escorts", "porn", "sex", "xxx"],
}


@dataclass(frozen=True)
class Rule:
    """``host`` covers its subdomains; ``path`` is a prefix."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def fold_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(fold_ascii(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """Host without a leading ``www.`` or ``m.``, and path without a trailing slash, index page or ``.html``."""
    return F.concat(F.regexp_replace(host, r"\A(www|m)\.", ""), F.regexp_replace(path, r"(/index)?\.html?\z|/+\z", ""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct (length, rule, verdict), or null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def _place(url: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a URL and the bits that it sets there."""
    bits = F.xxhash64(url, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(bits, 6 * i).bitwiseAND(63).cast("int")))
    return F.pmod(F.xxhash64(url), F.lit(blocks)), mask


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule] | None = None, url: str = "url",
               key: str = "page_id", blocks: int = BLOCKS) -> DataFrame:
    """One row per page: key, host, path, rule, verdict (allow or block), listed.

    The longest fitting rule decides.  Without one, a URL whose canonical form is in ``listed``
    (column ``canonical``; repeats and nulls allowed) is blocked and any other allowed.  A null URL
    or one without ``://`` has an empty host and path and is allowed.
    """
    rows = pages.select(F.col(key).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = (rows.withColumn("found", rule_for(F.col("host"), F.col("path"), RULES if rules is None else rules))
            .withColumn("canonical", canonical(F.col("host"), F.col("path"))))
    listed = listed.select("canonical").where("canonical <> ''").distinct()
    block, mask = _place(F.col("canonical"), blocks)
    table = listed.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("set"))
    rows = (rows.withColumns({"block": block, "mask": mask}).join(F.broadcast(table), "block", "left")
            .withColumn("maybe", F.coalesce(F.col("set").bitwiseAND(F.col("mask")) == F.col("mask"), F.lit(False))))
    hits = rows.where("maybe").join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
    judged = hits.select("page_id", "host", "path", "found", F.coalesce("listed", F.lit(False)).alias("listed")).unionByName(
        rows.where("NOT maybe").select("page_id", "host", "path", "found", F.lit(False).alias("listed")))
    return judged.select(
        F.col("page_id").alias(key), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")


def spam_urls(pages: DataFrame, url: str = "url", words: Iterable[str] | None = None) -> DataFrame:
    """Canonical URLs of pages on hosts named after a spam trade, as a list to block.

    ``words`` replaces the words that mark such hosts; none of them gives an empty list.
    """
    words = [w for trade in SPAM_HOST_WORDS.values() for w in trade] if words is None else list(words)
    host = host_of(F.col(url))
    marks = F.array(*map(F.lit, words)).cast("array<string>")
    return (pages.where(F.arrays_overlap(F.split(host, "[.-]"), marks))
            .select(canonical(host, path_of(F.col(url))).alias("canonical")).distinct())


def listed_urls(urls: DataFrame, url: str = "url") -> DataFrame:
    """A user's own list of URLs in the form that :func:`judge_urls` compares; entries without ``://`` are left out."""
    host = host_of(F.col(url))
    return urls.select(canonical(host, path_of(F.col(url))).alias("canonical")).where("canonical <> ''").distinct()
