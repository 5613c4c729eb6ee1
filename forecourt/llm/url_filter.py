"""URL rules by host and path, and exact host lists as Bloom filter cascades.

A cascade answers whether a host is listed, without a join and without error
for every host of the corpus. Its first filter holds the listed hosts. The
second holds the unlisted hosts that the first lets through by mistake, the
third the listed hosts that the second lets through, and so on until no mistake
is left. A host is listed if an odd number of filters in turn know it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASHES = 7
_BITS_PER_KEY = 10


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, from a path prefix on."""

    host: str
    path: str
    verdict: str


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A to Z lower-cased) and ``path``; both are empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return pages.withColumns(
        {
            "host": F.translate(host, _UPPER, _LOWER),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def longest_rule(rules: list[UrlRule]) -> tuple[Column, Column]:
    """Name (host and path) and verdict of the longest rule that fits, else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _bits(key: str, level: int, size: int) -> Column:
    """The bits that stand for a key in a filter of ``size`` bits."""
    one, two = F.xxhash64(F.lit(2 * level), key), F.xxhash64(F.lit(2 * level + 1), key)
    return F.array(*(F.pmod(one + i * F.pmod(two, F.lit(1 << 31)), F.lit(size)) for i in range(_HASHES)))


def _filter_of(keys: DataFrame, level: int, size: int) -> np.ndarray:
    """A Bloom filter; the words of the filter are put together by Spark."""
    bit = F.explode(_bits("key", level, size)).alias("bit")
    words = keys.select(bit).groupBy(F.expr("bit div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
    )
    found = np.zeros(size // 64, dtype=np.int64)
    rows = words.toPandas()
    found[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return found


def _knowing(spark: SparkSession, key: str, levels: list[np.ndarray], first: int = 0) -> Column:
    """How many of the filters in turn know the key, until one does not."""
    shared = spark.sparkContext.broadcast(levels)

    @F.pandas_udf("int")
    def count(bits: pd.Series) -> pd.Series:
        places = np.array(bits.tolist(), dtype=np.int64).reshape(len(bits), len(shared.value), _HASHES)
        known = [
            ((words[at >> 6] >> (at & 63)) & 1).all(axis=1)
            for words, at in zip(shared.value, places.swapaxes(0, 1))
        ]
        return pd.Series(np.logical_and.accumulate(known).sum(axis=0).astype(np.int32))

    return count(F.concat(*(_bits(key, first + i, 64 * len(level)) for i, level in enumerate(levels))))


class ListTooLong(ValueError):
    """A list whose filters would take more memory than allowed."""


class Cascade:
    """Exact membership of the keys it was built over."""

    def __init__(self, spark: SparkSession, levels: list[np.ndarray]):
        self.spark, self.levels = spark, levels

    def contains(self, key: str) -> Column:
        """True where ``key`` is listed: an odd number of filters in turn know it."""
        return _knowing(self.spark, key, self.levels) % 2 == 1 if self.levels else F.lit(False)


def build_cascade(keys: DataFrame, max_bytes: int = 256 << 20) -> Cascade:
    """Cascade over ``keys``: ``key`` (distinct, not null) and ``listed``.

    ``keys`` must hold every key that will be asked for. The filters go to the
    driver and to every executor, about 10 bits for each listed key. A list that
    needs more than ``max_bytes`` raises ``ListTooLong`` before anything is gathered.
    """
    spark, levels = keys.sparkSession, []
    inside, outside = keys.where("listed"), keys.where("not listed")
    while count := inside.count():
        size = 64 * math.ceil((count * _BITS_PER_KEY + 64) / 64)
        if size > 8 * max_bytes:
            raise ListTooLong(f"a filter of {count} keys takes over {max_bytes} bytes")
        levels.append(_filter_of(inside, len(levels), size))
        mistaken = _knowing(spark, "key", levels[-1:], len(levels) - 1) == 1
        inside, outside = stored(outside.where(mistaken)), inside
    return Cascade(spark, levels)


def judge_urls(pages: DataFrame, rules: list[UrlRule], blocked_words: tuple[str, ...], url: str = "url", max_bytes: int = 256 << 20) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The longest rule that fits decides. Other pages are blocked if their host is
    listed: the list holds the corpus's hosts with one of ``blocked_words`` in a
    part of their name, worked out once for each host. A list whose filters need more
    than ``max_bytes`` is joined instead, with the same result. Null or malformed urls
    have an empty host and are allowed, unless a rule fits. Repeated rows are
    judged alike; columns of the added names are replaced.
    """
    judged = with_host_and_path(pages, url)
    name, verdict = longest_rule(rules)
    listed = F.col("key").rlike(r"(^|[.-])(" + "|".join(blocked_words) + r")([.-]|$)")
    hosts = stored(judged.select(F.col("host").alias("key")).distinct().withColumn("listed", listed))
    try:
        is_listed = build_cascade(hosts, max_bytes).contains("host")
    except ListTooLong:
        long_list = hosts.where("listed").select(F.col("key").alias("_listed_host"))
        judged = judged.drop("_listed_host").join(long_list, judged["host"] == long_list["_listed_host"], "left")
        is_listed = F.col("_listed_host").isNotNull()
    by_list = F.when(is_listed, "block").otherwise("allow")
    return judged.withColumns({"rule": name, "_ruled": verdict, "_listed": by_list}).withColumn(
        "verdict", F.coalesce("_ruled", "_listed")
    ).drop("_ruled", "_listed", "_listed_host")
