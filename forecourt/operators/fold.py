"""Keyed folds: keep the latest row per key, drop exact copies.

``latest_per_key`` is a ``max`` over a struct whose leading fields are the
ordering columns. It is an ordinary aggregate, so Spark combines map-side
(partial aggregation) before the shuffle: a hot key that holds a large share
of the rows costs one partial row per input partition, never one task
holding the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Ties on ``order`` must be broken by a unique column placed last in
    ``order`` (for instance an event id); the output has ``keys`` then the
    ``order`` and ``payload`` columns.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    fields = [c for c in fields if c not in keys]
    latest = F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in fields]
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    fields = list(dict.fromkeys([*order, *payload]))
    fields = [c for c in fields if c not in keys]
    first = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    return df.groupBy(*keys).agg(first).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in fields]
    )


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` where rows sharing the key are exact copies.

    A hash aggregate with map-side combine: a key repeated many times is
    reduced in each input partition before the shuffle.
    """
    return df.dropDuplicates([key])
