"""Listings that pair every row of one side with every row of a small side.

Some station datasets are, by definition, all pairs of two populations (every
employee with every team task, every employee with every module). They are
built as a replicated equi-join: the small side is replicated over ``B``
hash buckets and each row of the large side joins the copy of its bucket.
The work spreads over ``B`` tasks whatever the planner chooses (broadcast
hash join when the small side is under the broadcast threshold, sort-merge
otherwise), and no single key ever holds the whole product.

Scalars (one-row global aggregates) are attached with a broadcast join of
that single row; its size is one row by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replicated_pairs(large: DataFrame, small: DataFrame, buckets: int | None = None) -> DataFrame:
    """All (large row, small row) pairs as an equi-join on a bucket key."""
    b = buckets or int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = "_pair_bucket"
    copies = small.withColumn(key, F.explode(F.sequence(F.lit(0), F.lit(b - 1))))
    keyed = large.withColumn(key, F.pmod(F.xxhash64(*large.columns), F.lit(b)).cast("int"))
    return keyed.join(copies, key).drop(key)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row global aggregate to every row of ``df``."""
    key = "_scalar_key"
    return df.withColumn(key, F.lit(0)).join(
        F.broadcast(one_row.withColumn(key, F.lit(0))), key
    ).drop(key)
