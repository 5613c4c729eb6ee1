"""Generic operators on hand-made rows: a hot group, nulls, empty scopes."""

from __future__ import annotations

from pyspark.sql import functions as F

from forecourt.operators import fold, quality, sequence


def test_hot_group_is_spread_and_numbered_densely(spark):
    hot = spark.range(0, 20000).select(F.lit("hot").alias("g"), F.col("id").alias("k"))
    cold = spark.range(0, 300).select(
        F.concat(F.lit("c"), (F.col("id") % 3).cast("string")).alias("g"), F.col("id").alias("k")
    )
    df = hot.unionByName(cold)
    ranged = sequence._ranged(df, ["g"], ["k"])
    parts = ranged.where("g = 'hot'").select("_seq_part").distinct().count()
    assert parts > 1
    numbered = sequence.sequence_within(df, ["g"], ["k"]).collect()
    by_group = {}
    for r in numbered:
        by_group.setdefault(r["g"], []).append((r["k"], r["seq"]))
    for rows in by_group.values():
        rows.sort()
        assert [s for _, s in rows] == list(range(1, len(rows) + 1))
    sums = sequence.running_sum_within(
        df.withColumn("v", F.lit(2)), ["g"], ["k"], "v", "run", inclusive=False
    ).where("g = 'hot' AND k = 19999").first()
    assert sums["run"] == 2 * 19999


def test_latest_per_key_with_hot_key_and_ties(spark):
    rows = [(1, 5, 10, "a"), (1, 5, 11, "b"), (1, 4, 99, "c"), (2, None, 1, "d"), (2, 1, 0, "e")]
    rows += [(3, i % 50, i, f"x{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "k int, t int, id int, p string")
    got = {r["k"]: (r["t"], r["id"], r["p"]) for r in fold.latest_per_key(df, ["k"], ["t", "id"], ["p"]).collect()}
    expected = {}
    for k, t, i, p in rows:
        key = (t is not None, t if t is not None else 0, i)
        if k not in expected or key > expected[k][0]:
            expected[k] = (key, (t, i, p))
    assert got == {k: v for k, (_, v) in expected.items()}


def test_unique_values_are_counted_in_all_partitions(spark):
    rows = spark.range(0, 2000).select((F.col("id") % 1999).alias("k"), F.lit(None).cast("string").alias("empty"))
    found = quality.duplicate_values([(rows, "t", "k"), (rows, "t", "empty"), (rows.limit(5), "u", "k")])
    assert [tuple(r) for r in found.collect()] == [("t", "k", "0", 2)]
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
