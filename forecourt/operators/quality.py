"""Data-quality operators: row rules, duplicate keys, orphan references."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of the rules a row breaks (a null condition breaks)."""
    return F.array_compact(
        F.array(
            *[
                F.when(~F.coalesce(cond, F.lit(False)), F.lit(name))
                for name, cond in rules.items()
            ]
        )
    )


def split_by_rules(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantined rows with a ``reasons`` array)."""
    tagged = df.withColumn("reasons", broken_rules(rules))
    ok = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return ok, bad


def rule_violations(
    df: DataFrame, table_name: str, id_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    """One row per (table_name, row_id, rule) broken; a narrow, shuffle-free pass."""
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(id_col).cast("bigint").alias("row_id"),
        F.explode(broken_rules(rules)).alias("rule"),
    )


def duplicate_values(keys: Iterable[tuple[DataFrame, str, str]]) -> DataFrame:
    """Values held by more than one row (nulls ignored) in columns that should be unique.

    ``keys`` gives tables, their names and a column of each. Most values occur once, so
    counting takes memory for nearly every row. All values are therefore dealt out over
    a fixed number of partitions, which aren't merged however well the values compress.
    """
    parts = [
        df.where(F.col(column).isNotNull()).select(
            F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
        )
        for df, table_name, column in keys
    ]
    values = reduce(DataFrame.unionByName, parts)
    count = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        values.repartition(count, *values.columns).groupBy(*values.columns)
        .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    )


def orphans(
    child: DataFrame,
    reference: str,
    row_id_col: str,
    fk_col: str,
    parent: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Rows of ``child`` whose non-null ``fk_col`` has no parent row.

    A left-anti join; exact repeats of a child row are reported once.
    """
    refs = child.select(
        F.col(row_id_col).cast("bigint").alias("row_id"),
        F.col(fk_col).cast("bigint").alias("missing_id"),
    ).where(F.col("missing_id").isNotNull())
    keys = parent.select(F.col(parent_key).cast("bigint").alias("_parent"))
    missing = refs.join(keys, refs["missing_id"] == keys["_parent"], "left_anti")
    return missing.dropDuplicates(["row_id", "missing_id"]).select(
        F.lit(reference).alias("reference"), "row_id", "missing_id"
    )
