"""Journal of accepted edits: which column of a row changed, when, from what to what.

A row's history is its stored state and the accepted edits in order. Each edit is
compared with the state just before it, which is carried over sorted blocks, so a
row with very many edits is spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from forecourt.operators.sequence import carry_last
from forecourt.plans.accounts import USER_VALUES, decide_user_changes
from forecourt.plans.catalogue import PRODUCT_VALUES, decide_product_changes
from forecourt.plans.tasks import TASK_VALUES, decide_task_changes
from forecourt.plans.training import MODULE_VALUES, decide_module_changes
from forecourt.sources.tables import StationTables


def value_text(column: str, kind: str) -> Column:
    """A value as plain text, decimals without needless zeros ('3', '1.85')."""
    if kind != "double":
        return F.col(column).cast("string")
    fixed = F.col(column).try_cast(DecimalType(38, 15)).cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), "[.]$", "")


def changed_columns(table_name: str, stored: DataFrame, edits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per edit and column whose value differs from the one before.

    ``stored`` has ``id`` and ``columns``; ``edits``, the accepted ones, have
    ``row_id, change_id, changed_at`` and ``columns``. Edits that create a row
    have nothing before them and give no row.
    """
    kinds = dict(stored.dtypes)
    values = F.struct(*[value_text(c, kinds[c]).alias(c) for c in columns]).alias("_values")
    edited = edits.select("row_id", "change_id", "changed_at", values)
    before = stored.join(edited.select(F.col("row_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("row_id"), F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"), values,
    )
    order = [F.col("changed_at").asc_nulls_first(), F.col("change_id").asc_nulls_first()]
    history = carry_last(before.unionByName(edited), ["row_id"], order, "_values", "_before", inclusive=False)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_before.{c}").alias("old_value"), F.col(f"_values.{c}").alias("new_value"))
        for c in columns
    ])
    return (
        history.where(F.col("change_id").isNotNull() & F.col("_before").isNotNull())
        .select(F.lit(table_name).alias("table_name"), "change_id", "row_id", F.inline(pairs), "changed_at")
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def change_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted edits of accounts, products, tasks and training modules, column by column."""
    t = StationTables(spark, data_dir)
    modules = decide_module_changes(t.training_modules, t.module_changes)
    feeds = {
        "users": (t.users, decide_user_changes(t.users, t.user_changes), "user_id", USER_VALUES),
        "products": (t.products, decide_product_changes(t.products, t.product_changes), "product_id", PRODUCT_VALUES),
        "tasks": (t.tasks, decide_task_changes(t.tasks, t.users, t.task_changes), "task_id", TASK_VALUES),
        "training_modules": (
            t.training_modules,
            modules.select("status", "change_id", "changed_at", "_target", *[F.col(f"_new_{c}").alias(c) for c in MODULE_VALUES]),
            "_target", MODULE_VALUES,
        ),
    }
    return reduce(DataFrame.unionByName, [
        changed_columns(name, stored, decided.where("status = 'ok'").withColumn("row_id", F.col(key)), columns)
        for name, (stored, decided, key, columns) in feeds.items()
    ])
