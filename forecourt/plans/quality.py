"""Data quality of the station tables: row rules, unique keys, references,
and the cascade of a purge of closed accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import iso_day
from forecourt.operators.quality import (
    duplicate_values,
    orphans,
    rule_violations,
    split_by_rules,
)
from forecourt.plans.intake import (
    APPLY_QUIZ_ATTEMPTS_SQL,
    APPLY_TASK_COMPLETIONS_SQL,
    ATTENDANCE_OK_SQL,
    AWARD_CERTIFICATES_SQL,
    attendance_records,
    completions_table,
    training_certificates,
    training_progress,
)
from forecourt.plans.sqlparts import iso_day as iso_day_sql
from forecourt.sources.tables import StationTables
from forecourt.vocabulary import QUIZ_OPTIONS, ROLES


def station_rules(t: StationTables) -> list[tuple[str, DataFrame, str, dict[str, Column]]]:
    """(table name, table, id column, {rule: condition that must hold})."""
    role_ok = {"role": F.col("role").isin(*ROLES)}
    return [
        ("users", t.users, "id", role_ok),
        ("products", t.products, "id", {"unit_price": F.col("unit_price") >= 0}),
        (
            "losses",
            t.losses,
            "id",
            {
                "quantity": F.col("quantity") > 0,
                "value": F.col("value") >= 0,
                "loss_date": iso_day("loss_date").isNotNull(),
            },
        ),
        ("training_quizzes", t.training_quizzes, "id",
         {"correct_option": F.col("correct_option").isin(*QUIZ_OPTIONS)}),
        ("user_changes", t.user_changes, "change_id", role_ok),
        ("product_changes", t.product_changes, "change_id",
         {"unit_price": F.col("unit_price") >= 0}),
    ]


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (table, row id, rule) broken; one narrow pass per table."""
    t = StationTables(spark, data_dir)
    parts = [rule_violations(df, name, key, rules) for name, df, key, rules in station_rules(t)]
    return reduce(DataFrame.unionByName, parts)


def split_tables(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Each checked table split into passing rows and a quarantine with reasons."""
    t = StationTables(spark, data_dir)
    return {name: split_by_rules(df, rules) for name, df, _, rules in station_rules(t)}


CHECK_VIOLATIONS_SQL = f"""
SELECT 'users' AS table_name, id AS row_id, 'role' AS rule FROM users
  WHERE coalesce(role IN ('employe', 'manager', 'admin'), false) = false
UNION ALL SELECT 'products', id, 'unit_price' FROM products WHERE coalesce(unit_price >= 0, false) = false
UNION ALL SELECT 'losses', id, 'quantity' FROM losses WHERE coalesce(quantity > 0, false) = false
UNION ALL SELECT 'losses', id, 'value' FROM losses WHERE coalesce(value >= 0, false) = false
UNION ALL SELECT 'losses', id, 'loss_date' FROM losses WHERE {iso_day_sql('loss_date')} IS NULL
UNION ALL SELECT 'training_quizzes', id, 'correct_option' FROM training_quizzes
  WHERE coalesce(correct_option IN ('A', 'B', 'C'), false) = false
UNION ALL SELECT 'user_changes', change_id, 'role' FROM user_changes
  WHERE coalesce(role IN ('employe', 'manager', 'admin'), false) = false
UNION ALL SELECT 'product_changes', change_id, 'unit_price' FROM product_changes
  WHERE coalesce(unit_price >= 0, false) = false
"""

UNIQUE_KEYS = (
    ("users", "id"), ("users", "email"), ("products", "id"), ("products", "name"),
    ("tasks", "id"), ("losses", "id"), ("training_modules", "id"), ("training_modules", "title"),
    ("training_quizzes", "id"), ("loss_declarations", "decl_id"), ("clock_events", "event_id"),
    ("completion_events", "event_id"), ("quiz_attempts", "attempt_id"),
    ("user_changes", "change_id"), ("product_changes", "change_id"),
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values held by more than one row in keys that must be unique."""
    t = StationTables(spark, data_dir)
    return duplicate_values((t[table], table, column) for table, column in UNIQUE_KEYS)


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {table} WHERE {column} IS NOT NULL "
    f"GROUP BY {column} HAVING count(*) > 1"
    for table, column in UNIQUE_KEYS
)

REFERENCES = (
    ("tasks", "id", "responsible_user_id", "users"),
    ("tasks", "id", "created_by", "users"),
    ("losses", "id", "user_id", "users"),
    ("completion_events", "event_id", "user_id", "users"),
    ("clock_events", "event_id", "user_id", "users"),
    ("quiz_attempts", "attempt_id", "user_id", "users"),
    ("losses", "id", "product_id", "products"),
    ("completion_events", "event_id", "task_id", "tasks"),
    ("quiz_attempts", "attempt_id", "module_id", "training_modules"),
    ("training_quizzes", "id", "module_id", "training_modules"),
)


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """References whose target row does not exist (null references pass)."""
    t = StationTables(spark, data_dir)
    parts = [
        orphans(t[child], f"{child}.{fk}", row_id, fk, t[parent], "id")
        for child, row_id, fk, parent in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


FK_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{child}.{fk}' AS reference, c.{row_id} AS row_id, c.{fk} AS missing_id "
    f"FROM {child} c WHERE c.{fk} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.id = c.{fk})"
    for child, row_id, fk, parent in REFERENCES
)


def purge_closed_accounts(t: StationTables) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Dependent tables before and after removing rows of closed accounts.

    Returns {table: (rows before, rows kept)}; losses are never removed.
    """
    closed = t.users.where(F.col("active") == 0).select(F.col("id").alias("_closed"))
    dependents = {
        "completions": completions_table(t.completion_events, t.tasks, t.users),
        "attendance": attendance_records(t.clock_events, t.users),
        "progress": training_progress(t.quiz_attempts, t.training_quizzes),
        "certificates": training_certificates(t.quiz_attempts, t.training_quizzes),
    }
    out = {}
    for name, df in dependents.items():
        kept = df.join(closed, df["user_id"] == closed["_closed"], "left_anti")
        out[name] = (df, kept)
    out["losses"] = (t.losses, t.losses)
    return out


def cascade_delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each dependent table loses when closed accounts are purged."""
    t = StationTables(spark, data_dir)
    closed = t.users.where(F.col("active") == 0).select(F.col("id").alias("_closed"))
    parts = []
    for name, (before, _kept) in purge_closed_accounts(t).items():
        flagged = before.join(closed, before["user_id"] == closed["_closed"], "left")
        hit = F.col("_closed").isNotNull()
        removed = F.lit(0) if name == "losses" else F.count(F.when(hit, 1))
        orphaned = F.count(F.when(hit, 1)) if name == "losses" else F.lit(0)
        parts.append(
            flagged.agg(
                F.count(F.lit(1)).alias("rows_before"),
                removed.cast("bigint").alias("rows_removed"),
                orphaned.cast("bigint").alias("rows_orphaned"),
            ).select(F.lit(name).alias("table_name"), "rows_before", "rows_removed", "rows_orphaned")
        )
    return reduce(DataFrame.unionByName, parts)


def write_purged_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the remaining accounts and each purged dependent table under ``out_dir/<table>``."""
    t = StationTables(spark, data_dir)
    remaining = t.users.where(~F.coalesce(F.col("active") == 0, F.lit(False)))
    remaining.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/users")
    for name, (_before, kept) in purge_closed_accounts(t).items():
        kept.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")


def _cascade_part(name: str, source: str, losses: bool = False) -> str:
    hit = "u.id IS NOT NULL"
    removed = "0" if losses else f"count(CASE WHEN {hit} THEN 1 END)"
    orphaned = f"count(CASE WHEN {hit} THEN 1 END)" if losses else "0"
    return (
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_before, "
        f"CAST({removed} AS BIGINT) AS rows_removed, CAST({orphaned} AS BIGINT) AS rows_orphaned "
        f"FROM ({source}) s LEFT JOIN users u ON u.id = s.user_id AND u.active = 0"
    )


CASCADE_DELETE_USERS_SQL = "\nUNION ALL\n".join(
    [
        _cascade_part("completions", APPLY_TASK_COMPLETIONS_SQL),
        _cascade_part("attendance", ATTENDANCE_OK_SQL),
        _cascade_part("progress", APPLY_QUIZ_ATTEMPTS_SQL),
        _cascade_part("certificates", AWARD_CERTIFICATES_SQL),
        _cascade_part("losses", "SELECT * FROM losses", losses=True),
    ]
)
