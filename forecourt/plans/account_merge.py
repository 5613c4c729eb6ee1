"""Merging accounts of one person: one account is kept and gets all records.

Accounts are one person's if their emails differ in letter case and outer spaces
only. Records are made from the accounts as they were, and then moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.fold import latest_per_key
from forecourt.plans import intake
from forecourt.session import scratch_path
from forecourt.sources.tables import StationTables

#: Columns that name an account, by table; the first is the one records are counted by.
OWNERS = {
    "tasks": ("responsible_user_id", "created_by"), "losses": ("user_id",), "task_completions": ("user_id",),
    "attendance_records": ("user_id",), "training_progress": ("user_id",), "training_certificates": ("user_id",),
}
#: Of the records that come to share a key only the latest stays: key and order.
_LATEST = {
    "task_completions": (("task_id", "user_id", "completion_date"), ("completed_at", "event_id")),
    "training_progress": (("user_id", "module_id"), ("updated_at", "score")),
    "training_certificates": (("user_id", "module_id"), ("validated_at", "score")),
}


def merged_ids(users: DataFrame) -> DataFrame:
    """``removed_id, kept_id``: every account that goes into another one.

    The smallest id of the active accounts is kept, or of all if none is active.
    Accounts without email are nobody's duplicate.
    """
    keyed = users.select("id", "active", F.lower(F.trim("email")).alias("_key")).where("_key <> ''")
    kept = keyed.groupBy("_key").agg(
        F.coalesce(F.min(F.when(F.col("active") == 1, F.col("id"))), F.min("id")).alias("kept_id"),
        F.count("*").alias("_accounts"),
    ).where("_accounts > 1")
    return keyed.join(kept, "_key").where("id <> kept_id").select(F.col("id").alias("removed_id"), "kept_id")


def merge_accounts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``users`` without the removed accounts, and the tables of ``OWNERS`` with the
    kept ids. Merged tables come out as they went in."""
    ids = merged_ids(tables["users"])
    gone = ids.select(F.col("removed_id").alias("id"))
    merged = {"users": tables["users"].join(gone, "id", "left_anti").select(*tables["users"].columns)}
    for name, owners in OWNERS.items():
        rows = tables[name]
        for owner in owners:
            moved = ids.select(F.col("removed_id").alias("_removed"), F.col("kept_id").alias("_kept"))
            rows = rows.join(moved, rows[owner] == moved["_removed"], "left").withColumn(
                owner, F.coalesce("_kept", owner)
            ).drop("_removed", "_kept")
        if name in _LATEST:
            keys, order = _LATEST[name]
            rows = latest_per_key(rows, keys, order, rows.columns)
        merged[name] = rows.select(*tables[name].columns)
    return merged


def account_tables(t: StationTables) -> dict[str, DataFrame]:
    """The accounts and all that belongs to them, from the stored tables and the feeds."""
    graded = intake.grade_attempts(t.quiz_attempts, t.training_quizzes)
    return {
        "users": t.users, "tasks": t.tasks, "losses": t.losses,
        "task_completions": intake.completions_table(t.completion_events, t.tasks, t.users),
        "attendance_records": intake.attendance_records(t.clock_events, t.users),
        "training_progress": intake.progress_from_graded(graded),
        "training_certificates": intake.certificates_from_graded(graded),
    }


def write_merged_accounts(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Merge, write each table to a new folder under ``out_dir`` and read it back."""
    written = {}
    for name, rows in merge_accounts(tables).items():
        rows.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        written[name] = rows.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/{name}")
    return written


def merge_summary(ids: DataFrame, merged: dict[str, DataFrame]) -> DataFrame:
    """For each account that took in others: their ids, and its records of each kind."""
    found = ids.groupBy("kept_id").agg(F.sort_array(F.collect_list("removed_id")).alias("removed_ids"))
    kept = found.select("kept_id")
    counted = reduce(DataFrame.unionByName, [
        merged[name].select(F.col(owners[0]).alias("kept_id"), F.lit(name).alias("_table")) for name, owners in OWNERS.items()
    ])
    counts = counted.join(kept, "kept_id", "left_semi").groupBy("kept_id").agg(
        *[F.count_if(F.col("_table") == name).alias(name) for name in OWNERS]
    )
    number = lambda name, alias: F.coalesce(name, F.lit(0)).cast("bigint").alias(alias)
    return found.join(counts, "kept_id", "left").select(
        "kept_id", "removed_ids", number("tasks", "tasks"), number("losses", "losses"),
        number("task_completions", "completions"), number("attendance_records", "attendance"),
        number("training_progress", "progress"), number("training_certificates", "certificates"),
    )


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accounts that share an email, write all tables and report who got what."""
    t = StationTables(spark, data_dir)
    merged = write_merged_accounts(account_tables(t), scratch_path(spark, "accounts"))
    return merge_summary(merged_ids(t.users), merged)


MERGE_DUPLICATE_ACCOUNTS_SQL = f"""
WITH k AS (SELECT id, active, lower(trim(email)) AS email_key FROM users WHERE trim(email) <> ''),
g AS (SELECT email_key, coalesce(min(id) FILTER (active = 1), min(id)) AS kept_id
      FROM k GROUP BY 1 HAVING count(*) > 1),
m AS (SELECT k.id, g.kept_id FROM k JOIN g USING (email_key))
SELECT kept_id, list_sort(list(id) FILTER (id <> kept_id)) AS removed_ids,
  (SELECT count(*) FROM tasks r JOIN m n ON n.id = r.responsible_user_id WHERE n.kept_id = m.kept_id) AS tasks,
  (SELECT count(*) FROM losses r JOIN m n ON n.id = r.user_id WHERE n.kept_id = m.kept_id) AS losses,
  (SELECT count(DISTINCT (r.task_id, r.completion_date)) FROM ({intake.APPLY_TASK_COMPLETIONS_SQL}) r
   JOIN m n ON n.id = r.user_id WHERE n.kept_id = m.kept_id) AS completions,
  (SELECT count(*) FROM ({intake.ATTENDANCE_OK_SQL}) r JOIN m n ON n.id = r.user_id WHERE n.kept_id = m.kept_id) AS attendance,
  (SELECT count(DISTINCT r.module_id) FROM ({intake.APPLY_QUIZ_ATTEMPTS_SQL}) r
   JOIN m n ON n.id = r.user_id WHERE n.kept_id = m.kept_id) AS progress,
  (SELECT count(DISTINCT r.module_id) FROM ({intake.AWARD_CERTIFICATES_SQL}) r
   JOIN m n ON n.id = r.user_id WHERE n.kept_id = m.kept_id) AS certificates
FROM m GROUP BY kept_id
"""
