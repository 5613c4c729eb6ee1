"""Display orders of the station listings.

Each order ends with a unique column so that it is total (two rows never
tie), which keeps printed listings and exports stable across runs. Sorting
is Spark's distributed range-partitioned sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_tasks(tasks: DataFrame, id_col: str = "task_id") -> DataFrame:
    """Tasks by due time text, then id (completer last for fan-out rows)."""
    cols = [F.col("due_time").asc_nulls_first(), F.col(id_col)]
    if "completion_user_id" in tasks.columns:
        cols.append(F.col("completion_user_id").asc_nulls_first())
    return tasks.orderBy(*cols)


def newest_attendance_first() -> list[Column]:
    """Order of attendance records: by created_at, then event id, descending."""
    return [F.col("created_at").desc(), F.col("event_id").desc()]


def order_completions(rows: DataFrame) -> DataFrame:
    """Completions newest first, then task and user."""
    return rows.orderBy(
        F.col("completed_at").desc(), F.col("task_id").desc(), F.col("user_id").desc()
    )


def order_losses(rows: DataFrame, report: bool = False) -> DataFrame:
    """Losses newest first: day (and creation time outside reports), then id."""
    day = "loss_day" if report else "loss_date"
    keys = [F.col(day).desc()]
    if not report:
        keys.append(F.col("created_at").desc())
    return rows.orderBy(*keys, F.col("id").desc())


def order_modules(modules: DataFrame, mode: str = "catalogue") -> DataFrame:
    """'catalogue': sort order, id; 'matrix': user name, sort order;
    'admin': active first, sort order, title."""
    if mode == "matrix":
        return modules.orderBy("user_name", "sort_order", "user_id", "module_id")
    if mode == "admin":
        return modules.orderBy(F.col("active").desc(), "sort_order", "title", "module_id")
    return modules.orderBy("sort_order", "module_id" if "module_id" in modules.columns else "id")
