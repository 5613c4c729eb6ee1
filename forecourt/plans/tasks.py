"""Recurring tasks: day lists, KPIs, overdue alerts, history and reports.

A task with no responsible user is a team task: it appears on every
employee's list. Per-employee figures are computed from the one-row team
counts (attached by broadcast) and per-owner counts (an equi-join), so no
employee x task pairs are built for figures. The per-employee listing, which consists of those pairs by
definition, forms them in partitions of employees and doesn't shuffle them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import week_start
from forecourt.functions.numbers import percent
from forecourt.functions.times import due_parsed, due_seconds, hhmm, seconds_of, wall_clock
from forecourt.functions.typed import typed
from forecourt.operators.fold import latest_per_key
from forecourt.operators.ids import with_target_ids
from forecourt.operators.ordered_changes import OK
from forecourt.operators.pairs import attach_scalars
from forecourt.operators.sequence import positions
from forecourt.plans import calendar
from forecourt.plans.intake import completions_table
from forecourt.plans.intake import APPLY_TASK_COMPLETIONS_SQL
from forecourt.plans.sqlparts import due_parsed as due_parsed_sql
from forecourt.plans.sqlparts import due_seconds as due_seconds_sql
from forecourt.sources.tables import StationTables
from forecourt.vocabulary import (
    ALERT_LATE_TASKS,
    ALERT_LOSS_FOLLOW_UP,
    ALERT_NO_LATE_TASK,
    DEFAULT_DUE_TIME,
    DEFAULT_FREQUENCY,
    ROLE_EMPLOYEE,
    STATE_DONE,
    STATE_LATE,
    STATE_TODO,
)

# --------------------------------------------------------------------------
# building blocks


def active_tasks(tasks: DataFrame) -> DataFrame:
    """Active tasks with their due time in seconds of the day."""
    return tasks.where(F.col("active") == 1).withColumn(
        "due_seconds", due_seconds("due_time")
    )


def active_employees_of(users: DataFrame) -> DataFrame:
    return users.where((F.col("role") == ROLE_EMPLOYEE) & (F.col("active") == 1))


def completions_on(
    clicks: DataFrame, tasks: DataFrame, users: DataFrame, day: dt.date
) -> DataFrame:
    """Completions table restricted to one day.

    The day condition is applied to the clicks before folding (the fold key
    contains the day), as a timestamp range the Parquet scan can use.
    """
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    of_day = clicks.where(
        (F.col("completed_at") >= wall_clock(start)) & (F.col("completed_at") < wall_clock(end))
    )
    return completions_table(of_day, tasks, users)


def completions_between(
    clicks: DataFrame, tasks: DataFrame, users: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    ranged = clicks.where(
        (F.col("completed_at") >= wall_clock(lo)) & (F.col("completed_at") < wall_clock(hi))
    )
    return completions_table(ranged, tasks, users)


def task_state(completed_at: Column, due_s: Column, now_s: int) -> Column:
    """'Complétée', 'En retard' (due strictly before now) or 'À faire'."""
    return (
        F.when(completed_at.isNotNull(), STATE_DONE)
        .when(due_s < F.lit(float(now_s)), STATE_LATE)
        .otherwise(STATE_TODO)
    )


def team_list(
    tasks: DataFrame, users: DataFrame, completions_of_day: DataFrame, now: dt.datetime
) -> DataFrame:
    """Active tasks x owner name x every completion of the day (on task only)."""
    t = active_tasks(tasks)
    owners = users.select(F.col("id").alias("_o_id"), F.col("name").alias("responsible_name"))
    c = completions_of_day.select(
        F.col("task_id").alias("_c_task"),
        F.col("user_id").alias("completion_user_id"),
        "completed_at",
        "comment",
    )
    joined = t.join(owners, t["responsible_user_id"] == owners["_o_id"], "left").join(
        c, t["id"] == c["_c_task"], "left"
    )
    return joined.select(
        F.col("id").alias("task_id"),
        "title",
        "due_time",
        "responsible_user_id",
        "responsible_name",
        "completion_user_id",
        "completed_at",
        "comment",
        task_state(F.col("completed_at"), F.col("due_seconds"), seconds_of(now)).alias("state"),
        "due_seconds",
    )


def employee_lists(
    tasks: DataFrame, users: DataFrame, completions_of_day: DataFrame, now: dt.datetime
) -> DataFrame:
    """Each active employee's list: team tasks plus own tasks, own completion.

    The open team tasks of all employees are by far the most rows. Each employee
    brings along the ids of the tasks they completed, so that these rows are
    final as soon as they are formed and never go through a shuffle.
    """
    t = active_tasks(tasks)
    team = t.where(F.col("responsible_user_id").isNull())
    staff = active_employees_of(users).select(F.col("id").alias("user_id"))
    c = completions_of_day.select(
        F.col("task_id").alias("_c_task"), F.col("user_id").alias("_c_user"), "completed_at",
        "comment",
    )
    own = t.join(staff, t["responsible_user_id"] == staff["user_id"])
    own = own.join(c, (own["id"] == c["_c_task"]) & (own["user_id"] == c["_c_user"]), "left")
    team_done = team.join(c, team["id"] == c["_c_task"]).join(staff, F.col("_c_user") == staff["user_id"])
    columns = [
        "user_id",
        F.col("id").alias("task_id"),
        "title",
        "due_time",
        "completed_at",
        "comment",
        task_state(F.col("completed_at"), F.col("due_seconds"), seconds_of(now)).alias("state"),
    ]
    not_done = team.withColumns({
        "completed_at": F.lit(None).cast("timestamp_ntz"), "comment": F.lit(None).cast("string"),
    }).select("id", *columns[1:])
    done_ids = c.groupBy("_c_user").agg(F.collect_set("_c_task").alias("_done"))
    # A fixed number of partitions: few bytes of employees make very many rows.
    parts = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = staff.join(done_ids, staff["user_id"] == done_ids["_c_user"], "left").repartition(parts)
    team_open = each.join(not_done, ~F.coalesce(F.array_contains("_done", F.col("id")), F.lit(False)))
    listed = own.select(*columns).unionByName(team_done.select(*columns))
    return listed.unionByName(team_open.select(*listed.columns))


def first_open_due(tasks: DataFrame, users: DataFrame, completions_of_day: DataFrame) -> DataFrame:
    """``user_id, first_due_open``: the earliest due time each active employee has open.

    Team tasks are numbered by due time. The first number missing among those
    an employee has completed is their first open one, so no employee x task
    pairs are formed.
    """
    due = active_tasks(tasks).where(F.col("due_time").isNotNull()).select("id", "due_time", "responsible_user_id")
    staff = active_employees_of(users).select(F.col("id").alias("user_id")).distinct()
    done = completions_of_day.where(F.col("completed_at").isNotNull()).select(
        F.col("task_id").alias("id"), "user_id"
    ).distinct()
    team = positions(
        due.where(F.col("responsible_user_id").isNull()).select("id", "due_time").distinct(), ["due_time", "id"]
    )
    completed = team.join(done, "id").select("user_id", "position")
    following = completed.select("user_id", (F.col("position") + 1).alias("position"))
    first = (
        staff.select("user_id", F.lit(1).cast("bigint").alias("position")).unionByName(following)
        .join(completed, ["user_id", "position"], "left_anti")
        .groupBy("user_id").agg(F.min("position").alias("position"))
        .join(team, "position").select("user_id", "due_time")
    )
    own = due.where(F.col("responsible_user_id").isNotNull()).select(
        "id", F.col("responsible_user_id").alias("user_id"), "due_time"
    ).join(done, ["id", "user_id"], "left_anti").select("user_id", "due_time")
    return first.unionByName(own).groupBy("user_id").agg(F.min("due_time").alias("first_due_open"))


def employee_figures(
    tasks: DataFrame, users: DataFrame, completions_of_day: DataFrame, now: dt.datetime
) -> DataFrame:
    """Per active employee: total, completed, overdue of the visible tasks.

    total = team tasks + own tasks; completed = the employee's completions
    of visible tasks; overdue = open visible tasks due before now. The team
    figures are a one-row aggregate attached by broadcast; own-task figures
    are per-owner aggregates joined on the employee id. No employee x task
    pairs are formed.
    """
    now_s = float(seconds_of(now))
    t = active_tasks(tasks)
    late = F.count(F.when(F.col("due_seconds") < now_s, 1))
    team = t.where(F.col("responsible_user_id").isNull()).agg(
        F.count(F.lit(1)).alias("_team_n"), late.alias("_team_late")
    )
    own = t.where(F.col("responsible_user_id").isNotNull()).groupBy(
        F.col("responsible_user_id").alias("_owner")
    ).agg(F.count(F.lit(1)).alias("_own_n"), late.alias("_own_late"))
    staff = active_employees_of(users).select(F.col("id").alias("user_id"))
    counts = attach_scalars(staff, team).join(
        own, F.col("user_id") == F.col("_owner"), "left"
    ).select(
        "user_id",
        (F.col("_team_n") + F.coalesce("_own_n", F.lit(0))).cast("bigint").alias("total"),
        (F.col("_team_late") + F.coalesce("_own_late", F.lit(0))).cast("bigint")
        .alias("_late_total"),
    )
    vis = t.select(
        F.col("id").alias("_t_id"), F.col("responsible_user_id").alias("_owner"), "due_seconds"
    )
    done = completions_of_day.join(vis, completions_of_day["task_id"] == vis["_t_id"]).where(
        F.col("_owner").isNull() | (F.col("_owner") == F.col("user_id"))
    )
    done_counts = done.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("completed"),
        F.count(F.when(F.col("due_seconds") < now_s, 1)).alias("_late_done"),
    )
    out = counts.join(done_counts, "user_id", "left").select(
        "user_id",
        "total",
        F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
        (F.col("_late_total") - F.coalesce("_late_done", F.lit(0))).cast("bigint").alias("overdue"),
    )
    return out


def list_kpis(rows: DataFrame) -> DataFrame:
    """total, completed, pending, overdue, percent over task list rows."""
    agg = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("completed_at").alias("completed"),
        F.count(F.when(F.col("state") == STATE_LATE, 1)).alias("overdue"),
    )
    return agg.select(
        "total", "completed",
        F.greatest(F.col("total") - F.col("completed"), F.lit(0)).alias("pending"),
        "overdue", percent("completed", "total").alias("percent"),
    )


def load_day(spark: SparkSession, data_dir: str, day: dt.date):
    t = StationTables(spark, data_dir)
    done = completions_on(t.completion_events, t.tasks, t.users, day)
    return t, done


# --------------------------------------------------------------------------
# jobs


def parse_due_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's due time as seconds of the day, with the 18:00 fallback."""
    t = StationTables(spark, data_dir)
    return t.tasks.select(
        "id", "due_time", due_seconds("due_time").alias("due_seconds"),
        due_parsed("due_time").alias("parsed"),
    )


PARSE_DUE_TIMES_SQL = f"""
SELECT id, due_time, {due_seconds_sql('due_time')} AS due_seconds,
       coalesce({due_parsed_sql('due_time')}, false) AS parsed
FROM tasks
"""

_COMPLETIONS_OF_DAY_SQL = (
    f"SELECT * FROM ({APPLY_TASK_COMPLETIONS_SQL}) c WHERE completion_date = DATE '2025-06-18'"
)
_ACTIVE_TASKS_SQL = f"SELECT *, {due_seconds_sql('due_time')} AS due_seconds FROM tasks WHERE active = 1"
_STATE_SQL = (
    "CASE WHEN c.completed_at IS NOT NULL THEN 'Complétée' "
    "WHEN t.due_seconds < 50400 THEN 'En retard' ELSE 'À faire' END"
)


def team_task_list(
    spark: SparkSession, data_dir: str, now: dt.datetime = calendar.NOW
) -> DataFrame:
    """Manager's list for the day: one row per task and completer."""
    t, done = load_day(spark, data_dir, now.date())
    return team_list(t.tasks, t.users, done, now).drop("due_seconds")


TEAM_TASK_LIST_SQL = f"""
SELECT t.id AS task_id, t.title, t.due_time, t.responsible_user_id, o.name AS responsible_name,
       c.user_id AS completion_user_id, c.completed_at, c.comment, {_STATE_SQL} AS state
FROM ({_ACTIVE_TASKS_SQL}) t
LEFT JOIN users o ON o.id = t.responsible_user_id
LEFT JOIN ({_COMPLETIONS_OF_DAY_SQL}) c ON c.task_id = t.id
"""


def tasks_for_employees(
    spark: SparkSession, data_dir: str, now: dt.datetime = calendar.NOW,
    user_id: int | None = None,
) -> DataFrame:
    """Every active employee's personal task list for the day.

    ``user_id`` restricts the listing to one employee's own page.
    """
    t, done = load_day(spark, data_dir, now.date())
    rows = employee_lists(t.tasks, t.users, done, now)
    if user_id is not None:
        rows = rows.where(F.col("user_id") == F.lit(int(user_id)))
    return rows


TASKS_FOR_EMPLOYEES_SQL = f"""
SELECT u.id AS user_id, t.id AS task_id, t.title, t.due_time, c.completed_at, c.comment,
       {_STATE_SQL} AS state
FROM users u
JOIN ({_ACTIVE_TASKS_SQL}) t ON t.responsible_user_id IS NULL OR t.responsible_user_id = u.id
LEFT JOIN ({_COMPLETIONS_OF_DAY_SQL}) c ON c.task_id = t.id AND c.user_id = u.id
WHERE u.role = 'employe' AND u.active = 1
"""


def task_kpis_by_employee(
    spark: SparkSession, data_dir: str, now: dt.datetime = calendar.NOW
) -> DataFrame:
    """Personal task figures of every active employee for the day."""
    t, done = load_day(spark, data_dir, now.date())
    fig = employee_figures(t.tasks, t.users, done, now)
    return fig.select(
        "user_id", "total", "completed",
        F.greatest(F.col("total") - F.col("completed"), F.lit(0)).alias("pending"),
        "overdue", percent("completed", "total").alias("percent"),
    )


TASK_KPIS_BY_EMPLOYEE_SQL = f"""
SELECT u.id AS user_id,
       CAST(count(l.task_id) AS BIGINT) AS total,
       CAST(count(l.completed_at) AS BIGINT) AS completed,
       CAST(greatest(count(l.task_id) - count(l.completed_at), 0) AS BIGINT) AS pending,
       CAST(count(CASE WHEN l.state = 'En retard' THEN 1 END) AS BIGINT) AS overdue,
       CAST(CASE WHEN count(l.task_id) > 0 THEN floor(100 * count(l.completed_at) / count(l.task_id)) ELSE 0 END AS INTEGER) AS percent
FROM users u LEFT JOIN ({TASKS_FOR_EMPLOYEES_SQL}) l ON l.user_id = u.id
WHERE u.role = 'employe' AND u.active = 1
GROUP BY u.id
"""


def employee_progress(
    spark: SparkSession, data_dir: str, day: dt.date = calendar.AS_OF_DAY
) -> DataFrame:
    """Per active employee: visible tasks, how many they completed, percent."""
    now = dt.datetime.combine(day, dt.time())
    t, done = load_day(spark, data_dir, day)
    fig = employee_figures(t.tasks, t.users, done, now)
    names = t.users.select(F.col("id").alias("user_id"), "name")
    return fig.join(names, "user_id").select(
        "user_id", "name", "total", "completed", percent("completed", "total").alias("percent")
    )


EMPLOYEE_PROGRESS_SQL = f"""
SELECT user_id, name, total, completed,
       CAST(CASE WHEN total > 0 THEN floor(100 * completed / total) ELSE 0 END AS INTEGER) AS percent
FROM (
  SELECT u.id AS user_id, any_value(u.name) AS name, CAST(count(l.task_id) AS BIGINT) AS total,
         CAST(count(l.completed_at) AS BIGINT) AS completed
  FROM users u LEFT JOIN ({TASKS_FOR_EMPLOYEES_SQL}) l ON l.user_id = u.id
  WHERE u.role = 'employe' AND u.active = 1
  GROUP BY u.id)
"""


def team_kpis(spark: SparkSession, data_dir: str, now: dt.datetime = calendar.NOW) -> DataFrame:
    """Team figures over the day's team list, one row per completer."""
    t, done = load_day(spark, data_dir, now.date())
    return list_kpis(team_list(t.tasks, t.users, done, now))


TEAM_KPIS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(completed_at) AS BIGINT) AS completed,
       CAST(greatest(count(*) - count(completed_at), 0) AS BIGINT) AS pending,
       CAST(count(CASE WHEN state = 'En retard' THEN 1 END) AS BIGINT) AS overdue,
       CAST(CASE WHEN count(*) > 0 THEN floor(100 * count(completed_at) / count(*)) ELSE 0 END AS INTEGER) AS percent
FROM ({TEAM_TASK_LIST_SQL}) l
"""


def overdue_rows(team_rows: DataFrame) -> DataFrame:
    return team_rows.agg(F.count(F.when(F.col("state") == STATE_LATE, 1)).alias("overdue"))


def overdue_count(
    spark: SparkSession, data_dir: str, now: dt.datetime = calendar.NOW
) -> DataFrame:
    """Open active tasks of the team list due strictly before ``now``."""
    t, done = load_day(spark, data_dir, now.date())
    return overdue_rows(team_list(t.tasks, t.users, done, now))


OVERDUE_COUNT_SQL = f"""
SELECT CAST(count(CASE WHEN state = 'En retard' THEN 1 END) AS BIGINT) AS overdue
FROM ({TEAM_TASK_LIST_SQL}) l
"""


def alert_lines(overdue: DataFrame) -> DataFrame:
    """Two alert lines from a one-row ``overdue`` count (no driver round trip)."""
    n = F.col("overdue")
    first = F.when(
        n > 0, F.format_string(ALERT_LATE_TASKS.replace("{n}", "%d"), n)
    ).otherwise(F.lit(ALERT_NO_LATE_TASK))
    lines = F.array(
        F.struct(F.lit(1).alias("line"), first.alias("text")),
        F.struct(F.lit(2).alias("line"), F.lit(ALERT_LOSS_FOLLOW_UP).alias("text")),
    )
    return overdue.select(F.explode(lines).alias("a")).select(
        F.col("a.line").cast("int").alias("line"), F.col("a.text").alias("text")
    )


def manager_alerts(
    spark: SparkSession, data_dir: str, now: dt.datetime = calendar.NOW
) -> DataFrame:
    """Alert lines of the manager dashboard from the overdue count."""
    return alert_lines(overdue_count(spark, data_dir, now))


MANAGER_ALERTS_SQL = f"""
SELECT 1 AS line, CASE WHEN overdue > 0 THEN CAST(overdue AS VARCHAR) || ' tâche(s) en retard'
                       ELSE 'Aucune tâche en retard' END AS text
FROM ({OVERDUE_COUNT_SQL}) o
UNION ALL SELECT 2, 'Suivi des pertes disponible'
"""


def admin_list(tasks: DataFrame, users: DataFrame) -> DataFrame:
    t = tasks.where(F.col("active") == 1)
    owners = users.select(F.col("id").alias("_o_id"), F.col("name").alias("responsible_name"))
    return t.join(owners, t["responsible_user_id"] == owners["_o_id"], "left").select(
        F.col("id").alias("task_id"), "title", "description", "frequency",
        "responsible_user_id", "responsible_name", "due_time",
        F.lit(None).cast("timestamp_ntz").alias("completed_at"),
        F.lit("").alias("comment"),
    )


def admin_task_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All active tasks with owner name and empty completion columns."""
    t = StationTables(spark, data_dir)
    return admin_list(t.tasks, t.users)


ADMIN_TASK_LIST_SQL = """
SELECT t.id AS task_id, t.title, t.description, t.frequency, t.responsible_user_id,
       o.name AS responsible_name, t.due_time, CAST(NULL AS TIMESTAMP) AS completed_at, '' AS comment
FROM tasks t LEFT JOIN users o ON o.id = t.responsible_user_id
WHERE t.active = 1
"""


def history_rows(completions: DataFrame, tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Completions joined to task title and user name (inactive ones too)."""
    tt = tasks.select(F.col("id").alias("_t_id"), "title")
    uu = users.select(F.col("id").alias("_u_id"), F.col("name").alias("user_name"))
    joined = completions.join(tt, completions["task_id"] == tt["_t_id"]).join(
        uu, completions["user_id"] == uu["_u_id"]
    )
    return joined.select(
        "task_id", "user_id", "completion_date", "title", "user_name", "completed_at",
        hhmm("completed_at").alias("time_text"), "comment",
    )


def task_history(
    spark: SparkSession, data_dir: str, date: dt.date | None = None,
    employee_id: int | str | None = None,
) -> DataFrame:
    """Completion history of a day (default: the as-of day), optional employee."""
    day = date or calendar.AS_OF_DAY
    t, done = load_day(spark, data_dir, day)
    rows = history_rows(done, t.tasks, t.users)
    if employee_id is not None and str(employee_id).strip() != "":
        rows = rows.where(F.col("user_id") == F.lit(int(employee_id)))
    return rows


TASK_HISTORY_SQL = f"""
SELECT c.task_id, c.user_id, c.completion_date, t.title, u.name AS user_name, c.completed_at,
       strftime(c.completed_at, '%H:%M') AS time_text, c.comment
FROM ({_COMPLETIONS_OF_DAY_SQL}) c JOIN tasks t ON t.id = c.task_id JOIN users u ON u.id = c.user_id
"""


def report_tasks(
    spark: SparkSession, data_dir: str, start: dt.date = calendar.PERIOD_START,
    end: dt.date = calendar.PERIOD_END,
) -> DataFrame:
    """Completed-task report for an inclusive date range."""
    t = StationTables(spark, data_dir)
    done = completions_between(t.completion_events, t.tasks, t.users, start, end)
    return history_rows(done, t.tasks, t.users).drop("comment")


REPORT_TASKS_SQL = f"""
SELECT c.task_id, c.user_id, c.completion_date, t.title, u.name AS user_name, c.completed_at,
       strftime(c.completed_at, '%H:%M') AS time_text
FROM ({APPLY_TASK_COMPLETIONS_SQL}) c JOIN tasks t ON t.id = c.task_id JOIN users u ON u.id = c.user_id
WHERE c.completion_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-18'
"""


# --------------------------------------------------------------------------
# task table changes


def deactivate(tasks: DataFrame, ids: DataFrame) -> DataFrame:
    """Soft delete: tasks whose id is in ``ids`` (column ``id``) become inactive.

    Every row is kept; a left join on the id list sets the flag.
    """
    marks = ids.select(F.col("id").alias("_off")).dropDuplicates(["_off"])
    joined = tasks.join(marks, tasks["id"] == marks["_off"], "left")
    return joined.select(
        *[
            F.when(F.col("_off").isNotNull(), F.lit(0)).otherwise(F.col("active"))
            .cast("int").alias("active") if c == "active" else F.col(c)
            for c in tasks.columns
        ]
    )


def deactivate_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task table after the requests to retire tasks; every row is kept.

    Requests without id or for unknown or inactive tasks change nothing.
    """
    t = StationTables(spark, data_dir)
    return deactivate(t.tasks, t.task_deactivations.select(F.col("task_id").alias("id")))


DEACTIVATE_TASKS_SQL = """
SELECT t.id, t.title, t.description, t.frequency, t.responsible_user_id, t.due_time, t.created_by,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM task_deactivations d WHERE d.task_id = t.id)
                 THEN 0 ELSE t.active END AS INTEGER) AS active,
       t.created_at
FROM tasks t
"""


TASK_VALUES = ("title", "description", "frequency", "responsible_user_id", "due_time")


def decide_task_changes(tasks: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """Each task creation or edit with its status and the values it sets.

    Texts lose the white space around them. A field that wasn't sent (null) takes
    its default: frequency 'Quotidienne', due time 18:00, which an empty due time
    means too; no owner means the whole team. Refusals: 'missing_title',
    'unknown_owner', 'unknown_task'. Created tasks get new ids.
    """
    owners = users.select(F.col("id").alias("_owner")).distinct()
    known = tasks.select(F.col("id").alias("_task")).distinct()
    staged = changes.join(owners, F.col("responsible_user_id") == F.col("_owner"), "left").join(
        known, F.col("task_id") == F.col("_task"), "left"
    )
    due_time = typed("due_time")
    status = (
        F.when(F.coalesce(typed("title"), F.lit("")) == "", "missing_title")
        .when(F.col("responsible_user_id").isNotNull() & F.col("_owner").isNull(), "unknown_owner")
        .when(F.col("task_id").isNotNull() & F.col("_task").isNull(), "unknown_task").otherwise(OK)
    )
    staged = staged.withColumn("status", status).select(
        "change_id", "changed_at", "status", "task_id", F.col("task_id").isNotNull().alias("is_edit"),
        typed("title").alias("title"), F.coalesce(typed("description"), F.lit("")).alias("description"),
        F.coalesce(typed("frequency"), F.lit(DEFAULT_FREQUENCY)).alias("frequency"), "responsible_user_id",
        F.when(due_time != "", due_time).otherwise(F.lit(DEFAULT_DUE_TIME)).alias("due_time"), "changed_by",
    )
    accepted = with_target_ids(staged.where(F.col("status") == OK), tasks, "task_id")
    accepted = accepted.withColumn("task_id", F.col("_target")).drop("_target")
    return accepted.unionByName(staged.where(F.col("status") != OK))


def tasks_after_changes(tasks: DataFrame, decided: DataFrame) -> DataFrame:
    """Task table after the accepted changes; the last one of a task counts.

    An edit changes neither who created a task and when, nor whether it is active.
    """
    last = latest_per_key(
        decided.where(F.col("status") == OK), ["task_id"], ["changed_at", "change_id"], [*TASK_VALUES, "changed_by"]
    ).select(
        F.col("task_id").alias("id"), *[F.col(c).alias(f"_new_{c}") for c in TASK_VALUES],
        F.col("changed_by").alias("_by"), F.col("changed_at").alias("_at"), F.lit(True).alias("_changed"),
    )
    created = {"created_by": "_by", "created_at": "_at"}
    is_new = F.col("_stored").isNull()
    return tasks.withColumn("_stored", F.lit(True)).join(last, "id", "full").select(
        *[
            F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in TASK_VALUES
            else F.when(is_new, F.col(created[c])).otherwise(F.col(c)).alias(c) if c in created
            else F.when(is_new, 1).otherwise(F.col(c)).cast("int").alias(c) if c == "active"
            else F.col(c)
            for c in tasks.columns
        ]
    )


def apply_task_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task table after the creations and edits of the feed."""
    t = StationTables(spark, data_dir)
    return tasks_after_changes(t.tasks, decide_task_changes(t.tasks, t.users, t.task_changes))


def task_punctuality_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and week: tasks done, done after their due time, and how many different ones."""
    t = StationTables(spark, data_dir)
    due = t.tasks.select(F.col("id").alias("task_id"), due_seconds("due_time").alias("_due"))
    done = completions_table(t.completion_events, t.tasks, t.users).join(due, "task_id")
    at = F.col("completed_at")
    second = F.hour(at) * 3600 + F.minute(at) * 60 + F.extract(F.lit("SECOND"), at).cast("double")
    return done.groupBy("user_id", week_start("completion_date").alias("week_start")).agg(
        F.count("*").alias("completions"), F.count(F.when(second > F.col("_due"), 1)).alias("late"),
        F.countDistinct("task_id").alias("tasks"),
    )


TASK_PUNCTUALITY_BY_WEEK_SQL = f"""
SELECT c.user_id, CAST(date_trunc('week', c.completion_date) AS DATE) AS week_start,
       CAST(count(*) AS BIGINT) AS completions, CAST(count(DISTINCT c.task_id) AS BIGINT) AS tasks,
       CAST(count(CASE WHEN date_diff('microsecond', date_trunc('day', c.completed_at), c.completed_at)
                            > 1000000 * {due_seconds_sql('t.due_time')} THEN 1 END) AS BIGINT) AS late
FROM ({APPLY_TASK_COMPLETIONS_SQL}) c JOIN tasks t ON t.id = c.task_id
GROUP BY 1, 2
"""


FOLLOWED_FROM, FOLLOWED_TO = dt.date(2025, 1, 1), dt.date(2025, 6, 30)


def missed_stretches(tasks: DataFrame, completions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Runs of days from ``start`` to ``end`` on which nobody did an active task.

    A task is due on each day from its creation on. A stretch lies between two
    neighbouring days on which it was done, so no row per task and day is made.
    """
    due = active_tasks(tasks).select(
        F.col("id").alias("task_id"), "responsible_user_id",
        F.greatest(F.to_date("created_at"), F.lit(start)).alias("_from"),
    ).where(F.col("_from") <= F.lit(end))
    done = due.join(completions.select("task_id", F.col("completion_date").alias("_day")), "task_id").where(
        F.col("_day").between(F.col("_from"), F.lit(end))
    ).distinct()
    stops = done.unionByName(due.withColumn("_day", F.lit(end + dt.timedelta(days=1))))
    # A task has at most one stop per day of the period.
    before = F.lag("_day").over(Window.partitionBy("task_id").orderBy("_day"))
    first, last = F.coalesce(F.date_add(before, 1), F.col("_from")), F.date_sub("_day", 1)
    return stops.select(
        "task_id", first.alias("first_day"), last.alias("last_day"),
        (F.datediff(last, first) + 1).cast("bigint").alias("days"), "responsible_user_id",
    ).where("days > 0")


def missed_task_stretches(
    spark: SparkSession, data_dir: str, start: dt.date = FOLLOWED_FROM, end: dt.date = FOLLOWED_TO
) -> DataFrame:
    """Stretches of days on which an active task was neglected."""
    t = StationTables(spark, data_dir)
    return missed_stretches(t.tasks, completions_table(t.completion_events, t.tasks, t.users), start, end)


MISSED_TASK_STRETCHES_SQL = f"""
WITH days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY)),
missed AS (
  SELECT t.id AS task_id, t.responsible_user_id, d.day,
         d.day - CAST(row_number() OVER (PARTITION BY t.id ORDER BY d.day) AS INTEGER) AS run
  FROM tasks t JOIN days d ON d.day >= CAST(t.created_at AS DATE)
  WHERE t.active = 1 AND NOT EXISTS (
    SELECT 1 FROM ({APPLY_TASK_COMPLETIONS_SQL}) c WHERE c.task_id = t.id AND c.completion_date = d.day))
SELECT task_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS days, responsible_user_id
FROM missed GROUP BY task_id, responsible_user_id, run
"""
