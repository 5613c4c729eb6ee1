from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from forecourt.plans import tasks as T
from tests.conftest import assert_same_rows

ORACLE_CASES = [
    (T.parse_due_times, T.PARSE_DUE_TIMES_SQL),
    (T.team_task_list, T.TEAM_TASK_LIST_SQL),
    (T.tasks_for_employees, T.TASKS_FOR_EMPLOYEES_SQL),
    (T.task_kpis_by_employee, T.TASK_KPIS_BY_EMPLOYEE_SQL),
    (T.employee_progress, T.EMPLOYEE_PROGRESS_SQL),
    (T.team_kpis, T.TEAM_KPIS_SQL),
    (T.overdue_count, T.OVERDUE_COUNT_SQL),
    (T.manager_alerts, T.MANAGER_ALERTS_SQL),
    (T.admin_task_list, T.ADMIN_TASK_LIST_SQL),
    (T.task_history, T.TASK_HISTORY_SQL),
    (T.report_tasks, T.REPORT_TASKS_SQL),
    (T.deactivate_tasks, T.DEACTIVATE_TASKS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


DUE_CASES = [
    ("09", 32400.0, True), ("0930", 34200.0, True), ("T09:30", 34200.0, True),
    ("09:30:15.5", 34215.5, True), ("10:00:00.5", 36000.5, True), ("093015", 34215.0, True),
    ("9:30", 64800.0, False), ("24:00", 64800.0, False), ("25:00", 64800.0, False),
    ("", 64800.0, False), ("midi", 64800.0, False), ("12h30", 64800.0, False),
    ("08:00+01:00", 64800.0, False), (" 10:00", 64800.0, False), ("09:3015", 64800.0, False),
    (None, 64800.0, False),
]


def test_due_time_forms(spark):
    from forecourt.functions.times import due_parsed, due_seconds

    df = spark.createDataFrame([Row(t=t) for t, _, _ in DUE_CASES], "t string")
    got = df.select("t", due_seconds("t").alias("s"), due_parsed("t").alias("p")).collect()
    assert [(r["t"], r["s"], r["p"]) for r in got] == DUE_CASES


def test_fan_out_and_personal_lists(spark):
    users = spark.createDataFrame(
        [(1, "Ann", "employe", 1), (2, "Bob", "employe", 1), (3, "Cy", "manager", 1)],
        "id bigint, name string, role string, active int",
    )
    tasks = spark.createDataFrame(
        [(10, "Team", None, "08:00", 1), (11, "Own", 1, "20:00", 1)],
        "id bigint, title string, responsible_user_id bigint, due_time string, active int",
    )
    at = dt.datetime(2025, 6, 18, 9, 0)
    done = spark.createDataFrame(
        [(10, 1, dt.date(2025, 6, 18), at, "a", 1), (10, 2, dt.date(2025, 6, 18), at, "b", 2)],
        "task_id bigint, user_id bigint, completion_date date, completed_at timestamp_ntz, "
        "comment string, event_id bigint",
    )
    now = dt.datetime(2025, 6, 18, 14, 0)
    team = T.team_list(tasks, users, done, now).collect()
    assert len([r for r in team if r["task_id"] == 10]) == 2
    personal = T.employee_lists(tasks, users, done, now).collect()
    assert sorted((r["user_id"], r["task_id"], r["state"]) for r in personal) == [
        (1, 10, "Complétée"), (1, 11, "À faire"), (2, 10, "Complétée"),
    ]
    fig = {r["user_id"]: r for r in T.employee_figures(tasks, users, done, now).collect()}
    assert (fig[1]["total"], fig[1]["completed"], fig[2]["total"]) == (2, 1, 1)


def test_employee_and_task_pairs_are_not_shuffled(spark, small_dir, capsys):
    T.tasks_for_employees(spark, small_dir).explain()
    lines = capsys.readouterr().out.splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    at = next(i for i, line in enumerate(lines) if "NestedLoopJoin" in line or "CartesianProduct" in line)
    above, level = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < level:
            above.append(line)
            level = depth(line)
    assert any("Union" in line for line in above)
    assert not any("Exchange" in line or "Join" in line for line in above)


def test_percent_truncates(spark):
    from forecourt.functions.numbers import percent

    df = spark.createDataFrame([(29, 100), (0, 0), (2, 3), (1, 3)], "d int, t int")
    assert [r[0] for r in df.select(percent("d", "t")).collect()] == [29, 0, 66, 33]


def test_alert_lines_wording(spark):
    for n, first in ((0, "Aucune tâche en retard"), (3, "3 tâche(s) en retard")):
        df = spark.createDataFrame([(n,)], "overdue bigint")
        got = [(r["line"], r["text"]) for r in T.alert_lines(df).orderBy("line").collect()]
        assert got == [(1, first), (2, "Suivi des pertes disponible")]


def test_state_boundary_at_now(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [(None, 50400.0), (None, 50399.5), (dt.datetime(2025, 6, 18, 9), 0.0), (None, 64800.0)],
        "completed_at timestamp_ntz, due double",
    )
    got = [r[0] for r in df.select(T.task_state(F.col("completed_at"), F.col("due"), 50400)).collect()]
    assert got == ["À faire", "En retard", "Complétée", "À faire"]
