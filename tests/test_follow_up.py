"""Follow-up figures over days and weeks, against reference SQL and made-up edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forecourt.plans import attendance, losses, tasks
from tests.conftest import assert_same_rows

CASES = [
    (attendance.timesheet_by_day, attendance.TIMESHEET_BY_DAY_SQL),
    (tasks.missed_task_stretches, tasks.MISSED_TASK_STRETCHES_SQL),
    (tasks.task_punctuality_by_week, tasks.TASK_PUNCTUALITY_BY_WEEK_SQL),
    (losses.unusual_loss_days, losses.UNUSUAL_LOSS_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_shifts_are_split_at_midnight(spark):
    at = lambda day, hour: dt.datetime(2025, 3, day, hour)
    # Made-up shifts: over midnight, up to midnight, of no length, open, too long.
    rows = [(1, at(1, 22), at(2, 6)), (1, at(3, 20), at(4, 0)), (1, at(5, 8), at(5, 8)), (1, at(6, 8), None), (1, at(7, 8), at(8, 9))]
    found = attendance.timesheet(spark.createDataFrame(rows, "user_id bigint, start_at timestamp_ntz, end_at timestamp_ntz"))
    assert {(r.day.day, r.seconds, r.unclosed_shifts) for r in found.collect()} == {
        (1, 7200, 0), (2, 21600, 0), (3, 14400, 0), (5, 0, 0), (6, 0, 1), (7, 0, 1)
    }


def test_a_day_of_many_times_the_usual_value(spark):
    first = dt.date(2025, 1, 1)
    rows = [(1, first + dt.timedelta(days=d), 2.8) for d in (0, 5, 10, 15, 20, 25)]
    day = first + dt.timedelta(days=28)  # the 28 days before it have six losses, 16.80 in all
    frame = lambda value: spark.createDataFrame([*rows, (1, day, value)], "product_id bigint, d date, value double").select(
        "product_id", F.col("d").cast("string").alias("loss_date"), "value", F.col("d").cast("timestamp_ntz").alias("created_at")
    )
    assert losses.unusual_days(frame(5.0)).collect() == []
    assert [tuple(r) for r in losses.unusual_days(frame(6.01)).collect()] == [(1, day, 1, 6.01, 0.6)]
