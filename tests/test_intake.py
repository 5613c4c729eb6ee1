from __future__ import annotations

import pytest

from forecourt.plans import intake as I
from tests.conftest import assert_same_rows

ORACLE_CASES = [
    (I.ingest_loss_declarations, I.INGEST_LOSS_DECLARATIONS_SQL),
    (I.record_clock_events, I.RECORD_CLOCK_EVENTS_SQL),
    (I.apply_task_completions, I.APPLY_TASK_COMPLETIONS_SQL),
    (I.apply_quiz_attempts, I.APPLY_QUIZ_ATTEMPTS_SQL),
    (I.award_certificates, I.AWARD_CERTIFICATES_SQL),
    (I.intake_reject_summary, I.INTAKE_REJECT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_batch_intake_reruns_append_nothing_twice(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    losses, quarantine = str(tmp_path / "losses"), str(tmp_path / "quarantine")
    I.run_loss_intake(spark, odd_dir, losses, quarantine)
    I.run_loss_intake(spark, odd_dir, losses, quarantine)
    checked = I.ingest_loss_declarations(spark, odd_dir)
    got = spark.read.parquet(losses)
    assert got.count() == checked.where(F.col("status") == "ok").count()
    assert got.select("id").distinct().count() == got.count()
    assert spark.read.parquet(quarantine).count() == checked.where(F.col("status") != "ok").count()

    att, att_q = str(tmp_path / "att"), str(tmp_path / "att_q")
    I.run_clock_intake(spark, odd_dir, att, att_q)
    I.run_clock_intake(spark, odd_dir, att, att_q)
    taps = I.record_clock_events(spark, odd_dir)
    assert spark.read.parquet(att).count() == taps.where(F.col("status") == "ok").count()


def test_completion_merge_keeps_later_click(spark, odd_dir, tmp_path):
    first = str(tmp_path / "c1")
    I.run_completion_merge(spark, odd_dir, str(tmp_path / "none"), str(tmp_path / "q"), first)
    second = str(tmp_path / "c2")
    I.run_completion_merge(spark, odd_dir, first, str(tmp_path / "q"), second)
    from tests.conftest import rows_of_spark

    a = sorted(rows_of_spark(spark.read.parquet(second).select(*I.COMPLETION_COLUMNS)), key=str)
    b = sorted(rows_of_spark(I.apply_task_completions(spark, odd_dir)), key=str)
    assert a == b
