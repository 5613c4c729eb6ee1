from __future__ import annotations

import datetime as dt

import pytest

from forecourt.plans import intake as I
from forecourt.plans import training as TR
from tests.conftest import assert_same_rows

ORACLE_CASES = [
    (TR.training_matrix, TR.TRAINING_MATRIX_SQL),
    (TR.modules_by_user, TR.MODULES_BY_USER_SQL),
    (TR.module_catalogue, TR.MODULE_CATALOGUE_SQL),
    (TR.certificates_enriched, TR.CERTIFICATES_ENRICHED_SQL),
    (TR.report_training, TR.REPORT_TRAINING_SQL),
    (TR.training_completion_by_module, TR.TRAINING_COMPLETION_BY_MODULE_SQL),
    (TR.backfill_training_progress, TR.BACKFILL_TRAINING_PROGRESS_SQL),
    (TR.training_overview, TR.TRAINING_OVERVIEW_SQL),
    (TR.quiz_pass_rates, TR.QUIZ_PASS_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_failed_retry_keeps_certificate(spark):
    T = dt.datetime
    quizzes = spark.createDataFrame(
        [(1, 7, "q?", "a", "b", "c", "B", 1, T(2025, 1, 1))],
        "id bigint, module_id bigint, question string, option_a string, option_b string, "
        "option_c string, correct_option string, active int, created_at timestamp_ntz",
    )
    attempts = spark.createDataFrame(
        [(1, 5, 7, " B", T(2025, 6, 1, 9)), (2, 5, 7, "A", T(2025, 6, 2, 9)),
         (3, 5, 7, "b", T(2025, 6, 2, 9))],
        "attempt_id bigint, user_id bigint, module_id bigint, selected_option string, "
        "attempted_at timestamp_ntz",
    )
    prog = I.training_progress(attempts, quizzes).collect()
    assert [(r["status"], r["progress_percent"], r["score"], r["validated_at"]) for r in prog] == [
        ("En cours", 50, 0, None)
    ]
    certs = I.training_certificates(attempts, quizzes).collect()
    assert [(r["score"], r["validated_at"]) for r in certs] == [(100, T(2025, 6, 1, 9))]


def test_save_modules_updates_every_quiz_of_the_module(spark):
    T = dt.datetime
    modules = spark.createDataFrame(
        [(1, "Safety", "", "", 1, 1, T(2025, 1, 1)), (2, "Till", "", "", 2, 1, T(2025, 1, 1))],
        "id bigint, title string, description string, content string, sort_order int, "
        "active int, created_at timestamp_ntz",
    )
    quizzes = spark.createDataFrame(
        [(10, 1, "q1", "a", "b", "c", "A", 1, T(2025, 1, 1)),
         (11, 1, "q2", "a", "b", "c", "B", 0, T(2025, 1, 1)),
         (12, 2, "q3", "a", "b", "c", "C", 1, T(2025, 1, 1))],
        "id bigint, module_id bigint, question string, option_a string, option_b string, "
        "option_c string, correct_option string, active int, created_at timestamp_ntz",
    )
    changes = spark.createDataFrame(
        [(1, 1, "Safety v2", "d", "c", 1, 1, "new q", "x", "y", "z", "C", T(2025, 6, 1)),
         (2, None, "Fuel", "d", "c", 3, 1, "fuel q", "x", "y", "z", "A", T(2025, 6, 2)),
         (3, 99, "Ghost", "d", "c", 4, 1, "g", "x", "y", "z", "A", T(2025, 6, 3))],
        "change_id bigint, module_id bigint, title string, description string, content string, "
        "sort_order int, active int, question string, option_a string, option_b string, "
        "option_c string, correct_option string, changed_at timestamp_ntz",
    )
    mods, quiz = TR.save_module_changes(modules, quizzes, changes)
    m = {r["id"]: r for r in mods.collect()}
    assert sorted(m) == [1, 2, 3] and m[1]["title"] == "Safety v2" and m[3]["title"] == "Fuel"
    assert m[1]["created_at"] == T(2025, 1, 1)
    q = {r["id"]: r for r in quiz.collect()}
    assert q[10]["question"] == "new q" and q[11]["question"] == "new q"
    assert q[11]["active"] == 1 and q[12]["question"] == "q3"
    assert q[13]["module_id"] == 3 and q[13]["question"] == "fuel q"


def test_module_edits_create_missing_quizzes_and_keep_titles_unique(spark):
    day = dt.datetime(2025, 1, 1)
    modules = spark.createDataFrame(
        [(1, "Safety", "", "", 1, 1, day), (2, "Till", "", "", 2, 1, day)],
        "id bigint, title string, description string, content string, sort_order int, "
        "active int, created_at timestamp_ntz",
    )
    quizzes = spark.createDataFrame(
        [(12, 2, "q", "a", "b", "c", "C", 1, day)],
        "id bigint, module_id bigint, question string, option_a string, option_b string, "
        "option_c string, correct_option string, active int, created_at timestamp_ntz",
    )
    later = dt.datetime(2025, 6, 1)
    changes = spark.createDataFrame(
        [(1, 1, "Safety", "d", "c", 1, 0, "asked", "x", "y", "z", "A", later),
         (2, 2, "Safety", "d", "c", 2, 0, "refused", "x", "y", "z", "A", later)],
        "change_id bigint, module_id bigint, title string, description string, content string, "
        "sort_order int, active int, question string, option_a string, option_b string, "
        "option_c string, correct_option string, changed_at timestamp_ntz",
    )
    mods, quiz = TR.save_module_changes(modules, quizzes, changes)
    assert {(r["id"], r["title"], r["active"]) for r in mods.collect()} == {(1, "Safety", 0), (2, "Till", 1)}
    assert {(r["id"], r["module_id"], r["question"], r["active"], r["created_at"]) for r in quiz.collect()} == {
        (12, 2, "q", 1, day), (13, 1, "asked", 0, later)
    }


def test_attempts_merge_by_time_then_id(spark, tmp_path, small_dir):
    at = dt.datetime(2025, 6, 1, 9)
    graded = spark.createDataFrame(
        [(5, 7, at, 1, 100, True), (5, 7, at, 2, 0, False)],
        "user_id bigint, module_id bigint, attempted_at timestamp_ntz, attempt_id bigint, score int, passed boolean",
    )
    assert [r["attempt_id"] for r in I.last_attempts(graded).collect()] == [2]

    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    I.run_quiz_merge(spark, small_dir, str(tmp_path / "none"), first)
    I.run_quiz_merge(spark, small_dir, first, again)
    progress = I.progress_from_graded(spark.read.parquet(f"{again}/last"))
    assert_same_rows(progress, small_dir, I.APPLY_QUIZ_ATTEMPTS_SQL)
    certificates = I.certificates_from_graded(spark.read.parquet(f"{again}/passed"))
    assert_same_rows(certificates, small_dir, I.AWARD_CERTIFICATES_SQL)


def test_starting_progress_is_added_once(spark, tmp_path, small_dir):
    path = str(tmp_path / "progress")
    I.apply_quiz_attempts(spark, small_dir).write.parquet(path)
    before = spark.read.parquet(path).count()
    TR.add_starting_progress(spark, small_dir, path)
    total = spark.read.parquet(path).count()
    assert total == before + TR.backfill_training_progress(spark, small_dir).count()
    TR.add_starting_progress(spark, small_dir, path)
    assert spark.read.parquet(path).count() == total


def test_single_viewer_lookups(spark, small_dir):
    from pyspark.sql import functions as F

    from forecourt.sources.tables import StationTables

    t = StationTables(spark, small_dir)
    all_rows = TR.modules_by_user(spark, small_dir)
    some_user = all_rows.select("user_id").first()["user_id"]
    one = TR.modules_by_user(spark, small_dir, user_id=some_user)
    assert one.count() == all_rows.where(F.col("user_id") == some_user).count()

    certs = TR.certificates_enriched(spark, small_dir)
    employees = {r["id"] for r in t.users.where("role = 'employe'").collect()}
    supervisors = {r["id"] for r in t.users.where("role <> 'employe'").collect()}
    holder = next(r for r in certs.collect() if r["user_id"] in employees)
    other = next(iter(employees - {holder["user_id"]}))
    asked = dict(module_id=holder["module_id"], user_id=holder["user_id"])
    assert TR.certificates_enriched(spark, small_dir, **asked, viewer_id=holder["user_id"]).count() == 1
    assert TR.certificates_enriched(spark, small_dir, **asked, viewer_id=other).count() == 0
    boss = next(iter(supervisors))
    assert TR.certificates_enriched(spark, small_dir, **asked, viewer_id=boss).count() == 1
