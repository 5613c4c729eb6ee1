"""Loading the feeds night by night."""

from __future__ import annotations

import datetime as dt

import pytest

from forecourt.plans import intake, nightly
from forecourt.sources.tables import StationTables
from tests.conftest import _norm, assert_same_rows, duck, rows_of_spark

NIGHT = dt.date(2025, 3, 10)
TABLES = {
    "losses": f"SELECT * EXCLUDE (status) FROM ({intake.INGEST_LOSS_DECLARATIONS_SQL}) r WHERE status = 'ok'",
    "attendance_records": f"SELECT * EXCLUDE (status) FROM ({intake.RECORD_CLOCK_EVENTS_SQL}) r WHERE status = 'ok'",
    "task_completions": intake.APPLY_TASK_COMPLETIONS_SQL,
    "training_progress": intake.APPLY_QUIZ_ATTEMPTS_SQL,
    "training_certificates": intake.AWARD_CERTIFICATES_SQL,
}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_reference_sql(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(nightly.nightly_feed_load(spark, data_dir), data_dir, nightly.NIGHTLY_FEED_LOAD_SQL)


def test_tables_after_a_night_equal_those_of_the_feeds_up_to_it(spark, small_dir, tmp_path):
    t, out = StationTables(spark, small_dir), str(tmp_path)
    # All up to a night at once, then two single nights, the last of them twice.
    nightly.load_nights(t, out, last=NIGHT - dt.timedelta(days=2))
    for night in (NIGHT - dt.timedelta(days=1), NIGHT, NIGHT):
        nightly.load_nights(t, out, night, night)
    con = duck(small_dir)
    for feed in ("loss_declarations", "clock_events", "completion_events", "quiz_attempts"):
        con.execute(f"CREATE OR REPLACE VIEW {feed} AS SELECT * FROM '{small_dir}/{feed}.parquet' WHERE CAST(received_at AS DATE) <= '{NIGHT}'")
    for name, sql in TABLES.items():
        found = nightly.table_after(t, out, name)
        want = con.execute(f"SELECT {', '.join(found.columns)} FROM ({sql}) r").fetchall()
        assert want and sorted(map(str, rows_of_spark(found))) == sorted(str(tuple(map(_norm, r))) for r in want), name
    refused = nightly.table_after(t, out, nightly.REFUSED)
    assert refused.select("feed").distinct().count() >= 3
    one_by_one = {tuple(r) for r in nightly.nightly_report(t, out).collect()}
    nightly.load_nights(t, f"{out}/at_once", last=NIGHT)
    assert one_by_one == {tuple(r) for r in nightly.nightly_report(t, f"{out}/at_once").collect()}
