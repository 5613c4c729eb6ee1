from __future__ import annotations

import datetime as dt

import pytest

from forecourt.plans import attendance as A
from tests.conftest import assert_same_rows

ORACLE_CASES = [
    (A.attendance_day, A.ATTENDANCE_DAY_SQL),
    (A.attendance_kpis, A.ATTENDANCE_KPIS_SQL),
    (A.attendance_overview, A.ATTENDANCE_OVERVIEW_SQL),
    (A.attendance_by_period, A.ATTENDANCE_BY_PERIOD_SQL),
    (A.work_shifts, A.WORK_SHIFTS_SQL),
    (A.attendance_anomalies, A.ATTENDANCE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_shift_pairing_brute_force(spark):
    """Night shift across midnight, a double arrival, a stray departure."""
    T = dt.datetime
    rows = [
        (1, 1, "arrivee", T(2025, 6, 1, 22, 0)),
        (1, 2, "depart", T(2025, 6, 2, 6, 30, 59)),
        (1, 3, "depart", T(2025, 6, 2, 7, 0)),
        (1, 4, "arrivee", T(2025, 6, 3, 8, 0)),
        (1, 5, "arrivee", T(2025, 6, 3, 8, 0, 5)),
        (1, 6, "depart", T(2025, 6, 3, 12, 0)),
        (2, 7, "arrivee", T(2025, 6, 3, 9, 0)),
    ]
    df = spark.createDataFrame(
        rows, "user_id bigint, event_id bigint, event_type string, created_at timestamp_ntz"
    )
    got = sorted(tuple(r) for r in A.pair_shifts(df).select(
        "arrival_event_id", "end_at", "minutes").collect())
    expected = []
    by_user = {}
    for r in sorted(rows, key=lambda r: (r[0], r[3], r[1])):
        by_user.setdefault(r[0], []).append(r)
    for taps in by_user.values():
        for i, tap in enumerate(taps):
            if tap[2] != "arrivee":
                continue
            nxt = taps[i + 1] if i + 1 < len(taps) else None
            end = nxt[3] if nxt and nxt[2] == "depart" else None
            mins = int((end - tap[3]).total_seconds() // 60) if end else None
            expected.append((tap[1], end, mins))
    assert got == sorted(expected)
