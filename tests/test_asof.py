"""Joins to the state of a moment, compared with one-by-one searches."""

from __future__ import annotations

import datetime as dt
import random
from forecourt.plans import attendance
from tests.conftest import assert_same_rows

START = dt.datetime(2025, 1, 1)


def test_losses_on_shift_matches_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert_same_rows(attendance.losses_on_shift(spark, data_dir), data_dir, attendance.LOSSES_ON_SHIFT_SQL)
