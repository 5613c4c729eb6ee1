from __future__ import annotations

import pytest

from forecourt.plans import checklists as C
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (C.checklist_sections, C.CHECKLIST_SECTIONS_SQL),
        (C.checklist_flat, C.CHECKLIST_FLAT_SQL),
        (C.checklist_items, C.CHECKLIST_ITEMS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)
