"""Merging accounts that share an email."""

from __future__ import annotations

import pytest

from forecourt.plans import account_merge
from forecourt.sources.tables import StationTables
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_summary_matches_reference_sql(spark, odd_dir, which):
    data_dir = odd_dir.removesuffix("odd") + which
    found = account_merge.merge_duplicate_accounts(spark, data_dir)
    assert_same_rows(found, data_dir, account_merge.MERGE_DUPLICATE_ACCOUNTS_SQL)


def test_which_account_is_kept(spark):
    # Made-up accounts: id, active, email.
    rows = [(1, 0, "a@x.fr"), (2, 1, " A@x.fr"), (3, 1, "a@X.fr "), (4, 0, "b@x.fr"), (5, 0, "B@x.fr"), (6, 1, " "), (7, 1, ""), (8, 1, None), (9, 1, None)]
    users = spark.createDataFrame(rows, "id bigint, active int, email string")
    assert {tuple(r) for r in account_merge.merged_ids(users).collect()} == {(1, 2), (3, 2), (5, 4)}


def test_a_second_merge_changes_nothing_and_no_record_is_lost(spark, odd_dir, tmp_path):
    tables = account_merge.account_tables(StationTables(spark, odd_dir))
    once = account_merge.write_merged_accounts(tables, str(tmp_path / "once"))
    twice = account_merge.write_merged_accounts(once, str(tmp_path / "twice"))
    assert once["users"].count() < tables["users"].count()
    ids = {r.id for r in once["users"].collect()}
    removed = {r.id for r in tables["users"].collect()} - ids
    for name, rows in once.items():
        assert sorted(map(str, rows.collect())) == sorted(map(str, twice[name].collect()))
        for owner in account_merge.OWNERS.get(name, ()):
            assert not removed & {r[0] for r in rows.select(owner).distinct().collect()}
    for name, key in (("losses", "id"), ("attendance_records", "event_id")):
        assert sorted(r[0] for r in once[name].select(key).collect()) == sorted(r[0] for r in tables[name].select(key).collect())
