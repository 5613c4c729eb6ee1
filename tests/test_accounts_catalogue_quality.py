from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt.plans import accounts as AC
from forecourt.plans import quality as Q
from forecourt.sources import tables as S
from tests.conftest import assert_same_rows

ORACLE_CASES = [
    (AC.active_employees, AC.ACTIVE_EMPLOYEES_SQL),
    (AC.accounts_by_role, AC.ACCOUNTS_BY_ROLE_SQL),
    (AC.active_admin_count, AC.ACTIVE_ADMIN_COUNT_SQL),
    (AC.users_listing, AC.USERS_LISTING_SQL),
    (AC.duplicate_emails_ci, AC.DUPLICATE_EMAILS_CI_SQL),
    (AC.rename_users, AC.RENAME_USERS_SQL),
    (AC.resolve_accounts, AC.RESOLVE_ACCOUNTS_SQL),
    (Q.check_violations, Q.CHECK_VIOLATIONS_SQL),
    (Q.duplicate_keys, Q.DUPLICATE_KEYS_SQL),
    (Q.fk_orphans, Q.FK_ORPHANS_SQL),
    (Q.cascade_delete_users, Q.CASCADE_DELETE_USERS_SQL),
    (S.load_station_tables, S.LOAD_STATION_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_loader_fails_on_missing_or_mistyped_column(spark, tmp_path):
    good = spark.createDataFrame([(1, "x")], "id bigint, name string")
    good.write.parquet(str(tmp_path / "users.parquet"))
    with pytest.raises(S.SchemaMismatch, match="missing column email"):
        S.read_table(spark, str(tmp_path), "users")
    bad = spark.createDataFrame(
        [("1", 2, "c", "d", "e", 1, 5)],
        "id string, product_id bigint, category string, unit string, name string, active int, "
        "unit_price int",
    )
    bad.write.parquet(str(tmp_path / "products.parquet"))
    with pytest.raises(S.SchemaMismatch, match="column id is string"):
        S.read_table(spark, str(tmp_path), "products")


def test_positions_are_dense_and_ordered(spark):
    from forecourt.operators.sequence import positions, sequence_within

    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 5000).alias("k")
    )
    got = positions(df, ["k"]).orderBy("k").collect()
    assert [r["position"] for r in got] == list(range(1, 5001))
    seq = sequence_within(df, ["g"], ["k"]).collect()
    by_group = {}
    for r in seq:
        by_group.setdefault(r["g"], []).append((r["k"], r["seq"]))
    for rows in by_group.values():
        rows.sort()
        assert [s for _, s in rows] == list(range(1, len(rows) + 1))


def test_purged_tables_written(spark, small_dir, tmp_path):
    Q.write_purged_tables(spark, small_dir, str(tmp_path / "purged"))
    report = {r["table_name"]: r for r in Q.cascade_delete_users(spark, small_dir).collect()}
    for name, row in report.items():
        kept = spark.read.parquet(str(tmp_path / "purged" / name)).count()
        assert kept == row["rows_before"] - row["rows_removed"]


def test_replaced_dataset_is_checked_again(spark, tmp_path):
    import time

    from forecourt.sources.schemas import SCHEMAS

    path = str(tmp_path / "users.parquet")
    good = spark.createDataFrame([], SCHEMAS["users"])
    good.write.parquet(path)
    assert S.read_table(spark, str(tmp_path), "users").columns == SCHEMAS["users"].names
    assert S.read_table(spark, str(tmp_path), "users").count() == 0
    time.sleep(1.1)
    bad = spark.createDataFrame([("x",)], "id string")
    bad.write.mode("overwrite").parquet(path)
    with pytest.raises(S.SchemaMismatch):
        S.read_table(spark, str(tmp_path), "users")


def test_one_bad_file_among_many_makes_the_load_fail(spark, small_dir, tmp_path):
    users = spark.read.parquet(f"{small_dir}/users.parquet")
    folder = str(tmp_path / "users.parquet")
    users.repartition(3).write.parquet(folder)
    assert S.read_table(spark, str(tmp_path), "users").count() == users.count()
    users.drop("email").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(S.SchemaMismatch, match="missing column email"):
        S.read_table(spark, str(tmp_path), "users")
