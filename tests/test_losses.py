from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt.plans import losses as L
from tests.conftest import assert_same_rows

ORACLE_CASES = [
    (L.losses_enriched, L.LOSSES_ENRICHED_SQL),
    (L.filter_losses, L.FILTER_LOSSES_SQL),
    (L.loss_total_filtered, L.LOSS_TOTAL_FILTERED_SQL),
    (L.losses_for_viewers, L.LOSSES_FOR_VIEWERS_SQL),
    (L.loss_total_since, L.LOSS_TOTAL_SINCE_SQL),
    (L.loss_horizons, L.LOSS_HORIZONS_SQL),
    (L.report_losses, L.REPORT_LOSSES_SQL),
    (L.report_loss_total, L.REPORT_LOSS_TOTAL_SQL),
    (L.losses_overview, L.LOSSES_OVERVIEW_SQL),
    (L.latest_loss_per_user, L.LATEST_LOSS_PER_USER_SQL),
    (L.loss_value_drift, L.LOSS_VALUE_DRIFT_SQL),
    (L.losses_by_category_month, L.LOSSES_BY_CATEGORY_MONTH_SQL),
    (L.losses_by_motive_month, L.LOSSES_BY_MOTIVE_MONTH_SQL),
    (L.product_loss_share, L.PRODUCT_LOSS_SHARE_SQL),
    (L.motive_variants, L.MOTIVE_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_quantiles_within_rank_bounds(spark, odd_dir):
    out = {r["category"]: r for r in L.loss_value_quantiles(spark, odd_dir).collect()}
    from forecourt.sources.tables import StationTables

    t = StationTables(spark, odd_dir)
    p = t.products.select(F.col("id").alias("pid"), "category")
    values = (
        t.losses.join(p, t.losses.product_id == p.pid)
        .groupBy("category").agg(F.collect_list("value").alias("v")).collect()
    )
    assert values
    for row in values:
        vals = sorted(row["v"])
        n = len(vals)
        got = out[row["category"]]
        assert got["n"] == n
        for q, v in ((0.5, got["p50"]), (0.9, got["p90"])):
            # The rank interval of v (values below it .. values up to it)
            # must meet the band q*n +/- 1 %; with long runs of equal values
            # no single rank can be inside the band.
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_distinct_declarers_close_to_exact(spark, odd_dir):
    from forecourt.functions.dates import iso_day, month_start
    from forecourt.sources.tables import StationTables

    t = StationTables(spark, odd_dir)
    exact = {
        r["month"]: r["n"]
        for r in t.losses.withColumn("d", iso_day("loss_date"))
        .where(F.col("d").isNotNull())
        .groupBy(month_start("d").alias("month"))
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    }
    got = {r["month"]: r["declarers"] for r in L.distinct_declarers_approx(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n
