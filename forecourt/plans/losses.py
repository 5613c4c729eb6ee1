"""Recorded losses: enriched listings, scoped totals, period figures, audits.

Facts (``losses``) are joined to the catalogue and to accounts with plain
equi-joins; Spark broadcasts the side whose size statistics are under the
broadcast threshold and falls back to a sort-merge join (with adaptive skew
splitting for the hot product) otherwise. Date conditions are expressed
twice: on the stored ``yyyy-mm-dd`` text, which reaches the Parquet scan as a
pushed filter, and on the strictly parsed day, which decides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import (
    first_of_month,
    iso_day,
    monday_of,
    month_start,
)
from forecourt.functions.numbers import (
    MONEY,
    QUANTITY_EXACT,
    exact_decimal,
    money,
    money_sum,
    two_decimals,
    value_of,
)
from forecourt.operators.fold import latest_per_key
from forecourt.operators.pairs import attach_scalars
from forecourt.operators.sequence import carry_last
from forecourt.operators.scope import scoped_rows, scoped_totals, split_viewers
from forecourt.plans import calendar
from forecourt.plans.sqlparts import ENRICHED_LOSSES, iso_day as iso_day_sql
from forecourt.plans.sqlparts import money_sum as money_sum_sql
from forecourt.plans.sqlparts import money_sum0
from forecourt.sources.tables import StationTables
from forecourt.vocabulary import LOSS_MOTIVES

# --------------------------------------------------------------------------
# building blocks


def day_on_or_after(text: Column | str, day: dt.date) -> Column:
    """Stored day text is a valid ISO day >= ``day``.

    The text comparison is implied by the parsed one (fixed-width ISO text
    orders like the date) and is what Parquet can use to skip row groups.
    """
    c = F.col(text) if isinstance(text, str) else text
    return (c >= F.lit(day.isoformat())) & (iso_day(c) >= F.lit(day))


def day_between(text: Column | str, start: dt.date, end: dt.date) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return (
        (c >= F.lit(start.isoformat()))
        & (c <= F.lit(end.isoformat()))
        & iso_day(c).between(F.lit(start), F.lit(end))
    )


def enrich_losses(losses: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Losses with product name and category and the declarer's name.

    Inner joins: losses on deleted products or unknown accounts drop;
    inactive products and accounts still join.
    """
    p = products.select(
        F.col("id").alias("_p_id"), F.col("name").alias("product_name"), "category"
    )
    u = users.select(F.col("id").alias("_u_id"), F.col("name").alias("user_name"))
    joined = losses.join(p, losses["product_id"] == p["_p_id"]).join(
        u, losses["user_id"] == u["_u_id"]
    )
    return joined.select(
        "id",
        "loss_date",
        iso_day("loss_date").alias("loss_day"),
        "product_id",
        "product_name",
        "category",
        "quantity",
        "motive",
        "value",
        "user_id",
        "user_name",
        "comment",
        "created_at",
    )


def _blank(value) -> bool:
    return value is None or (isinstance(value, str) and value.strip() == "")


def select_losses(
    enriched: DataFrame, date: str | None = None, motive: str | None = None,
    product_id: int | str | None = None,
) -> DataFrame:
    """Conjunctive optional filters; a blank parameter applies no condition."""
    out = enriched
    if not _blank(date):
        out = out.where(F.col("loss_date") == F.lit(str(date)))
    if not _blank(motive):
        out = out.where(F.col("motive") == F.lit(motive))
    if not _blank(product_id):
        out = out.where(F.col("product_id") == F.lit(int(product_id)))
    return out


def active_viewers(users: DataFrame) -> DataFrame:
    return users.where(F.col("active") == 1).select(
        F.col("id").alias("viewer_id"), "role"
    )


# --------------------------------------------------------------------------
# jobs


def losses_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star join of recorded losses with product and declarer names."""
    t = StationTables(spark, data_dir)
    return enrich_losses(t.losses, t.products, t.users)


LOSSES_ENRICHED_SQL = f"SELECT * FROM ({ENRICHED_LOSSES})"


FILTER_DATE = "2025-06-14"
FILTER_MOTIVE = "Casse"


def filter_losses(
    spark: SparkSession, data_dir: str, date: str | None = FILTER_DATE,
    motive: str | None = FILTER_MOTIVE, product_id: int | None = None,
) -> DataFrame:
    """Losses listing with optional date, motive and product filters."""
    t = StationTables(spark, data_dir)
    rows = select_losses(enrich_losses(t.losses, t.products, t.users), date, motive, product_id)
    return rows.select(
        "id", "loss_date", "product_name", "category", "quantity", "motive", "value",
        "user_name",
    )


FILTER_LOSSES_SQL = f"""
SELECT id, loss_date, product_name, category, quantity, motive, value, user_name
FROM ({ENRICHED_LOSSES}) e
WHERE loss_date = '{FILTER_DATE}' AND motive = '{FILTER_MOTIVE}'
"""


def loss_total_filtered(
    spark: SparkSession, data_dir: str, date: str | None = FILTER_DATE,
    motive: str | None = FILTER_MOTIVE, product_id: int | None = None,
) -> DataFrame:
    """Row count and value total of the filtered losses listing."""
    rows = filter_losses(spark, data_dir, date, motive, product_id)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(money_sum("value"), F.lit(0.0)).alias("total"),
    )


LOSS_TOTAL_FILTERED_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, {money_sum0('value')} AS total
FROM ({FILTER_LOSSES_SQL}) f
"""


def losses_for_viewers(
    spark: SparkSession, data_dir: str, viewer_ids=calendar.DEFAULT_VIEWERS
) -> DataFrame:
    """Which enriched losses each chosen viewer may see (role row scope)."""
    t = StationTables(spark, data_dir)
    employees, supervisors = split_viewers(t.users, viewer_ids)
    enriched = enrich_losses(t.losses, t.products, t.users)
    return scoped_rows(enriched, employees, supervisors).select("viewer_id", "id", "value")


LOSSES_FOR_VIEWERS_SQL = f"""
SELECT v.id AS viewer_id, e.id, e.value
FROM users v JOIN ({ENRICHED_LOSSES}) e
  ON v.role <> 'employe' OR e.user_id = v.id
WHERE v.id IN (4, 1)
"""


def loss_total_since(
    spark: SparkSession, data_dir: str, start: dt.date = calendar.SINCE_DAY
) -> DataFrame:
    """Per active viewer: loss value since ``start`` within the viewer's scope."""
    t = StationTables(spark, data_dir)
    facts = t.losses.where(day_on_or_after("loss_date", start)).select("user_id", "value")
    return scoped_totals(
        active_viewers(t.users), facts, [money_sum("value").alias("total")], {"total": 0.0}
    )


LOSS_TOTAL_SINCE_SQL = f"""
SELECT v.id AS viewer_id,
       coalesce((SELECT {money_sum_sql('l.value')} FROM losses l
                 WHERE {iso_day_sql('l.loss_date')} >= DATE '2025-06-16'
                   AND (v.role <> 'employe' OR l.user_id = v.id)), 0.0) AS total
FROM users v WHERE v.active = 1
"""


def _horizon_sums(as_of: dt.date) -> list[Column]:
    day = iso_day("loss_date")
    anchors = {
        "day_total": as_of,
        "week_total": monday_of(as_of),
        "month_total": first_of_month(as_of),
    }
    return [
        money_sum(F.when(day >= F.lit(anchor), F.col("value"))).alias(name)
        for name, anchor in anchors.items()
    ]


def loss_horizons(
    spark: SparkSession, data_dir: str, as_of: dt.date = calendar.AS_OF_DAY
) -> DataFrame:
    """Day, week-to-date and month-to-date totals (no upper bound), one scan."""
    t = StationTables(spark, data_dir)
    earliest = min(monday_of(as_of), first_of_month(as_of))
    facts = t.losses.where(day_on_or_after("loss_date", earliest))
    sums = facts.agg(*_horizon_sums(as_of))
    return sums.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in sums.columns])


def _horizons_sql(where: str = "TRUE") -> str:
    d = iso_day_sql("loss_date")
    return f"""
SELECT coalesce(CAST(sum(CASE WHEN {d} >= DATE '2025-06-18' THEN CAST(value AS DECIMAL(14,2)) END) AS DOUBLE), 0.0) AS day_total,
       coalesce(CAST(sum(CASE WHEN {d} >= DATE '2025-06-16' THEN CAST(value AS DECIMAL(14,2)) END) AS DOUBLE), 0.0) AS week_total,
       coalesce(CAST(sum(CASE WHEN {d} >= DATE '2025-06-01' THEN CAST(value AS DECIMAL(14,2)) END) AS DOUBLE), 0.0) AS month_total
FROM losses WHERE {where}
"""


LOSS_HORIZONS_SQL = _horizons_sql()


def report_rows(enriched: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return enriched.where(day_between("loss_date", start, end)).select(
        "id", "loss_day", "product_name", "motive", "quantity", "value",
        two_decimals("value").alias("value_text"), "user_name",
    )


def report_losses(
    spark: SparkSession, data_dir: str, start: dt.date = calendar.PERIOD_START,
    end: dt.date = calendar.PERIOD_END,
) -> DataFrame:
    """Period loss report: joined losses whose day lies in [start, end]."""
    t = StationTables(spark, data_dir)
    return report_rows(enrich_losses(t.losses, t.products, t.users), start, end)


REPORT_LOSSES_SQL = f"""
SELECT id, loss_day, product_name, motive, quantity, value,
       CAST(CAST(CAST(value AS VARCHAR) AS DECIMAL(20,2)) AS VARCHAR) AS value_text, user_name
FROM ({ENRICHED_LOSSES}) e
WHERE loss_day BETWEEN DATE '2025-06-01' AND DATE '2025-06-18'
"""


def report_loss_total(
    spark: SparkSession, data_dir: str, start: dt.date = calendar.PERIOD_START,
    end: dt.date = calendar.PERIOD_END,
) -> DataFrame:
    """Row count and total of the period loss report."""
    rows = report_losses(spark, data_dir, start, end)
    return rows.agg(
        F.count(F.lit(1)).alias("losses"),
        F.coalesce(money_sum("value"), F.lit(0.0)).alias("total"),
    )


REPORT_LOSS_TOTAL_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS losses, {money_sum0('value')} AS total
FROM ({REPORT_LOSSES_SQL}) r
"""


def losses_overview(
    spark: SparkSession, data_dir: str, as_of: dt.date = calendar.AS_OF_DAY
) -> DataFrame:
    """Losses page figures for every active viewer, in the viewer's scope."""
    t = StationTables(spark, data_dir)
    viewers = active_viewers(t.users)
    enriched = enrich_losses(t.losses, t.products, t.users).select("user_id", "value")
    visible = scoped_totals(
        viewers,
        enriched,
        [F.count(F.lit(1)).alias("visible_rows"), money_sum("value").alias("visible_total")],
        {"visible_rows": 0, "visible_total": 0.0},
    )
    earliest = min(monday_of(as_of), first_of_month(as_of))
    recent = t.losses.where(day_on_or_after("loss_date", earliest)).select(
        "user_id", "loss_date", "value"
    )
    horizons = scoped_totals(
        viewers, recent, _horizon_sums(as_of),
        {"day_total": 0.0, "week_total": 0.0, "month_total": 0.0},
    )
    return visible.join(horizons, "viewer_id").select(
        "viewer_id", F.col("visible_rows").cast("bigint"), "visible_total",
        "day_total", "week_total", "month_total",
    )


def _scoped_sql(expr: str, source: str, where: str = "TRUE") -> str:
    return (
        f"(SELECT {expr} FROM ({source}) s WHERE {where} "
        f"AND (v.role <> 'employe' OR s.user_id = v.id))"
    )


LOSSES_OVERVIEW_SQL = f"""
SELECT v.id AS viewer_id,
  {_scoped_sql('CAST(count(*) AS BIGINT)', ENRICHED_LOSSES)} AS visible_rows,
  coalesce({_scoped_sql(money_sum_sql('s.value'), ENRICHED_LOSSES)}, 0.0) AS visible_total,
  coalesce({_scoped_sql(money_sum_sql('s.value'), 'SELECT * FROM losses', iso_day_sql('s.loss_date') + " >= DATE '2025-06-18'")}, 0.0) AS day_total,
  coalesce({_scoped_sql(money_sum_sql('s.value'), 'SELECT * FROM losses', iso_day_sql('s.loss_date') + " >= DATE '2025-06-16'")}, 0.0) AS week_total,
  coalesce({_scoped_sql(money_sum_sql('s.value'), 'SELECT * FROM losses', iso_day_sql('s.loss_date') + " >= DATE '2025-06-01'")}, 0.0) AS month_total
FROM users v WHERE v.active = 1
"""


def latest_loss_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent loss of each declaring user (latest created_at, then id)."""
    t = StationTables(spark, data_dir)
    latest = latest_per_key(t.losses, ["user_id"], ["created_at", "id"], ["product_id", "value"])
    return latest.select("user_id", "id", "created_at", "product_id", "value")


LATEST_LOSS_PER_USER_SQL = """
SELECT user_id, id, created_at, product_id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rn
  FROM losses) WHERE rn = 1
"""


def loss_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses whose stored value differs from quantity x current price."""
    t = StationTables(spark, data_dir)
    p = t.products.select(F.col("id").alias("_p_id"), "unit_price")
    joined = t.losses.join(p, t.losses["product_id"] == p["_p_id"])
    current = value_of(exact_decimal("quantity", QUANTITY_EXACT), F.col("unit_price"))
    out = joined.select(
        "id", "product_id", money("value").alias("value"), current.alias("current_value")
    ).withColumn("drift", (F.col("value") - F.col("current_value")).cast(MONEY))
    return out.where(F.col("drift") != 0)


LOSS_VALUE_DRIFT_SQL = """
SELECT id, product_id, value, current_value, CAST(value - current_value AS DECIMAL(14,2)) AS drift
FROM (
  SELECT l.id, l.product_id,
         CAST(CAST(l.value AS VARCHAR) AS DECIMAL(14,2)) AS value,
         CAST(round(CAST(CAST(l.quantity AS VARCHAR) AS DECIMAL(22,8))
                    * CAST(CAST(p.unit_price AS VARCHAR) AS DECIMAL(15,5)), 2) AS DECIMAL(14,2)) AS current_value
  FROM losses l JOIN products p ON p.id = l.product_id)
WHERE value - current_value <> 0
"""


def losses_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly loss count, quantity and value per product category."""
    t = StationTables(spark, data_dir)
    p = t.products.select(F.col("id").alias("_p_id"), "category")
    dated = t.losses.withColumn("loss_day", iso_day("loss_date")).where(
        F.col("loss_day").isNotNull()
    )
    joined = dated.join(p, dated["product_id"] == p["_p_id"])
    return joined.groupBy("category", month_start("loss_day").alias("month")).agg(
        F.count(F.lit(1)).alias("losses"),
        F.sum(exact_decimal("quantity", QUANTITY_EXACT)).cast("double").alias("quantity"),
        money_sum("value").alias("total_value"),
    )


LOSSES_BY_CATEGORY_MONTH_SQL = f"""
SELECT p.category, CAST(date_trunc('month', {iso_day_sql('l.loss_date')}) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS losses,
       CAST(sum(CAST(CAST(l.quantity AS VARCHAR) AS DECIMAL(22,8))) AS DOUBLE) AS quantity,
       {money_sum_sql('l.value')} AS total_value
FROM losses l JOIN products p ON p.id = l.product_id
WHERE {iso_day_sql('l.loss_date')} IS NOT NULL
GROUP BY 1, 2
"""


def losses_by_motive_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly loss count and value per motive as stored (variants apart)."""
    t = StationTables(spark, data_dir)
    dated = t.losses.withColumn("loss_day", iso_day("loss_date")).where(
        F.col("loss_day").isNotNull()
    )
    return dated.groupBy("motive", month_start("loss_day").alias("month")).agg(
        F.count(F.lit(1)).alias("losses"), money_sum("value").alias("total_value")
    )


LOSSES_BY_MOTIVE_MONTH_SQL = f"""
SELECT motive, CAST(date_trunc('month', {iso_day_sql('loss_date')}) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS losses, {money_sum_sql('value')} AS total_value
FROM losses WHERE {iso_day_sql('loss_date')} IS NOT NULL
GROUP BY 1, 2
"""


def loss_value_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of loss value per category.

    ``percentile_approx`` keeps a mergeable sketch per group, so the hot category
    is summarised partially in every task.
    """
    t = StationTables(spark, data_dir)
    p = t.products.select(F.col("id").alias("_p_id"), "category")
    joined = t.losses.join(p, t.losses["product_id"] == p["_p_id"])
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return joined.groupBy("category").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def distinct_declarers_approx(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct declaring users per month (HyperLogLog++)."""
    t = StationTables(spark, data_dir)
    dated = t.losses.withColumn("loss_day", iso_day("loss_date")).where(
        F.col("loss_day").isNotNull()
    )
    return dated.groupBy(month_start("loss_day").alias("month")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("declarers")
    )


def product_loss_share(
    spark: SparkSession, data_dir: str, as_of: dt.date = calendar.AS_OF_DAY,
    days: int = calendar.SHARE_WINDOW_DAYS,
) -> DataFrame:
    """Each product's share of loss value over the ``days`` days to ``as_of``.

    The grand total is a one-row aggregate of the per-product totals,
    attached to each product by a broadcast of that single row.
    """
    t = StationTables(spark, data_dir)
    start = as_of - dt.timedelta(days=days - 1)
    window = t.losses.where(day_between("loss_date", start, as_of))
    p = t.products.select(F.col("id").alias("_p_id"), "name")
    per_product = (
        window.join(p, window["product_id"] == p["_p_id"])
        .groupBy("product_id", "name")
        .agg(F.count(F.lit(1)).alias("losses"), money_sum("value").alias("total_value"))
    )
    grand = per_product.agg(F.sum("total_value").alias("_grand"))
    return attach_scalars(per_product, grand).select(
        "product_id", "name", "losses", "total_value",
        (F.col("total_value") / F.col("_grand")).alias("share"),
    )


PRODUCT_LOSS_SHARE_SQL = f"""
SELECT product_id, name, losses, total_value, total_value / sum(total_value) OVER () AS share
FROM (
  SELECT l.product_id, p.name, CAST(count(*) AS BIGINT) AS losses, {money_sum_sql('l.value')} AS total_value
  FROM losses l JOIN products p ON p.id = l.product_id
  WHERE {iso_day_sql('l.loss_date')} BETWEEN DATE '2025-05-20' AND DATE '2025-06-18'
  GROUP BY 1, 2)
"""


def motive_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss motives other than the four official values, with counts."""
    t = StationTables(spark, data_dir)
    return (
        t.losses.where(~F.col("motive").isin(*LOSS_MOTIVES))
        .groupBy("motive")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


MOTIVE_VARIANTS_SQL = """
SELECT motive, CAST(count(*) AS BIGINT) AS rows FROM losses
WHERE motive NOT IN ('Péremption', 'Casse', 'Vol', 'Autre')
GROUP BY motive
"""


# --------------------------------------------------------------------------
# repeated submissions

ALIKE = ("product_id", "quantity", "motive", "loss_date", "user_id", "value", "comment")


def double_losses(rows: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Losses that repeat the one before them: ``id, kept_id, user_id, value``.

    Losses are alike when all columns of ``ALIKE`` are equal. In order of
    (created_at, id), an alike loss created at most ``gap_seconds`` after the one
    before it belongs to the same submission; ``kept_id`` is the first loss of it.
    Losses without an alike one are left out before anything is sorted. The rest
    is compared over sorted blocks, so very many alike losses are spread over
    several tasks. Alike columns are compared by a 128-bit check sum.
    """
    parts = [p for c in ALIKE for p in (F.col(c), F.col(c).isNull())]
    keyed = rows.select("id", "user_id", "value", "created_at", F.xxhash64(*parts).alias("_a"), F.xxhash64(F.lit(1), *reversed(parts)).alias("_b"))
    repeated = keyed.groupBy("_a", "_b").count().where("count > 1").select("_a", "_b")
    order = ["created_at", "id"]
    before = carry_last(keyed.join(repeated, ["_a", "_b"], "left_semi"), ["_a", "_b"], order, "created_at", "_before", False)
    # Whole and broken seconds count: a gap of 60.5 seconds is too long.
    joins = F.coalesce(F.timestamp_diff("MICROSECOND", F.col("_before"), F.col("created_at")) <= gap_seconds * 1_000_000, F.lit(False))
    first = before.withColumn("_first", F.when(~joins, F.col("id")))
    return carry_last(first, ["_a", "_b"], order, "_first", "kept_id").where("_first is null").select(
        "id", "kept_id", "user_id", "value"
    )


def drop_double_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses stored twice by a repeated submission, with the one to keep."""
    return double_losses(StationTables(spark, data_dir).losses)


def write_losses_once(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the losses table without what repeated submissions added."""
    rows = StationTables(spark, data_dir).losses
    rows.join(double_losses(rows).select("id"), "id", "left_anti").select(rows.columns).write.parquet(path)


DROP_DOUBLE_LOSSES_SQL = f"""
WITH a AS (
  SELECT *, coalesce(date_diff('microsecond', lag(created_at) OVER w, created_at) <= 60000000, false) AS again
  FROM losses WINDOW w AS (PARTITION BY {', '.join(ALIKE)} ORDER BY created_at, id)),
b AS (
  SELECT *, last_value(CASE WHEN NOT again THEN id END IGNORE NULLS)
              OVER (PARTITION BY {', '.join(ALIKE)} ORDER BY created_at, id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS kept_id
  FROM a)
SELECT id, kept_id, user_id, value FROM b WHERE again
"""


# --------------------------------------------------------------------------
# unusual days

USUAL_DAYS = 28


def unusual_days(rows: DataFrame, times: int = 10, least_days: int = 5) -> DataFrame:
    """Days on which more than ``times`` the usual value of a product was lost.

    Usual is the mean of the ``USUAL_DAYS`` calendar days before, of which at least
    ``least_days`` must have a loss. Losses without a valid day, or dated after
    they were declared, are left out. Losses are added up per product and day
    first, so a window holds a product's days, however many losses it has.
    """
    day = iso_day("loss_date")
    daily = rows.withColumn("loss_day", day).where(F.col("loss_day") <= F.to_date("created_at")).groupBy(
        "product_id", "loss_day"
    ).agg(F.count("*").alias("losses"), F.sum(F.col("value").try_cast("decimal(28,6)")).alias("_total"))
    history = Window.partitionBy("product_id").orderBy(F.unix_date("loss_day"))
    before = history.rangeBetween(-USUAL_DAYS, -1)
    days = daily.select(
        "*", F.sum("_total").over(before).alias("_before"), F.count("*").over(before).alias("_days"),
        F.min("loss_day").over(history).alias("_first"),
    )
    return days.where(
        (F.col("_days") >= least_days) & (F.datediff("loss_day", "_first") >= USUAL_DAYS)
        & (F.col("_total") * USUAL_DAYS > F.col("_before") * times)
    ).select(
        "product_id", "loss_day", "losses", F.col("_total").cast("double").alias("total"),
        (F.col("_before").cast("double") / USUAL_DAYS).alias("usual"),
    )


def unusual_loss_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which far more of a product was lost than usual, a sign of theft or spoilage."""
    return unusual_days(StationTables(spark, data_dir).losses)


UNUSUAL_LOSS_DAYS_SQL = f"""
WITH d AS (
  SELECT product_id, {iso_day_sql('loss_date')} AS loss_day, CAST(count(*) AS BIGINT) AS losses,
         sum(CAST(CAST(value AS VARCHAR) AS DECIMAL(28,6))) AS total
  FROM losses WHERE {iso_day_sql('loss_date')} <= CAST(created_at AS DATE) GROUP BY 1, 2)
SELECT a.product_id, a.loss_day, a.losses, CAST(a.total AS DOUBLE) AS total, CAST(sum(b.total) AS DOUBLE) / 28 AS usual
FROM d a JOIN d b ON b.product_id = a.product_id AND b.loss_day BETWEEN a.loss_day - 28 AND a.loss_day - 1
WHERE EXISTS (SELECT 1 FROM d c WHERE c.product_id = a.product_id AND c.loss_day <= a.loss_day - 28)
GROUP BY a.product_id, a.loss_day, a.losses, a.total
HAVING count(*) >= 5 AND a.total * 28 > 10 * sum(b.total)
"""
