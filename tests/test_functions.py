"""Column rules on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.functions import dates, numbers


def test_quantity_intake_forms(spark):
    # Made-up typed quantities, as a form would receive them.
    texts = ["3", "2.5", "1,5", " 4 ", "0", "-2", "abc", "deux", "", "nan", "inf", "1e2",
             "2,5,0", ".5", "3.", "１２", "+1.25", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    norm = numbers.normalized_number_text("t")
    got = df.select(
        "t", numbers.is_decimal_number(norm).alias("ok"),
        numbers.parse_decimal(norm).alias("q"),
    ).collect()
    readable = {r["t"]: (r["ok"], r["q"]) for r in got}
    assert readable["1,5"] == (True, Decimal("1.50000000"))
    assert readable[" 4 "][0] and readable["1e2"][1] == Decimal("100.00000000")
    assert readable["１２"][1] == Decimal("12.00000000")
    assert readable[".5"][0] and readable["3."][0] and readable["+1.25"][0]
    for bad in ("abc", "deux", "", "nan", "inf", "2,5,0", None):
        assert readable[bad][0] is False, bad


def test_valuation_rounds_half_up_exactly(spark):
    df = spark.createDataFrame(
        [(Decimal("3"), 6.0), (Decimal("0.5"), 0.05), (Decimal("3.333"), 2.45),
         (Decimal("1.005"), 1.0), (Decimal("2"), 1.999)],
        "q decimal(22,8), p double",
    )
    got = [r[0] for r in df.select(numbers.value_of(F.col("q"), F.col("p"))).collect()]
    assert got == [Decimal("18.00"), Decimal("0.03"), Decimal("8.17"), Decimal("1.01"),
                   Decimal("4.00")]


def test_texts_of_amounts(spark):
    df = spark.createDataFrame([(2.675,), (3.0,), (0.1,), (1234567.5,)], "v double")
    got = df.select(numbers.two_decimals("v"), numbers.shortest_text("v")).collect()
    assert [tuple(r) for r in got] == [
        ("2.68", "2.675"), ("3.00", "3.0"), ("0.10", "0.1"), ("1234567.50", "1234567.5")
    ]


def test_strict_iso_days(spark):
    texts = ["2025-06-03", "2025-6-3", "03/06/2025", " 2025-05-02", "2025-06-31", "2024-02-29",
             "2025-02-29", "hier", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", dates.iso_day("t").alias("d")).collect()}
    assert got["2025-06-03"] == dt.date(2025, 6, 3)
    assert got["2024-02-29"] == dt.date(2024, 2, 29)
    assert all(got[t] is None for t in texts if t not in ("2025-06-03", "2024-02-29"))


def test_period_anchors(spark):
    df = spark.createDataFrame([(dt.date(2025, 6, 18),), (dt.date(2025, 6, 15),)], "d date")
    got = df.select(dates.week_start("d"), dates.month_start("d")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2025, 6, 16), dt.date(2025, 6, 1)), (dt.date(2025, 6, 9), dt.date(2025, 6, 1))
    ]
    assert dates.monday_of(dt.date(2025, 6, 18)) == dt.date(2025, 6, 16)


def test_wall_clock_rules_ignore_session_zone(spark):
    from forecourt.functions.times import as_utc_instant, seconds_between, wall_clock

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        # The night the clocks move forward: wall-clock arithmetic is unaffected.
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 30, 1, 30), dt.datetime(2025, 3, 30, 3, 30))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        row = df.select(
            (F.col("a") == wall_clock(dt.datetime(2025, 3, 30, 1, 30))).alias("eq"),
            seconds_between("a", "b").alias("s"),
            F.hour(F.window(as_utc_instant("a"), "1 hour").start).alias("h"),
        ).first()
        assert row["eq"] and row["s"] == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(("quantity", "price", "value"), [
    ("3", 1.85, "5.55"), ("0.0049999999999", 1.0, "0.00"), ("0.005", 1.0, "0.01"), ("1.005", 1.0, "1.01"),
    ("0." + "0016" + "6" * 40 + "7", 3.0, "0.01"), ("0." + "0016" + "6" * 40, 3.0, "0.00"),
    ("1e2", 0.125, "12.50"), ("12.5E-1", 2.0, "2.50"), ("1e-999999999999", 9.0, "0.00"), ("5e-3", 1.0, "0.01"),
    ("0" * 30 + "2.5", 2.0, "5.00"), ("1e11", 9.99, "999000000000.00"), ("1e11", 10.0, None), ("1e999999999999", 1.0, None),
    ("1e999999999999", 0.0, "0.00"), ("123456789012345.5", 0.001, "123456789012.35"), (".5", 0.01, "0.01"), ("3.", 2.0, "6.00"),
    ("٣", 2.0, "6.00"), ("9999999999999999", 0.00005, "500000000000.00"),
])
def test_declared_values_are_rounded_once(spark, quantity, price, value):
    from forecourt.functions.numbers import declared_value

    row = spark.createDataFrame([(quantity, price)], "q string, p double").select(declared_value("q", F.col("p"))).first()
    assert (None if row[0] is None else str(row[0])) == value


def test_totals_leave_no_amount_out(spark):
    from forecourt.functions.numbers import money_sum

    frame = spark.createDataFrame([(5.0,), (1e12,), (2e13,), (0.01,), (None,)], "v double")
    assert frame.agg(money_sum("v")).first()[0] == 21_000_000_000_005.01
    assert frame.union(spark.createDataFrame([(1e30,)], "v double")).agg(money_sum("v")).first()[0] == 1e30 + 2.1e13
    assert frame.where("v is null").agg(money_sum("v")).first()[0] is None
