"""Rare inputs with their results written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.functions.times import hhmmss, truncate_to_second
from forecourt.plans.accounts import decide_user_changes
from forecourt.plans.intake import validate_declarations


def test_very_large_and_small_quantities(spark):
    typed = ["1e-9", "1e15", "99999999999", "123456789012345", "-0", "0,0", "1e3", "-1e-9"]
    declarations = spark.createDataFrame(
        [(i, 4, 7 if t != "1e15" else 8, t, None, "", "", dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 2)) for i, t in enumerate(typed)],
        "decl_id bigint, user_id bigint, product_id bigint, quantity_text string, motive string, loss_date_text string, "
        "comment string, declared_at timestamp_ntz, received_at timestamp_ntz",
    )
    products = spark.createDataFrame([(7, 20.0, 1), (8, 0.0, 1)], "id bigint, unit_price double, active int")
    got = {r.decl_id: (r.status, r.value) for r in validate_declarations(declarations, products).collect()}
    low = ("non_positive_quantity", None)
    assert got == {
        0: ("ok", Decimal("0.00")), 1: ("ok", Decimal("0.00")), 2: ("value_too_large", None),
        3: ("value_too_large", None), 4: low, 5: low, 6: ("ok", Decimal("20000.00")), 7: low,
    }


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_wall_clock_ignores_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        moment = F.to_timestamp_ntz(F.lit("2025-03-30 02:30:15.25"))
        row = spark.range(1).select(hhmmss(moment), truncate_to_second(moment).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("02:30:15", "2025-03-30 02:30:15")


def test_chain_of_edits_that_wait_for_each_other(spark):
    # Made-up accounts: each edit takes the address that the edit before it gives up.
    count = 12
    users = spark.createDataFrame(
        [(i, f"n{i}", f"m{i}@x", "employe", 1, dt.datetime(2025, 1, 1)) for i in range(count + 1)],
        "id bigint, name string, email string, role string, active int, created_at timestamp_ntz",
    )
    edits = [(i, i, f"n{i}", f"m{i - 1}@x" if i else "free@x", "employe", 1, dt.datetime(2025, 2, 1, 0, i)) for i in range(count)]
    changes = spark.createDataFrame(
        edits, "change_id bigint, user_id bigint, name string, email string, role string, active int, changed_at timestamp_ntz"
    )
    assert {r.status for r in decide_user_changes(users, changes).collect()} == {"ok"}
