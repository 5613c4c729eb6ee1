from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest


def test_display_formats(spark):
    from forecourt.functions import formats as FM

    df = spark.createDataFrame([(2.675, 2.5, 80), (3.0, 3.5, None)], "v double, n double, p int")
    got = df.select(
        FM.money_label("v").alias("m"), FM.whole_number("n").alias("w"),
        FM.general_number("v").alias("g"), FM.percent_label("p").alias("p"),
    ).collect()
    assert [tuple(r) for r in got] == [("2.68 €", "2", "2.675", "80%"), ("3.00 €", "4", "3", "")]


def test_listing_orders_are_total(spark):
    from forecourt.plans import orderings as O

    rows = spark.createDataFrame(
        [(1, "b", "10:00", None), (2, "a", "09:00", 7), (2, "a", "09:00", 5), (3, "c", None, None)],
        "task_id bigint, title string, due_time string, completion_user_id bigint",
    )
    got = [(r["task_id"], r["completion_user_id"]) for r in O.order_tasks(rows).collect()]
    assert got == [(3, None), (2, 5), (2, 7), (1, None)]
