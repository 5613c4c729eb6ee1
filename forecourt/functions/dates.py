"""Date rules: strict ISO day parsing and period anchors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day(text: Column | str) -> Column:
    """The date written exactly as ``yyyy-mm-dd`` and valid, else null.

    ``2025-6-3``, ``03/06/2025``, `` 2025-05-02`` and ``2025-06-31`` give null,
    so a null day fails every later date comparison.
    """
    c = _col(text)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def month_start(day: Column | str) -> Column:
    return F.trunc(_col(day), "month")


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week holding ``day``."""
    return F.trunc(_col(day), "week")


def day_lit(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def monday_of(value: dt.date) -> dt.date:
    return value - dt.timedelta(days=value.weekday())


def first_of_month(value: dt.date) -> dt.date:
    return value.replace(day=1)
