"""Display formats of figures on pages and printed reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.numbers import two_decimals

CURRENCY = "€"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_label(value: Column | str) -> Column:
    """Amount with two decimals and the currency sign ('12.50 €')."""
    return F.concat(two_decimals(value), F.lit(" " + CURRENCY))


def whole_number(value: Column | str) -> Column:
    """Number rounded half-to-even to a whole number, as text ('2', '4')."""
    return F.bround(_col(value).cast("double"), 0).cast("bigint").cast("string")


def general_number(value: Column | str) -> Column:
    """Shortest text of a number without a trailing '.0' ('2.5', '3')."""
    text = _col(value).cast("double").cast("string")
    return F.regexp_replace(text, r"\.0$", "")


def percent_label(value: Column | str) -> Column:
    """Percent text ('80%'); empty for a missing value."""
    c = _col(value)
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(c.cast("string"), F.lit("%")))
