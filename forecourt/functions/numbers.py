"""Number rules: exact money arithmetic, lenient quantity intake, percents.

Money is computed in DECIMAL. A DOUBLE cast to DECIMAL rounds half-up on
the double's shortest decimal text (2.675 -> 2.68), which is the rounding
the stations use for stored amounts and printed values.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(14, 2)
#: Amounts in totals: a sum of them still fits a DECIMAL.
MONEY_TERM = DecimalType(28, 2)
# Exact operands of quantity x price: their product needs 38 digits and 13
# decimals, so Spark keeps it exact before the final 2-decimal rounding.
QUANTITY_EXACT = DecimalType(22, 8)
PRICE_EXACT = DecimalType(15, 5)

# A decimal number as typed: sign, digits with at most one dot, optional
# exponent. \p{Nd} admits any Unicode decimal digit.
DECIMAL_NUMBER_PATTERN = r"^[+-]?(?:\p{Nd}+\.?\p{Nd}*|\.\p{Nd}+)(?:[eE][+-]?\p{Nd}+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unicode_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII equivalent."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _unicode_digits()


def ascii_digits(text: Column | str) -> Column:
    """Replace Unicode decimal digits (full-width, Arabic-Indic, ...) by 0-9."""
    return F.translate(_col(text), UNICODE_DIGITS, ASCII_DIGITS)


def normalized_number_text(text: Column | str) -> Column:
    """Trimmed text with decimal commas turned into dots."""
    return F.regexp_replace(F.trim(_col(text)), ",", ".")


def is_decimal_number(text: Column | str) -> Column:
    """True when the (already normalised) text is a finite decimal number."""
    return F.coalesce(_col(text).rlike(DECIMAL_NUMBER_PATTERN), F.lit(False))


def parse_decimal(text: Column | str, dtype: DecimalType = QUANTITY_EXACT) -> Column:
    """Exact decimal value of a normalised number text; null if unreadable."""
    return ascii_digits(text).try_cast(dtype)


def is_positive_number(text: Column | str) -> Column:
    """True when a normalised number text is above zero, however large or small."""
    digits = ascii_digits(text)
    return ~digits.startswith("-") & digits.rlike(r"^[+]?[0-9.]*[1-9]")


def declared_value(text: Column | str, unit_price: Column) -> Column:
    """Value of a typed positive quantity, rounded half-up to 2 decimals once.

    Null when the amount does not fit MONEY. Any quantity of a free product is
    worth 0. Takes quantities with any number of digits and any exponent; the
    usual ones, which QUANTITY_EXACT holds, are multiplied directly.
    """
    exact = parse_decimal(text)
    usual = ascii_digits(text).rlike(r"^[+]?[0-9]{0,14}([.][0-9]{0,8})?$")
    value = F.when(usual, value_of(exact, unit_price)).otherwise(_value_of_digits(ascii_digits(text), unit_price))
    return F.when(unit_price == 0, F.lit(0).cast(MONEY)).otherwise(value)


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, as a lambda's argument. Named
    outright, each use would hold the value's whole expression again."""
    return F.transform(F.array(value), then)[0]


def _value_of_digits(text: Column, unit_price: Column) -> Column:
    """quantity x unit_price by long multiplication of the quantity's digits.

    Cutting a product after its third decimal or later never changes how its
    second one is rounded. So the digits up to the eighth decimal are multiplied
    as one number, and of the others only what they carry over is needed.
    """
    parts = r"^[+]?([0-9]*)[.]?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
    number = lambda text: F.struct(*[
        F.regexp_extract(text, parts, i).alias(name) for i, name in enumerate(("whole", "decimals", "power"), 1)
    ])
    price = exact_decimal(unit_price)
    return _given(_given(_given(text, number), _placed_digits), lambda placed: _rounded_product(placed, price))


def _placed_digits(number: Column) -> Column:
    """``point``: digits before the decimal point, once leading zeros are gone, below
    zero if zeros follow the point; ``padded``: the digits with those zeros."""
    written, power = F.concat(number["whole"], number["decimals"]), number["power"]
    digits = F.ltrim(written, F.lit("0"))
    far = F.when(power.startswith("-"), -(10**9)).otherwise(10**9)
    shift = F.when(power == "", 0).otherwise(F.coalesce(power.try_cast("int"), far)).cast("bigint")
    point = F.length(number["whole"]) + shift - (F.length(written) - F.length(digits))
    # Farther away the digits don't matter: the amount is too large, or nothing.
    zeros = F.least(F.greatest(-point, F.lit(0)), F.lit(99)).cast("int")
    return F.struct(point.alias("point"), F.concat(F.repeat(F.lit("0"), zeros), digits).alias("padded"))


def _rounded_product(placed: Column, price: Column) -> Column:
    point, padded = placed["point"], placed["padded"]
    places = F.least(F.greatest(point, F.lit(0)), F.lit(99)).cast("int")
    head = F.rpad(F.left(padded, places + 8), places + 8, F.lit("0"))
    quantity = F.concat(F.left(head, places), F.lit("."), F.right(head, F.lit(8)))
    product = F.when(
        places <= 14, (quantity.try_cast(QUANTITY_EXACT) * price).try_cast(DecimalType(30, 13))
    ).otherwise((quantity.try_cast(DecimalType(25, 8)) * price.try_cast(DecimalType(8, 5))).try_cast(DecimalType(30, 13)))
    units = (price * 100_000).cast("bigint")
    rest = F.reverse(F.split(F.substr(padded, places + 9), ""))
    carried = F.aggregate(
        rest, F.lit(0).cast("bigint"),
        lambda carry, digit: F.call_function(
            "div", F.coalesce(digit.try_cast("bigint"), F.lit(0)) * units + carry,
            F.when(digit == "", 1).otherwise(10).cast("bigint"),
        ),
    )
    total = product + (carried.cast(DecimalType(17, 0)) * F.lit("0.0000000000001").cast(DecimalType(13, 13)))
    return (
        F.when(point > 17, F.lit(None).cast(MONEY)).when(point < -20, F.lit(0).cast(MONEY))
        .otherwise(F.round(total, 2).try_cast(MONEY))
    )


def money(value: Column | str) -> Column:
    """Amount as DECIMAL(14,2), half-up on its shortest decimal text."""
    return _col(value).try_cast(MONEY)


def exact_decimal(value: Column | str, dtype: DecimalType = PRICE_EXACT) -> Column:
    """A DOUBLE taken as its shortest decimal text, as DECIMAL."""
    return _col(value).try_cast(dtype)


def value_of(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price computed exactly, rounded half-up to 2 decimals.

    ``quantity`` is an exact DECIMAL; ``unit_price`` a DOUBLE taken as its
    shortest decimal text.
    """
    product = quantity.cast(QUANTITY_EXACT) * exact_decimal(unit_price)
    return F.round(product, 2).try_cast(MONEY)


def money_sum(value: Column | str) -> Column:
    """Order-independent exact sum of 2-decimal amounts, as DOUBLE.

    Exact for amounts below 10^26; larger ones, where a DOUBLE is far from
    exact anyway, are added as they are. None is left out.
    """
    amount = _col(value).try_cast(MONEY_TERM)
    others = F.sum(F.when(amount.isNull(), _col(value).cast("double")))
    exact = F.sum(amount).cast("double")
    return F.when(others.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + others)


def two_decimals(value: Column | str) -> Column:
    """Text with exactly two decimals, half-up on the shortest decimal text."""
    return _col(value).try_cast(DecimalType(20, 2)).cast("string")


def shortest_text(value: Column | str) -> Column:
    """Shortest decimal text with at least one decimal ('3.0', '2.5')."""
    fixed = _col(value).try_cast(DecimalType(38, 12)).cast("string")
    trimmed = F.regexp_replace(fixed, "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(
        trimmed
    )


def percent(done: Column | str, total: Column | str) -> Column:
    """Truncated percent floor(100 x done / total); 0 when total is 0."""
    d, t = _col(done), _col(total)
    return (
        F.when(t > 0, F.floor(d * F.lit(100) / t)).otherwise(F.lit(0)).cast("int")
    )
