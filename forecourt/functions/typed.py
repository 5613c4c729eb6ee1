"""Texts as people type them into forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every white-space character that a form strips from both ends of a field.
WHITE_SPACE = "".join(
    map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
              0x202F, 0x205F, 0x3000])
)


def typed(text: Column | str) -> Column:
    """A form field without the white space around it."""
    return F.trim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))
