"""Document quality rules as one table of thresholds.

Each rule bounds a ratio of two figures of a document. ``kept_by`` turns the
table into a single column expression, so a rule is added by adding a line and
all rules are judged in one pass over the figures.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was as be with by this at are from or an not "
    "le la les de des du et en un une est que qui dans pour par sur pas au ce il "
    "der die das und ist ein eine zu den mit von im auf für nicht dem es sich auch "
    "el los las y del se con una su lo al más o como pero sus"
).split()


class Rule(NamedTuple):
    """Keep a document while ``least <= figure / per <= most``."""

    figure: str
    per: str
    least: float
    most: float
    from_words: int = 0


#: Applied to documents of at least ``from_words`` words; shorter ones pass.
RULES = (
    Rule("word_chars", "n_words", 2, 20),
    Rule("n_symbols", "n_words", 0, 0.1),
    Rule("n_dup_lines", "n_lines", 0, 0.3),
    Rule("n_stop_words", "n_words", 0.02, 1, from_words=50),
    Rule("n_upper_words", "n_words", 0, 0.5),
)


def without(text: Column, characters: str) -> Column:
    """The text less some single-byte characters."""
    return reduce(lambda kept, c: F.replace(kept, F.lit(c), F.lit("")), characters, text)


def word_list(text: Column) -> Column:
    """Words, cut at blanks, tabs and line ends."""
    plain = reduce(lambda kept, c: F.replace(kept, F.lit(c), F.lit(" ")), BLANKS[1:], text)
    return F.array_remove(F.split(plain, " "), "")


def sorted_windows(words: str, size: int = 5) -> Column:
    """Each window of ``size`` words with its place, equal windows side by side."""
    return F.array_sort(
        F.transform(
            F.sequence(F.lit(1), F.size(words) - (size - 1)),
            lambda i: F.struct(F.array_join(F.slice(words, i, size), " ").alias("window"), i.alias("place")),
        )
    )


def repeated_words(windows: str, size: int = 5) -> Column:
    """Number of words in windows that are found twice or more.

    The places of sorted windows with an equal neighbour are put in order; each
    covers the words up to the next such place, ``size`` at most.
    """
    twice = F.zip_with(
        F.slice(windows, 1, F.size(windows) - 1), F.slice(windows, 2, F.size(windows)),
        lambda a, b: F.when(a["window"] == b["window"], F.array(a["place"], b["place"])),
    )
    places = F.array_sort(F.array_distinct(F.flatten(F.array_compact(twice))))
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("total"), F.lit(-size).alias("last")),
        lambda done, place: F.struct(
            (done["total"] + F.least(F.lit(size), place - done["last"])).alias("total"), place.alias("last")
        ),
        lambda done: done["total"].cast("bigint"),
    )


def text_figures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the figures that rules and the base test use; a null text counts as empty."""
    raw = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(raw, "\n"), lambda line: without(line, BLANKS) != "")
    hashes = F.transform(
        F.sequence(F.lit(1), F.size("_words") - 4), lambda i: F.xxhash64(F.slice("_words", i, 5))
    )
    return (
        docs.withColumns({"_words": word_list(raw), "_lines": lines, "_solid": without(raw, BLANKS)})
        .withColumns(
            {
                "n_words": F.size("_words").cast("bigint"),
                "word_chars": F.char_length("_solid").cast("bigint"),
                "n_symbols": (F.octet_length("_solid") - F.octet_length(without(F.col("_solid"), SYMBOLS))).cast("bigint"),
                "n_lines": F.size("_lines").cast("bigint"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
                "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("bigint"),
                "n_upper_words": F.size(
                    F.filter("_words", lambda w: (F.upper(w) == w) & (F.lower(w) != w) & (F.char_length(w) > 1))
                ).cast("bigint"),
                "_hashes": F.when(F.size("_words") > 4, hashes),
            }
        )
        # Equal windows have equal hashes, so texts without any need no sorting.
        .withColumn("_windows", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), sorted_windows("_words")))
        .withColumn("n_repeat_words", F.coalesce(repeated_words("_windows"), F.lit(0).cast("bigint")))
        .drop("_words", "_lines", "_solid", "_hashes", "_windows")
    )


def kept_by(rules: tuple[Rule, ...]) -> Column:
    """True where a document passes every rule of the table."""
    passes = [
        (F.col("n_words") < rule.from_words)
        | F.col(rule.figure).between(rule.least * F.col(rule.per), rule.most * F.col(rule.per))
        for rule in rules
    ]
    return reduce(Column.__and__, passes, F.lit(True))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the text figures, ``base_failed`` and ``kept`` to every document.

    The base test fails texts of under 10 words and those with over a fifth of
    their words in repeated windows; ``kept`` needs that test and all rules
    passed. Null and empty texts fail. Every row is judged alone and whole;
    columns with the names of the figures are replaced.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        text_figures(docs, text).withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & kept_by(rules))
    )
