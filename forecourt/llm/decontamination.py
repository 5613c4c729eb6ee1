"""Benchmark items inside documents, also with other numbers, names and units.

Texts are turned into templates: numbers, units after a number and names become
typed placeholders. Windows of template words are joined by hash. Placeholders
must then be filled consistently: within one copy, a value of the item always
becomes the same value of the document. Different values may become equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = "kg|g|mg|km|m|cm|mm|l|ml|cl|h|min|s|ms|%|€|\\$|c|f|euros?|dollars?|miles?|hours?|minutes?|seconds?|days?|years?"
#: Words that often open a sentence: capitalised, but no names.
_OPENERS = (
    "A|An|The|This|That|These|Those|There|He|She|It|Its|His|Her|They|Their|We|You|Your|Our|My|If|In|On|At|As|And|But|Or|So|Of|"
    "For|From|By|With|To|Is|Are|Was|Were|Do|Does|Did|Has|Have|Had|Can|Could|Would|Should|What|Which|Who|Whom|Whose|When|Where|"
    "Why|How|Each|Every|All|Some|After|Before|While|Then|Given|Let|Find|Compute|Calculate|Solve|"
    "Le|La|Les|Un|Une|Des|Du|De|Et|Ou|Où|En|Si|Il|Elle|Ils|Elles|Ce|Cette|Ces|Dans|Pour|Par|Sur|Avec|Que|Qui|Quel|Quelle|Quels|"
    "Quelles|Quand|Combien|Comment|Pourquoi|Der|Die|Das|Den|Dem|Ein|Eine|Einen|Einem|Einer|Und|Oder|Wenn|Wie|Wer|Wo|Wann|Warum|"
    "Welche|Welcher|Welches|Er|Sie|Es|Ist|Sind|Hat|Im|Am|Für|Mit|Von|Zu|El|Los|Las|Una|Qué|Cuál|Cuáles|Cuánto|Cuánta|Cuántos|"
    "Cuántas|Cuándo|Dónde|Cómo|Por|Para|Con|Del|Al|Son"
)
_NAME = rf"(?!(?:{_OPENERS})(?![^ ]))\p{{Lu}}\p{{Ll}}+(?![^ ])"
#: Benchmark windows sent to every executor at most, about 100 bytes each.
_BROADCAST_ROWS = 200_000


def _replaced(text: Column, *steps: tuple[str, str]) -> Column:
    """The text after some replacements. Each step is a lambda's argument to the
    next, as deeply nested replacements are evaluated many times over."""
    for pattern, new in steps:
        text = F.transform(F.array(text), _replacement(pattern, new))[0]
    return text


def _replacement(pattern: str, new: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_replace(text, pattern, new)


def _plain(text: str) -> Column:
    """The text with single blanks between words and no punctuation around them.

    Units and signs are parted from their number, endings from an apostrophe.
    """
    mark = r"[^\p{L}\p{N}%€$ ]+"
    return _replaced(
        F.col(text), (r"[ \t-\r]+", " "), ("^ | $", ""), (rf"(?<![^ ]){mark}|{mark}(?![^ ])", ""),
        (r"['’](?<=\p{L}.)(?=\p{L})", " "),
        (r"(?<![^ ])([€$]?\p{N}[\p{N}.,:/]*+)[^\p{L}\p{N}%€$ ]*(?=[\p{L}\p{N}%€$])", "$1 "),
    )


def _template(plain: Column) -> Column:
    """Placeholders for names, numbers and units; words stay in their places.

    A name is a capitalised word after a lower-case one, unless such words often
    open a sentence.
    """
    named = _replaced(plain, (rf"(?<=\p{{Ll}} ){_NAME}", "<name>"))
    return _replaced(
        F.lower(named),
        (r"(?<![^ ])[€$]?\p{N}[\p{N}.,:/]*(?![^ ])", "<number>"),
        (rf"(?<=<number> )({UNITS})(?![^ ])", "<unit>"),
    )


def template_windows(texts: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``key, place, template, slots, as_written``: every window of ``size`` template words.

    A capitalised first word may be a name or not, so the first window comes in
    both forms. Windows of which fewer than three words are ordinary ones would
    fit too much: they hold the words as written. ``slots`` has the words as
    written of the others with placeholders.
    """
    windows = F.transform(
        F.sequence(F.lit(1), F.col("_count")), lambda i: F.array_join(F.slice("_template", i, size), " ")
    )
    named = F.array_join(F.concat(F.array(F.lit("<name>")), F.slice("_template", 2, size - 1)), " ")
    first = F.when(F.regexp_like(F.col("_words")[0], F.lit(f"^{_NAME}")), F.array(named)).otherwise(F.array())
    written = F.slice("_words", F.col("place") + 1, size)
    placeholders = F.octet_length("template") - F.octet_length(F.replace("template", F.lit("<"), F.lit("")))
    has_slots = F.contains("template", F.lit("<"))
    return (
        texts.where(F.col(key).isNotNull() & F.col(text).isNotNull())
        .select(F.col(key).alias("key"), _plain(text).alias("_plain"))
        .select("key", F.split("_plain", " ").alias("_words"), F.split(_template(F.col("_plain")), " ").alias("_template"))
        .withColumn("_count", F.size("_template") - (size - 1))
        .select("key", "_words", "_count", F.when(F.col("_count") > 0, F.concat(windows, first)).alias("_windows"))
        .select("key", "_words", "_count", F.posexplode_outer("_windows").alias("place", "template"))
        .where("place is not null")
        .select("key", "_words", (F.col("place") % F.col("_count")).alias("place"), "template")
        .select(
            "key", "place",
            F.when(has_slots & (placeholders > size - 3), F.lower(F.array_join(written, " "))).otherwise(F.col("template")).alias("template"),
            F.when(has_slots & (placeholders <= size - 3), written).alias("slots"),
            (has_slots & (placeholders > size - 3)).alias("as_written"),
        )
    )


def _fillings() -> Column:
    """What the item and the document have in the place of each placeholder."""
    words = F.arrays_zip(F.split("template", " ").alias("kind"), F.col("item_slots"), F.col("slots"))
    return F.transform(
        F.filter(words, lambda w: w["kind"].startswith("<")),
        lambda w: F.struct(w["item_slots"].alias("item"), w["slots"].alias("document")),
    )


def _consistent() -> Column:
    """No value of the item becomes two values of the document."""
    return F.size(F.array_distinct("fillings.item")) == F.size("fillings")


def _short_items(
    docs: DataFrame, benchmark: DataFrame, size: int, doc_id: str, item_id: str, text: str
) -> DataFrame | None:
    """Copies of items with fewer than ``size`` words, as written but for letter case.

    None if there are no such items. One or two words are said in many texts, so
    items of that length are found only in documents that hold nothing else.
    """
    def worded(rows: DataFrame, key: str, name: str) -> DataFrame:
        plain = F.lower(_plain(text))
        return rows.where(F.col(key).isNotNull()).select(F.col(key).alias(name), F.split(plain, " ").alias("_words"))

    count = F.size("_words")
    items = worded(benchmark, item_id, "item_id").where((count < size) & (F.col("_words")[0] != "")).select(
        "item_id", F.array_join("_words", " ").alias("_phrase"), count.alias("_size")
    ).distinct()
    lengths = [r["_size"] for r in items.select("_size").distinct().collect()]  # fewer than ``size`` numbers
    if not lengths:
        return None

    def phrases(length: int) -> Column:
        starts = F.sequence(F.lit(1), count - (length - 1))
        found = F.transform(starts, lambda i: F.array_join(F.slice("_words", i, length), " "))
        return F.when(count >= length if length > 2 else count == length, found).otherwise(F.array().cast("array<string>"))

    spoken = worded(docs, doc_id, "doc_id").select(
        "doc_id", F.explode(F.array_distinct(F.concat(*map(phrases, lengths)))).alias("_phrase")
    )
    return spoken.join(items, "_phrase").select("doc_id", "item_id", F.lit(1.0).alias("coverage"))


def contaminated(
    docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.8,
    doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, coverage``.

    ``coverage`` is the share of the item's windows found in the document, at
    least ``least``. Windows of which fewer than three words are ordinary ones
    are found as written only; the share without them counts if it is larger, so
    that other values do not hide a copy. Items with fewer than ``size`` words are
    found as written only. Null and empty texts match nothing; repeated rows of an item or a
    document count once; rows without id are left out.
    """
    items = (
        template_windows(benchmark, item_id, text, size)
        .select(F.col("key").alias("item_id"), F.col("place").alias("item_place"), F.xxhash64("template").alias("hash"),
                "template", F.col("slots").alias("item_slots"), "as_written").distinct()
    )
    windows = items.groupBy("item_id").agg(
        F.countDistinct("item_place").alias("windows"),
        F.collect_set(F.when(~F.col("as_written"), F.col("item_place"))).alias("open_places"),
    )
    items = items.drop("as_written")
    if items.count() <= _BROADCAST_ROWS:
        items, windows = F.broadcast(items), F.broadcast(windows)
    found = (
        template_windows(docs, doc_id, text, size)
        .select(F.col("key").alias("doc_id"), "place", F.xxhash64("template").alias("hash"), "slots")
        .join(items, "hash")
    )
    copies = (
        found.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set("item_place").alias("places"), F.collect_set(_fillings()).alias("fillings"))
        .withColumn("fillings", F.array_distinct(F.flatten("fillings")))
    )
    open_share = F.try_divide(F.size(F.array_intersect("hits", "open_places")), F.size("open_places"))
    found = (
        copies.where(_consistent())
        .groupBy("doc_id", "item_id").agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("hits"))
        .join(windows, "item_id")
        .select("doc_id", "item_id", F.greatest(F.size("hits") / F.col("windows"), open_share).alias("coverage"))
        .where(F.col("coverage") >= least)
    )
    short = _short_items(docs, benchmark, size, doc_id, item_id, text)
    if short is None:
        return found
    return found.unionByName(short).groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))
