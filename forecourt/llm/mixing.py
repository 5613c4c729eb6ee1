"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times it should occur in the mix. The
rates meet a token target for each source and otherwise stay as close to 1 as
they can, measured by relative entropy. The dual of this convex problem has one
unknown for each source, its tilt, and a document's rate is

    exp(tilt * size / (size + mean size of the source)),  at most ``max_copies``.

The share of its own size in the exponent is what a document weighs in the
constraint against what it weighs in the entropy (a document counts as much as a
mean one and its own size together). So long documents take up most of the
change, but none is tilted out of the mix.

The tilts are found by Newton steps for all sources at once. Documents of a
source and size have the same rate, so each step is one aggregate over the
distinct sizes, not over the corpus. Rates are then rounded to whole copies, from
the longest documents down, with what is over or missing handed on to shorter
ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import stored
from forecourt.operators.sequence import positions, sequence_within

_EXACT = "decimal(38,9)"  # sums of decimals don't depend on the order of their rows


def count_words(text: str) -> F.Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_copies: int) -> DataFrame:
    """Token target of each source.

    ``sizes`` has ``source`` and ``size``, one row for each document. Sources in
    the order of their names, null last, get the ``weights`` in turn and share
    ``total_share`` times all tokens. No target exceeds ``max_copies`` times its
    source's size; what a source can't take goes to the others by weight.
    Returns ``source, number, documents, source_size, target``.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = positions(sources, [F.col("source").isNull(), "source"]).withColumnRenamed("position", "number")
    given = F.array(*map(F.lit, map(float, weights)))
    sources = stored(
        sources.withColumn("weight", F.get(given, ((F.col("number") - 1) % len(weights)).cast("int")))
        .withColumn("most", (max_copies * F.col("source_size")).cast("double"))
    )
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * level >= F.col("most")
        free, taken, found = sources.agg(
            F.sum(F.when(~is_full, F.col("weight"))), F.sum(F.when(is_full, F.col("most"))), F.count(F.when(is_full, 1))
        ).first()
        if found == full or not free:
            break
        level, full = (total - (taken or 0)) / free, found
    target = F.least("most", F.col("weight") * level) if free else F.col("most")
    return sources.select("source", "number", "documents", "source_size", target.alias("target"))


def entropy_rates(cells: DataFrame, sources: DataFrame, max_copies: int, tolerance: float = 1e-7) -> DataFrame:
    """Rate of each source and size.

    ``cells`` has ``number`` (of the source), ``size`` (over 0) and ``documents``;
    ``sources`` is what ``source_targets`` returns. Ends when every source's
    tokens are within ``tolerance`` of its target. Newton steps that leave the
    interval known to hold the answer are replaced by halving it.
    """
    limit = math.log(max_copies)
    start = F.log(F.col("target") / F.col("source_size"))
    sources = sources.where("source_size > 0").select(
        "number", "target", (F.col("source_size") / F.col("documents")).alias("mean"),
        F.when(F.col("target") >= max_copies * F.col("source_size"), float("inf"))
        .when(F.col("target") <= 0, float("-inf")).otherwise(start).alias("tilt"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"),
    )
    share = F.col("size") / (F.col("size") + F.col("mean"))
    exponent = F.least(F.col("tilt") * share, F.lit(limit))
    rate = F.least(F.exp(exponent), F.lit(float(max_copies)))
    tokens = F.col("documents") * F.col("size") * rate
    tilts = sources
    while True:
        sums = cells.join(tilts, "number").groupBy("number").agg(
            (F.sum(tokens.cast(_EXACT)).cast("double") - F.first("target")).alias("over"),
            F.sum(F.when(exponent < limit, tokens * share).otherwise(0).cast(_EXACT)).cast("double").alias("slope"),
        )
        state = stored(tilts.join(sums, "number"))
        open_ones = F.abs("tilt") < float("inf")
        open_ones &= F.abs("over") > F.greatest(F.lit(1e-3), tolerance * F.col("target"))
        if state.where(open_ones).isEmpty():
            return cells.join(state, "number").select("number", "size", "documents", rate.alias("rate"))
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.col("over") / F.when(F.col("slope") > 0, F.col("slope"))
        middle = (
            F.when(high == float("inf"), 2 * F.abs(low) + 1)
            .when(low == float("-inf"), -2 * F.abs(high) - 1).otherwise((low + high) / 2)
        )
        inside = F.coalesce((step > low) & (step < high), F.lit(False))
        tilts = state.select(
            "number", "target", "mean",
            F.when(open_ones, F.when(inside, step).otherwise(middle)).otherwise(F.col("tilt")).alias("tilt"),
            low.alias("low"), high.alias("high"),
        )


def whole_copies(rates: DataFrame, max_copies: int) -> DataFrame:
    """Copies of all documents of a source and size together (``number, size, copies``).

    One task rounds all sizes of a source in turn. It gets one row for each
    distinct size; n different sizes need a source of n * n / 2 tokens, so even
    10^13 tokens make fewer than five million rows.
    """

    def rounded(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size", ascending=False)
        due, copies = 0.0, []
        for size, documents, rate in zip(cells["size"], cells["documents"], cells["rate"]):
            due += documents * size * rate
            copies.append(min(max(round(due / size), 0), max_copies * documents))
            due -= copies[-1] * size
        return pd.DataFrame({"number": cells["number"], "size": cells["size"], "copies": copies})

    return rates.groupBy("number").applyInPandas(rounded, "number bigint, size bigint, copies bigint")


def mix_sources(
    docs: DataFrame, weights: Sequence[float], total_share: float, max_copies: int,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """How often each document occurs in the mix.

    Returns ``doc_id, size`` (words)``, source_size, target`` (words of the
    document's source before and in the mix)``, copies``, one row for each given
    row. A null source is a source of its own. Null, empty and blank texts have
    no words and get no copies. Which documents of a source and size get one copy
    more depends on their ids alone, so a second run agrees; repeated rows are
    documents of their own. Other columns are left out.
    """
    sizes = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(text).alias("size")
    ))
    sources = stored(source_targets(sizes, weights, total_share, max_copies))
    names = sources.select(F.col("source").alias("_source"), "number", "source_size", "target")
    sized = sizes.join(names, sizes["source"].eqNullSafe(names["_source"])).drop("source", "_source")
    cells = stored(sized.where("size > 0").groupBy("number", "size").agg(F.count("*").alias("documents")))
    rates = entropy_rates(cells, sources, max_copies)
    copies = whole_copies(rates, max_copies).join(cells, ["number", "size"]).select(
        F.col("number").alias("_number"), F.col("size").alias("_size"), "copies", "documents"
    )
    placed = sequence_within(sized, ["number", "size"], [F.xxhash64("doc_id"), "doc_id"], "place")
    each = F.floor(F.col("copies") / F.col("documents"))
    more = (F.col("place") <= F.col("copies") - each * F.col("documents")).cast("bigint")
    return placed.join(
        copies, (F.col("number") == F.col("_number")) & (F.col("size") == F.col("_size")), "left"
    ).select("doc_id", "size", "source_size", "target", F.coalesce(each + more, F.lit(0)).alias("copies"))
