"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` holds two bigint columns, the ends of each link; their direction,
    order and repetition do not matter. Returns ``node, component``, one row
    per node. Two steps alternate until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it sees.
    Chains shrink by a constant factor or better each time. Each step is an
    aggregate and an equi-join, so a node with very many links needs no single
    task of its own.
    """
    a, b = links.columns
    links = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where("node > low").distinct()
    )
    state = _state(links)
    while True:
        links = stored(_to_smallest_below(_to_smallest_above(links)))
        previous, state = state, _state(links)
        if state == previous:
            return links.select("node", F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )


def _state(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
    )


def _to_smallest_above(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("low", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    return (
        both.where("low > node").join(least, "node")
        .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
    )


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least).where("node > low").distinct()
