"""Distributed sequence numbers and running sums.

A ``row_number()`` or running ``sum()`` over a window partitioned by a user
(or not partitioned at all) moves a whole group into one task, which breaks
when one user or the whole listing is large. These operators number rows
the way a parallel prefix sum does:

1. range-partition the rows on (group, order) and sort within partitions;
   every partition then holds a contiguous slice of the global order and
   slices are balanced by sampling, even when one group is huge;
2. tag each row with its partition and a position inside the partition,
   and checkpoint that, so every later step sees the same assignment;
3. aggregate per (partition, group) block: row count, sums, first position
   (one small row per block);
4. prefix-sum the blocks of each group over the partition index (a window
   over blocks, bounded by the number of partitions per group);
5. join the block offsets back and add the position inside the block.

Windows in steps 4 and 5 only ever hold one block or one group's blocks,
never a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.session import checkpoint_dir

_PART, _POS, _FIRST, _N = "_seq_part", "_seq_pos", "_seq_first", "_seq_n"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ranged(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(g) for g in group_cols], *[_as_col(c) for c in order_cols]]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    return ranged.checkpoint(eager=True)


def _join_blocks(
    ranged: DataFrame, blocks: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    renamed = blocks.select(
        *[F.col(c).alias(f"_blk{c}") if c == _PART or c in group_cols else F.col(c)
          for c in blocks.columns]
    )
    cond = F.col(_PART) == F.col(f"_blk{_PART}")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_blk{g}"))
    out = ranged.join(renamed, cond, "inner")
    return out.drop(f"_blk{_PART}", *[f"_blk{g}" for g in group_cols])


def sequence_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    seq_col: str = "seq",
) -> DataFrame:
    """Add ``seq_col`` = 1-based position of each row in its group's order.

    ``order_cols`` must make the order total (end with a unique column).
    With no ``group_cols`` the position is global over the DataFrame.
    """
    ranged = _ranged(df, group_cols, order_cols)
    blocks = ranged.groupBy(_PART, *group_cols).agg(
        F.count(F.lit(1)).alias(_N), F.min(_POS).alias(_FIRST)
    )
    w = (
        (Window.partitionBy(*group_cols) if group_cols else Window)
        .orderBy(_PART)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn("_seq_offset", F.coalesce(F.sum(_N).over(w), F.lit(0)))
    out = _join_blocks(ranged, blocks.drop(_N), group_cols)
    seq = F.col("_seq_offset") + F.col(_POS) - F.col(_FIRST) + F.lit(1)
    return out.withColumn(seq_col, seq.cast("bigint")).drop(
        _PART, _POS, _FIRST, "_seq_offset"
    )


def running_sum_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_col: str,
    out_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out_col`` = running sum of ``value_col`` in each group's order.

    ``inclusive`` counts the current row; otherwise the sum covers the rows
    strictly before it. ``order_cols`` must make the order total.
    """
    ranged = _ranged(df, group_cols, order_cols)
    blocks = ranged.groupBy(_PART, *group_cols).agg(
        F.sum(value_col).alias("_seq_block_sum")
    )
    w = (
        (Window.partitionBy(*group_cols) if group_cols else Window)
        .orderBy(_PART)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn(
        "_seq_offset", F.coalesce(F.sum("_seq_block_sum").over(w), F.lit(0))
    ).drop("_seq_block_sum")
    inner = Window.partitionBy(_PART, *group_cols).orderBy(_POS)
    inner = inner.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = ranged.withColumn(
        "_seq_local", F.coalesce(F.sum(value_col).over(inner), F.lit(0))
    )
    out = _join_blocks(local, blocks, group_cols)
    return out.withColumn(out_col, F.col("_seq_offset") + F.col("_seq_local")).drop(
        _PART, _POS, "_seq_offset", "_seq_local"
    )


def carry_last(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_col: str,
    out_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out_col`` = the last non-null ``value_col`` up to each row of its group.

    ``inclusive`` counts the current row; otherwise only the rows strictly
    before it. Null when there is none. With a reversed order it is the next
    value instead. ``order_cols`` must make the order total. Only the last value
    of each block is carried over to later blocks, so a group of any size is
    spread over several tasks.
    """
    ranged = _ranged(df, group_cols, order_cols)
    edge = F.max(F.when(F.col(value_col).isNotNull(), F.struct(_POS, value_col)))
    blocks = ranged.groupBy(_PART, *group_cols).agg(edge[value_col].alias("_seq_edge"))
    w = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_seq_carried", F.last("_seq_edge", ignorenulls=True).over(w)).drop("_seq_edge")
    inner = Window.partitionBy(_PART, *group_cols).orderBy(_POS)
    inner = inner.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = ranged.withColumn("_seq_local", F.last(value_col, ignorenulls=True).over(inner))
    out = _join_blocks(local, blocks, group_cols)
    return out.withColumn(out_col, F.coalesce("_seq_local", "_seq_carried")).drop(
        _PART, _POS, "_seq_local", "_seq_carried"
    )


def positions(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Add ``position`` = 1-based rank of each row in a total global order."""
    return sequence_within(df, [], order_cols, "position")
