"""Order-dependent aggregates that stay parallel on skewed keys.

A plain ``Window.partitionBy(video_id).orderBy(frame)`` puts a whole video in
one task; a long live stream can hold a large share of all rows.  The helpers
here split the order key into fixed-size blocks: the running value is the
in-block running value plus a per-block base computed from block totals.  Each
window then holds at most one block, and the block-level window holds one row
per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "min": F.min, "max": F.max}


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    how: str = "sum",
    block_bits: int = 12,
) -> DataFrame:
    """Add ``out_col``: the running ``how`` of ``value_col`` per ``keys`` in
    ``order_col`` order, including all rows whose order value is <= the row's.

    ``how`` is ``sum``, ``min`` or ``max``.  Rows with equal order values see
    the same result (range frame), which is what per-frame counts need.
    """
    agg = _AGGS[how]
    keys = list(keys)
    blk = "_rl_block"
    base = "_rl_base"
    pre = df.withColumn(blk, F.shiftright(F.col(order_col).cast("long"), block_bits))
    in_block = Window.partitionBy(*keys, blk).orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tagged = pre.withColumn("_rl_local", agg(value_col).over(in_block))

    totals = pre.groupBy(*keys, blk).agg(agg(value_col).alias("_rl_total"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*keys, blk, agg("_rl_total").over(before).alias(base))

    joined = tagged.join(bases, on=[*keys, blk], how="left")
    if how == "sum":
        combined = F.coalesce(F.col(base), F.lit(0)) + F.col("_rl_local")
    elif how == "min":
        combined = F.least(F.col(base), F.col("_rl_local"))
    else:
        combined = F.greatest(F.col(base), F.col("_rl_local"))
    return joined.withColumn(out_col, combined).drop(blk, base, "_rl_local")


def dense_positions(df: DataFrame, order_cols: Sequence[str], out_col: str = "position") -> DataFrame:
    """Number rows 0..n-1 in ``order_cols`` order over the whole table.

    The order must be total (unique).  Rows are range-partitioned and sorted,
    tagged with their partition and in-partition index, and checkpointed so a
    retried task cannot renumber them; partition sizes (one row per partition)
    give each partition its offset.  Adds ``out_col`` and ``n_total``.
    """
    from roadlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.withColumn("_dp_part", F.spark_partition_id()).withColumn(
        "_dp_mono", F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_dp_part").agg(F.count(F.lit(1)).alias("_dp_n"))
    every = Window.orderBy("_dp_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_dp_part",
        F.coalesce(F.sum("_dp_n").over(every), F.lit(0)).alias("_dp_offset"),
        F.sum("_dp_n").over(Window.partitionBy()).alias("n_total"),
    )
    # one row per partition: bounded by the partition count, not the data
    out = tagged.join(F.broadcast(offsets), "_dp_part").withColumn(
        out_col,
        F.col("_dp_offset") + F.col("_dp_mono") - F.shiftleft(F.col("_dp_part").cast("long"), 33),
    )
    return out.drop("_dp_part", "_dp_mono", "_dp_offset")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k,
    rank_col: str = "rank",
    split_col: str | None = None,
    split_bits: int = 12,
) -> DataFrame:
    """Rows ranked 1..k per ``keys`` by ``order`` (a total order).

    ``k`` is an int or a column.  When ``split_col`` is given, the ranking is
    done in two stages: first within blocks of ``split_col`` (so a huge group
    is ranked in many tasks), then over the at most k survivors per block.
    """
    keys = list(keys)
    k_col = k if isinstance(k, Column) else F.lit(k)
    work = df
    if split_col is not None:
        blk = F.shiftright(F.col(split_col).cast("long"), split_bits)
        w1 = Window.partitionBy(*keys, blk).orderBy(*order)
        work = work.withColumn("_tk_r1", F.row_number().over(w1)).filter(F.col("_tk_r1") <= k_col).drop("_tk_r1")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return work.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k_col)


def uniform01(seed: int, *cols) -> Column:
    """A reproducible uniform value in [0, 1) from a seed and key columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def previous_in_order(
    df: DataFrame, keys: Sequence[str], order_col: str, out_col: str, block_bits: int = 12
) -> DataFrame:
    """Add ``out_col``: the largest ``order_col`` value of the same keys that
    is smaller than the row's (null for the first row).

    Inside a block it is a ``lag``; the first row of a block takes the
    maximum of earlier blocks, from a window over one row per block.
    ``order_col`` values must be distinct per key.
    """
    keys = list(keys)
    blk = "_pv_block"
    pre = df.withColumn(blk, F.shiftright(F.col(order_col).cast("long"), block_bits))
    lagged = pre.withColumn("_pv_lag", F.lag(order_col).over(Window.partitionBy(*keys, blk).orderBy(order_col)))
    maxima = pre.groupBy(*keys, blk).agg(F.max(order_col).alias("_pv_max"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    earlier = maxima.select(*keys, blk, F.max("_pv_max").over(before).alias("_pv_before"))
    return (
        lagged.join(earlier, [*keys, blk], "left")
        .withColumn(out_col, F.coalesce(F.col("_pv_lag"), F.col("_pv_before")))
        .drop(blk, "_pv_lag", "_pv_before")
    )
