"""Running counts and dense numbering in a global order, without a global window.

A window over a whole table runs in one task. Instead, rows are cut into
fixed-size blocks of their order key; each block is numbered by a window
partitioned on the block, and a per-block totals table (one row per block,
``1 / block_size`` of the data) supplies the offsets. The result depends only on
the data, never on how the input was split, so a recomputed task gives the same
numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 17


def block_of(position: Column, block_size: int) -> Column:
    """Block number of a 1-based position."""
    return F.floor((position.cast("long") - 1) / F.lit(block_size)).cast("long")


def running_counts(
    df: DataFrame,
    group_col: str | None,
    order_col: str | list[str],
    counters: dict[str, Column],
    block_size: int = DEFAULT_BLOCK,
    block_col: str = "_block",
    store: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add inclusive running counts of boolean ``counters``.

    Rows are ordered by ``group_col`` (when given) then ``order_col`` (one name or
    a list, the first a 1-based position that sets the block), which must be
    unique within the group. For each counter ``name`` two columns are added:
    ``name`` counts over the whole table, ``name + '_in_group'`` within the row's
    group. ``block_col`` is kept so later joins can use it as a salt.

    The rows with their counts within the block are used twice, for the blocks' totals and for the result. ``store`` may
    write them to a table and read it back, so that ``df`` is computed once.
    """
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    keys = ([group_col] if group_col else []) + [block_col]
    base = df.withColumn(block_col, block_of(F.col(order_cols[0]), block_size))
    for name, cond in counters.items():
        base = base.withColumn("_n_" + name, F.when(cond, F.lit(1)).otherwise(F.lit(0)))
    w_local = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = base
    for name in counters:
        local = local.withColumn("_l_" + name, F.sum("_n_" + name).over(w_local))
    local = store(local.drop(*["_n_" + name for name in counters]))
    totals = local.groupBy(*keys).agg(*[F.max("_l_" + name).alias("_t_" + name) for name in counters])
    w_global = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    cols = [
        F.coalesce(F.sum("_t_" + n).over(w_global), F.lit(0)).alias("_g_" + n) for n in counters
    ]
    if group_col:
        w_group = (
            Window.partitionBy(group_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
        )
        cols += [
            F.coalesce(F.sum("_t_" + n).over(w_group), F.lit(0)).alias("_f_" + n) for n in counters
        ]
    offsets = store(totals.select(*keys, *cols))
    out = local.join(offsets, keys)
    for name in counters:
        out = out.withColumn(name, F.col("_g_" + name) + F.col("_l_" + name))
        if group_col:
            out = out.withColumn(name + "_in_group", F.col("_f_" + name) + F.col("_l_" + name))
    drop = [p + n for n in counters for p in ("_l_", "_g_", "_f_")]
    return out.drop(*[c for c in drop if c in out.columns])


def dense_number(
    df: DataFrame,
    order_col: str | list[str],
    name: str,
    block_size: int = DEFAULT_BLOCK,
    group_col: str | None = None,
) -> DataFrame:
    """Number rows 1..N in (``group_col``, ``order_col``) order with no gaps."""
    return running_counts(
        df, group_col, order_col, {name: F.lit(True)}, block_size, block_col="_nblock"
    ).drop("_nblock", name + "_in_group")


def exclusive_prefix_sum(
    df: DataFrame,
    order_col: str,
    value: Column,
    name: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows strictly before, by ``order_col``.

    ``order_col`` is a dense 1-based sequence (such as a record number), so the
    blocks are even.
    """
    blk = "_pblock"
    base = df.withColumn(blk, block_of(F.col(order_col), block_size)).withColumn(
        "_pv", F.coalesce(value.cast("long"), F.lit(0))
    )
    w_local = Window.partitionBy(blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("_pl", F.coalesce(F.sum("_pv").over(w_local), F.lit(0)))
    totals = base.groupBy(blk).agg(F.sum("_pv").alias("_pt"))
    w_global = Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(blk, F.coalesce(F.sum("_pt").over(w_global), F.lit(0)).alias("_po"))
    return (
        local.join(offsets, blk)
        .withColumn(name, F.col("_po") + F.col("_pl"))
        .drop(blk, "_pv", "_pl", "_po")
    )
