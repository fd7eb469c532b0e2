"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every task; beyond it a shuffle join is used
# and adaptive execution splits any skewed partition.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is one small action; callers pass persisted or stored tables so
    that it is cheap. A dimension that grows past the bound simply falls back to
    a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# A key is hot when it holds at least this share of a join's fact rows; at most
# 1 / HOT_SHARE keys can be hot, so the list of hot keys is bounded.
HOT_SHARE = 0.01
SALTS = 32


def hot_keys(facts: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding at least ``share`` of ``facts``' rows (at most ``1 / share`` keys).

    Two small actions: the row count, then the keys at or over the bar. Any
    set of keys gives the same join result, so callers pass the cheapest input
    that shows the skew, such as one raw key column of a stored table.
    """
    total = facts.count()
    if total == 0:
        return []
    bar = max(1, int(total * share))
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.where(F.col("_n") >= bar).select(key).limit(int(1 / share) + 1).collect()
    return [r[0] for r in rows]


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    spread: str,
    hot: list,
    salts: int = SALTS,
    how: str = "inner",
) -> DataFrame:
    """Join many ``facts`` rows per key to at most one ``dim`` row per key.

    Rows of a hot key are spread over ``salts`` join tasks by a hash of their
    ``spread`` column; only the hot keys' ``dim`` rows are repeated, once per
    salt. Other keys join as usual. ``how`` is ``inner``, ``left_semi`` or
    ``left_anti``; the result equals ``facts.join(dim, key, how)``.
    """
    if not hot:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    f = facts.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(spread)), F.lit(salts))).otherwise(F.lit(0))
    )
    d = dim.withColumn(
        "_salt",
        F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    return f.join(d, [key, "_salt"], how).drop("_salt")
