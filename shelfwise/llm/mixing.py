"""Mixing sources to target weights by balanced sampling with the cube method.

A source's target divided by its size says how often each of its documents is taken: some whole times, and
once more with a fractional probability. The cube method settles the fractions: it moves
the probabilities of three documents at a time in the direction that changes neither the
expected number of documents nor that of words, until one of the three is decided. At most two documents of a group
stay open; those of all groups are settled together in the same way, until only a last
few are left, for which the number of words is kept as well as possible.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.joins import broadcast_if_small
from shelfwise.session import materialize

GROUP_ROWS = 4096
# Cells of a source that are taken or left as a whole where texts would have to be moved otherwise.
CELLS = 1 << 14
_EPS = 1e-9


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to (``source``, ``source_size``).

    Sources by code point, null last, take ``weights`` in turn and divide ``share`` times the total size. No target exceeds
    ``most`` times the source's size; what is left over goes to the others by weight. With sources ordered by
    size per weight, those up to some place are full and the rest get equal amounts per weight.
    """
    weight = F.array(*map(F.lit, map(float, weights)))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    known = sources.withColumn("weight", F.element_at(weight, (turn % len(weights) + 1).cast("int")))
    known = known.withColumn("most", F.col("source_size") * F.lit(most))
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    whole = Window.partitionBy()
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    known = known.withColumn("level", left / F.sum("weight").over(after))
    free = F.when(F.col("most") > F.col("weight") * F.col("level"), F.col("level"))
    known = known.withColumn("level", F.max(free).over(whole))
    return known.select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target"))


def settle(chances: np.ndarray, sizes: np.ndarray, seed: int, land: bool, counts: np.ndarray | None = None) -> np.ndarray:
    """Move ``chances`` to 0 or 1, keeping their sums weighted by ``counts`` (default: all 1) and by ``sizes``.

    Without ``land`` up to two entries may stay between 0 and 1. With it these are decided too: first
    the weighted sum is kept for two, then the last one is drawn, and the small error that this leaves is mended.
    Entries are taken in the given order.
    """
    out, rng, open_ones = chances.astype(float).tolist(), random.Random(seed), []
    size = sizes.tolist()
    count = [1] * len(size) if counts is None else counts.tolist()

    def move(units: list[int], direction: tuple[float, ...]) -> None:
        up = down = float("inf")
        for i, d in zip(units, direction, strict=True):
            if d:
                room = ((1 - out[i]) / d, out[i] / d) if d > 0 else (out[i] / -d, (1 - out[i]) / -d)
                up, down = min(up, room[0]), min(down, room[1])
        step = up if rng.random() * (up + down) < down else -down
        for i, d in zip(units, direction, strict=True):
            out[i] += step * d
            out[i] = 0.0 if out[i] < _EPS else 1.0 if out[i] > 1 - _EPS else out[i]
        open_ones[:] = [i for i in open_ones if 0 < out[i] < 1]

    for i, p in enumerate(out):
        if not _EPS < p < 1 - _EPS:
            out[i] = float(round(p))
            continue
        open_ones.append(i)
        if len(open_ones) == 3:
            (a, b, c), (k, m, n) = ([own[j] for j in open_ones] for own in (size, count))
            direction = (b * n - c * m, c * k - a * n, a * m - b * k)
            move(list(open_ones), direction if any(direction) else (1.0, -k / m, 0.0))
    while land and open_ones:
        if len(open_ones) == 2:
            a, b = (size[j] for j in open_ones)
            move(list(open_ones), (1.0, -a / b) if a and b else (1.0, -1.0))
        else:
            move(list(open_ones), (1.0,))
    return _corrected(np.array(out), chances, sizes) if land else np.array(out)


def _corrected(out: np.ndarray, chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Reverse single decisions as long as that brings the weighted sum closer to the expected one."""
    free = np.flatnonzero((chances > _EPS) & (chances < 1 - _EPS))
    off = float(((out - chances) * sizes).sum())
    while len(free):
        after = np.abs(off + (1 - 2 * out[free]) * sizes[free])
        best = int(after.argmin())
        if after[best] >= abs(off) - _EPS:
            break
        i = free[best]
        off += (1 - 2 * out[i]) * sizes[i]
        out[i] = 1 - out[i]
    return out


def _settle_groups(units: DataFrame, groups: Column) -> DataFrame:
    """One round of the cube method within each source and group; a source's only group is settled fully."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=False, kind="stable", na_position="last")
        seed = int(rows["size"].sum()) * 1_000_003 + len(rows)
        rows["chance"] = settle(rows["chance"].to_numpy(), rows["size"].to_numpy(), seed, bool(rows["parts"].iloc[0] <= 1), rows["documents"].to_numpy())
        return rows.drop(columns=["part", "parts"])

    schema = ", ".join(f"{c} {t}" for c, t in units.dtypes)
    units = units.withColumn("parts", F.greatest(F.lit(1), groups).cast("long"))
    return units.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), "parts")).groupBy("source", "part").applyInPandas(run, schema)


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often each document is taken so that sources come near their targets (see ``targets``).

    Returns for every row ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words taken,
    repeats counted). A document is taken at most ``most`` times, rounded up. Null or blank texts have size 0; null
    is a source of its own. The same rows give the same result in any order or partitioning.
    """
    one = F.lit(1).cast("long").alias("documents")
    return _mix(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", n_words(F.col("text")).alias("size"), one), weights, share, most)


def _mix(units: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``mix`` for units of one or more ``documents`` with a common ``size``."""
    sized = materialize(units, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    aimed = targets(sources, weights, share, most).withColumnRenamed("source", "s")
    aimed = materialize(aimed.join(sources.select(F.col("source").alias("t"), "n"), F.col("s").eqNullSafe(F.col("t"))).drop("t"), "targets")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    units = sized.join(aimed, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("whole", F.floor(rate))
    units = units.withColumn("chance", rate - F.col("whole"))
    groups = -(-(aimed.agg(F.max("n")).first()[0] or 0) // GROUP_ROWS)
    parts, done = F.ceil(F.col("n") / GROUP_ROWS), None
    while True:
        state = materialize(_settle_groups(units, parts), "mix")
        settled = state.where("chance <= 0 or chance >= 1")
        done = settled if done is None else done.unionByName(settled)
        if groups <= 1:
            break
        # Each group leaves two documents at most.
        units = state.where("chance > 0 and chance < 1")
        groups = -(-2 * groups // GROUP_ROWS)
        parts = F.lit(groups)
    copies = (F.col("whole") + F.round("chance")).cast("long")
    return done.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with every row repeated so that sources come near their targets (see ``targets``); columns unchanged.

    The documents of a source are dealt to at most ``CELLS`` cells by a hash of their id, and ``mix`` decides on whole cells. So
    the decisions are few however many documents there are, and no text has to be moved to meet them. A source with
    far fewer documents is in effect mixed document by document. Rows with the same id and source are taken equally often.
    """
    cell = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(CELLS))
    sizes = docs.select("source", cell.alias("doc_id"), n_words(F.col("text")).alias("size")).groupBy("source", "doc_id")
    cells = sizes.agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents"))
    counts = _mix(cells, weights, share, most).where("copies > 0")
    counts = materialize(counts.select(F.col("source").alias("shelfwise_source"), F.col("doc_id").alias("shelfwise_cell"), "copies"), "copies")
    same = (cell == F.col("shelfwise_cell")) & docs["source"].eqNullSafe(F.col("shelfwise_source"))
    taken = docs.join(broadcast_if_small(counts.withColumnRenamed("copies", "shelfwise_copies")), same)
    repeats = F.explode(F.sequence(F.lit(1), F.col("shelfwise_copies")))
    return taken.withColumn("shelfwise_copy", repeats).select(*[taken[c] for c in docs.columns])
