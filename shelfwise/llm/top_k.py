"""Exact top-k inner products over a bit-sliced index.

Vectors are scaled to integers. A block of rows stores each component as bit
slices, one bitmap over the rows for each bit. A query's score of
all rows of a block is then a sum of shifted bitmaps, added with full-adder bitmap
arithmetic. The index holds quantised components (the lowest bits are left out), so
the sums bound the scores from both sides: walking the sum's slices from the most
significant one down gives the k-th largest value, and the rows that can still
reach it are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

BLOCK_ROWS = 4096
BLOCK_QUERIES = 8192
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
# Bitmaps that a step of the addition holds at once.
_STEP_BITMAPS = 8192


def scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(``id``, ``v``): components as floor(scale * x); vectors with a null or non-finite one are left out."""
    x = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), x.cast("array<bigint>").alias("v"))


def _pack(bits: np.ndarray) -> np.ndarray:
    """Bitmaps of 64-bit words from rows of booleans."""
    spare = -bits.shape[-1] % 64
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, spare)])
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


class SliceIndex:
    """Bit slices of a block of integer vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, dropped_bits: int):
        self.ids, self.rows, self.shift = ids, rows, dropped_bits
        low = rows.min(axis=0) if len(rows) else np.zeros(rows.shape[1], np.int64)
        above = (rows - low) >> dropped_bits
        self.bits = max(1, int(above.max(initial=0)).bit_length())
        planes = np.stack([(above.T >> b) & 1 for b in range(self.bits)], 1).astype(bool)
        # For each component its slices, then their complements for negative weights, then an empty one.
        both = _pack(np.concatenate([planes, ~planes], 1))
        self.slices = np.concatenate([both.reshape(-1, both.shape[-1]), np.zeros((1, both.shape[-1]), np.uint64)])
        self.valid = _pack(np.ones(len(ids), bool))

    def _weighted(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each power of two the slices that a query adds there, filled up with the empty slice."""
        n, dims = queries.shape
        size = np.abs(queries)
        by_power: list[list[np.ndarray]] = [[] for _ in range(int(size.max(initial=0)).bit_length() + self.bits)]
        base = np.arange(dims) * 2 * self.bits + np.where(queries < 0, self.bits, 0)
        for w in range(int(size.max(initial=0)).bit_length()):
            on = (size >> w) & 1 == 1
            for b in range(self.bits):
                by_power[w + b].append(np.where(on, base + b, len(self.slices) - 1))
        out = []
        for parts in by_power:
            at = np.sort(np.concatenate([*parts, np.empty((n, 0), np.int64)], 1).astype(np.int64), axis=1)
            out.append(at[:, : int((at < len(self.slices) - 1).sum(axis=1).max(initial=0))])
        return out

    def sums(self, queries: np.ndarray) -> list[np.ndarray]:
        """Bit slices of each query's weighted sum, least significant first."""
        out, carried = [], np.empty((len(queries), 0, self.slices.shape[1]), np.uint64)
        powers = self._weighted(queries)
        while powers or carried.shape[1]:
            here = self.slices[powers.pop(0)] if powers else carried[:, :0]
            here, carries = np.concatenate([here, carried], 1), []
            while here.shape[1] > 1:
                third = max(1, here.shape[1] // 3)
                a, b = here[:, :third], here[:, third : 2 * third]
                if here.shape[1] == 2:
                    carries.append(a & b)
                    here = a ^ b
                    continue
                c, half = here[:, 2 * third : 3 * third], a ^ b
                carries.append((a & b) | (half & c))
                here = np.concatenate([half ^ c, here[:, 3 * third :]], 1)
            out.append(here[:, 0] if here.shape[1] else np.zeros((len(queries), self.slices.shape[1]), np.uint64))
            carried = np.concatenate(carries, 1) if carries else carried[:, :0]
        return out

    def top(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, and the positions and scores of its ``k`` best rows of other ids."""
        per_query = max(1, int(np.bitwise_count(np.abs(queries)).sum(axis=1).max(initial=1)) * self.bits)
        step = max(1, _STEP_BITMAPS // per_query)
        for first in range(0, len(queries), step):
            part = queries[first : first + step]
            sums = self.sums(part)
            mine = ids[first : first + step, None] == self.ids
            open_rows = self.valid & ~_pack(mine)
            # The k-th largest sum, bit by bit from the top.
            among, wanted, kth = open_rows.copy(), np.full(len(part), k), np.zeros(len(part), np.int64)
            for power in reversed(range(len(sums))):
                ones = among & sums[power]
                n = np.bitwise_count(ones).sum(axis=1)
                enough = n >= wanted
                kth |= enough.astype(np.int64) << power
                wanted = np.where(enough, wanted, wanted - n)
                among = np.where(enough[:, None], ones, among & ~sums[power])
            # Dropped bits add less than one unit of each component's weight.
            least = np.maximum(0, kth - np.abs(part).sum(axis=1))
            above, equal = np.zeros_like(open_rows), open_rows.copy()
            for power in reversed(range(len(sums))):
                wants = np.where((least >> power) & 1, _ALL, np.uint64(0))[:, None]
                above |= equal & sums[power] & ~wants
                equal &= ~(sums[power] ^ wants)
            may = np.unpackbits((above | equal).view(np.uint8), axis=1, bitorder="little")[:, : len(self.ids)]
            for i, row in enumerate(may):
                at = np.flatnonzero(row)
                scores = self.rows[at] @ part[i]
                best = np.lexsort((self.ids[at], -scores))[:k]
                yield first + i, at[best], scores[best]


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """Vectors as rows of one integer matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), dims), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def bits_to_drop(rows: np.ndarray, queries: np.ndarray, least: int) -> int:
    """How many low bits an index of ``rows`` leaves out, so that its sums for ``queries`` fit into 64 bits.

    Raises OverflowError where the inner products themselves might not fit.
    """
    sizes, largest = np.abs(queries.astype(float)), np.abs(rows.astype(float)).max(axis=0)
    total = sizes.sum(axis=1).max()
    # The scores' bound is rounded, so it keeps a little distance.
    if max(2 * total, largest.max(), (sizes @ largest).max() / 2 * (1 + 1e-9)) >= 2.0**62:
        raise OverflowError("vector components are too large: inner products could exceed 64 bits")
    spread = int((rows.max(axis=0) - rows.min(axis=0)).max())
    return max(least, spread.bit_length() + int(total).bit_length() - 62)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dropped_bits: int = 2,
) -> DataFrame:
    """For every query vector the ``k`` rows of ``vectors`` with the largest inner product.

    Components count as floor(scale * x). A row never answers a query of its own id; ties go to the
    smaller id, and all rows are returned if there are fewer than ``k``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``.

    Null vectors, null ids and vectors with a null or non-finite component take no part. Components so
    large that an inner product could exceed 64 bits raise an error. Vectors of different lengths are compared as if the shorter
    ended in zeros. A repeated row of ``vectors`` counts as often as it occurs; a
    repeated query row is answered once.
    """
    rows = materialize(scaled(vectors, id_col, vector_col, scale).groupBy("id", "v").agg(F.count(F.lit(1)).alias("n")), "vectors")
    asked = materialize(scaled(queries, id_col, vector_col, scale).distinct(), "query-vectors")
    n_rows, n_asked = rows.count(), asked.count()
    row_blocks, query_blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_asked // BLOCK_QUERIES) or 1

    def spread(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = {"query_id": [], "query_hash": [], "vec_id": [], "score": [], "n": []}
        if len(left) and len(right):
            dims = max(left["v"].map(len).max(), right["v"].map(len).max(), 1)
            rows, sought = _matrix(left["v"], dims), _matrix(right["v"], dims)
            index = SliceIndex(left["id"].to_numpy(np.int64), rows, bits_to_drop(rows, sought, dropped_bits))
            ids, hashes, n = right["id"].to_numpy(np.int64), right["h"].to_numpy(np.int64), left["n"].to_numpy(np.int64)
            for q, at, scores in index.top(ids, sought, k):
                found = (np.full(len(at), ids[q]), np.full(len(at), hashes[q]), index.ids[at], scores, n[at])
                for column, values in zip(columns.values(), found, strict=True):
                    column.append(values)
        return pd.DataFrame({c: np.concatenate([np.empty(0, np.int64), *v]) for c, v in columns.items()})

    blocks = spread(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("row_block", "query_block")
    sought = spread(asked.withColumn("h", F.xxhash64("v")), "query_block", query_blocks, "row_block", row_blocks)
    found = blocks.cogroup(sought.groupBy("row_block", "query_block")).applyInPandas(
        search, "query_id bigint, query_hash bigint, vec_id bigint, score bigint, n bigint"
    )
    best = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least("n", F.lit(k)))))
    return (
        each.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
