"""Vectors compressed to short codes: each part of a vector is replaced by the nearest entry of a small codebook.

The nearest entry is found in a tree over the codebook (a geometric near-neighbour access tree). Each
node picks some entries as split points, gives every other entry to its nearest one, and stores how near and how
far each group's entries are from each split point. By the triangle inequality, one distance to a split point then rules
out whole groups. A group goes only if all of it is strictly farther than the best entry so far, with distances
rounded to the safe side; what remains is compared in integers, so ties are exact.

Codebooks are learned in rounds over all vectors. A task sums up its own vectors for each entry, so only sums
of the size of the codebooks are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.joins import hot_keys, salted_join
from shelfwise.session import materialize, temporary_tables

SPLITS = 4
# Square roots and their sums are off by much less than this share.
_ROUNDING = 1e-12


class EntryTree:
    """Exact nearest entries of a codebook, for many points at a time."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        self.entries = entries
        members = np.arange(len(entries)) if members is None else members
        self.splits = self._spread(members)
        rest = members[~np.isin(members, self.splits)]
        nearest = np.array([self._squares(entries[i], self.splits).argmin() for i in rest], np.int64)
        groups = [rest[nearest == j] for j in range(len(self.splits))]
        self.children = [EntryTree(entries, g) if len(g) else None for g in groups]
        # Least and largest distance from each split point to each group, the group's own split point included.
        spans = [[np.sqrt(self._squares(entries[i], np.append(g, s))) for g, s in zip(groups, self.splits, strict=True)] for i in self.splits]
        self.least = np.array([[d.min() for d in row] for row in spans]) * (1 - _ROUNDING)
        self.most = np.array([[d.max() for d in row] for row in spans]) * (1 + _ROUNDING)

    def _squares(self, point: np.ndarray, members: np.ndarray) -> np.ndarray:
        return ((self.entries[members] - point) ** 2).sum(axis=1)

    def _spread(self, members: np.ndarray) -> np.ndarray:
        """Split points far from each other: each is the entry farthest from those before it."""
        chosen = [members[0]]
        while len(chosen) < min(SPLITS, len(members)):
            apart = np.min([self._squares(self.entries[c], members) for c in chosen], axis=0)
            apart[np.isin(members, chosen)] = -1
            chosen.append(members[apart.argmax()])
        return np.array(chosen)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point the number of its nearest entry, the lower one on ties, and the squared distance."""
        best = np.full(len(points), len(self.entries), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        self._visit(points, np.arange(len(points)), *best)
        return best

    def _visit(self, points: np.ndarray, rows: np.ndarray, entry: np.ndarray, square: np.ndarray) -> None:
        may_hold = np.ones((len(rows), len(self.splits)), bool)
        for i, split in enumerate(self.splits):
            at = np.flatnonzero(may_hold[:, i])
            own = rows[at]
            found = ((points[own] - self.entries[split]) ** 2).sum(axis=1)
            closer = (found < square[own]) | ((found == square[own]) & (split < entry[own]))
            square[own[closer]], entry[own[closer]] = found[closer], split
            here, reach = np.sqrt(found)[:, None], np.sqrt(square[own])[:, None] * (1 + _ROUNDING)
            too_near = here * (1 - _ROUNDING) - reach > self.most[i]
            too_far = self.least[i] - here * (1 + _ROUNDING) > reach
            may_hold[at] &= ~(too_near | too_far)
        for i, child in enumerate(self.children):
            if child and may_hold[:, i].any():
                child._visit(points, rows[may_hold[:, i]], entry, square)


@dataclass(frozen=True)
class Codebooks:
    """For each part of a vector the integer entries that stand for it."""

    parts: tuple[np.ndarray, ...]

    @property
    def width(self) -> int:
        return self.parts[0].shape[1]

    def digest(self) -> str:
        """SHA-256 of all numbers by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(str(x) for part in self.parts for x in part.ravel()).encode()).hexdigest()

    def assign(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part of all vectors: the parts, their nearest entries and the squared distances."""
        for i, entries in enumerate(self.parts):
            part = vectors[:, i * self.width : (i + 1) * self.width]
            yield part, *EntryTree(entries).nearest(part)


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of one matrix, shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(``vec_id``, ``label``, ``v``): components as floor(scale * x); the label as text, so that null equals null."""
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    label = F.coalesce(F.concat(F.lit("="), F.col(label_col).cast("string")), F.lit(""))
    v = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return vectors.where(F.col(vector_col).isNotNull() & usable).select(F.col(id_col).cast("long").alias("vec_id"), label.alias("label"), v.alias("v"))


def learn_codebooks(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks | None:
    """Codebooks for the integer vectors ``v`` of ``rows``; None without rows.

    They start as the parts of the vectors with the smallest ids. In each round every part goes to its nearest entry, and
    the entry becomes the mean of its parts, rounded down; entries without parts stay.
    """
    size = rows.agg(F.max(F.size("v")), F.max(F.array_max(F.transform("v", lambda x: F.abs(x.cast("double")))))).first()
    if size[0] is None:
        return None
    width = max(1, -(-size[0] // parts))
    if parts * width * (2 * (size[1] or 0.0)) ** 2 >= 2.0**62:
        raise OverflowError("vector components are too large: squared distances could exceed 64 bits")
    first = rows.select("vec_id", "v").orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).toArrow()
    start = _matrix(first["v"].combine_chunks(), parts * width)
    books = Codebooks(tuple(start[:, i * width : (i + 1) * width] for i in range(parts)))
    for _ in range(rounds):
        after = _moved(rows, books)
        if all((a == b).all() for a, b in zip(after.parts, books.parts, strict=True)):
            break  # every further round would give the same
        books = after
    return books


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after one round."""
    shape = (len(books.parts), len(books.parts[0]), books.width)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            for i, (part, entry, _) in enumerate(books.assign(_matrix(batch.column("v"), shape[0] * shape[2]))):
                n[i] += np.bincount(entry, minlength=shape[1])
                np.add.at(total[i], entry, part)
        places = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()), pa.array(np.repeat(n, shape[2]))], ["place", "total", "n"])

    by_task = rows.select("v").mapInArrow(sums, "place bigint, total bigint, n bigint")
    found = by_task.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0")
    flat = np.stack(books.parts).ravel()
    for place, total, n in found.collect():  # one number for each component of the codebooks
        flat[place] = int(total) // n
    return Codebooks(tuple(flat.reshape(shape)))


def encode(rows: DataFrame, books: Codebooks) -> DataFrame:
    """(``vec_id``, ``label``, ``code``, ``error``) of integer vectors: two hex digits for each part, and the squared distance."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = np.zeros((batch.num_rows, len(books.parts)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for i, (_, entry, square) in enumerate(books.assign(_matrix(batch.column("v"), len(books.parts) * books.width))):
                codes[:, i] = entry
                error += square
            code = pa.array([c.tobytes().hex() for c in codes], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), code, pa.array(error)], ["vec_id", "label", "code", "error"])

    return rows.select("vec_id", "label", "v").mapInArrow(nearest, "vec_id bigint, label string, code string, error bigint")


def compress(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Codes of all vectors, with codebooks learned from them.

    Components count as floor(scale * x). Returns ``vec_id``, ``code`` (two hex digits for each part), ``error`` (the squared
    distance to what the code stands for), ``label_error`` (errors summed over equal labels, nulls together) and ``codebooks_sha256``.

    Null vectors and those with a null or non-finite component are left out. Shorter vectors count as if they ended in
    zeros, as do vectors whose length is no multiple of ``parts``. Repeated rows and ids count as often as they occur, and
    null ids come last when the first entries are taken. With fewer vectors than ``entries``, the codebooks have one entry for each.
    Components so large that a squared distance could exceed 64 bits raise an error. At most 256 entries fit a code.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds 1 to 256 entries")
    with temporary_tables(vectors.sparkSession):
        rows = materialize(whole_vectors(vectors, scale, id_col, vector_col, label_col), "whole-vectors")
        books = learn_codebooks(rows, parts, entries, rounds)
        if books is None:
            return vectors.sparkSession.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
        coded = materialize(encode(rows, books), "vector-codes", result=True)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    joined = salted_join(coded, by_label, "label", "code", hot_keys(coded, "label"))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
