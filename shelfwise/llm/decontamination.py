"""Finding benchmark items inside documents by SimHash of item-sized windows.

A window of a document that is as long as an item gets a 128-bit SimHash of its word
shingles. The fingerprints of the items are listed by the values of eight blocks of 16
bits: a fingerprint within the search radius differs in at most an eighth of
the radius in one block at least, so looking up every value that near in every block finds all of
them, and few others. At a similarity of 0.8 fingerprints differ in 19 bits on average, and one pair in 500 differs in
more than the radius of 31. The candidates are then compared by exact weighted shingle similarity. A shingle weighs
as much as it occurs in the window or the item, so whether an item is found does not depend on the other items.

Similar windows share at least one shingle with the item, which also tells where in the
document the item would start; only windows placed that way are fingerprinted, since all
others have similarity zero. Items shorter than a shingle are found as the same words anywhere in a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import hashed_shingles, hashed_words, mix, runs, text_shingles, utf8

# Items are indexed in parts of about this many bytes of text, one pass over the documents each,
# so the index that every task receives has a fixed size.
INDEX_BYTES = 4_000_000
BLOCKS = 8
VALUES = 1 << 16


def simhash(shingles: np.ndarray) -> np.ndarray:
    """The 128 majority bits of shingle hashes, repeated ones counted each time, as two integers."""
    wide = np.stack([shingles, mix(shingles + np.uint64(1))], axis=1)
    bits = np.unpackbits(wide.view(np.uint8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).view(np.uint64)


class ItemIndex:
    """Items by shingle, and their fingerprints by block; items shorter than a shingle by their words."""

    def __init__(self, items: list[tuple[int, str]], words: int, radius: int):
        self.words, self.radius = words, radius
        shingles = list(text_shingles(pa.array([t for _, t in items], pa.string()), words))
        texts = pa.array([t for _, t in items], pa.string())
        data, bounds = utf8(texts)
        sizes = np.bincount(hashed_words(data, bounds)[1], minlength=len(items))
        used = np.flatnonzero(sizes >= words).tolist()
        self.phrases = {}  # by number of words: hashes in order, and the ids of their items
        for n in np.unique(sizes[(sizes > 0) & (sizes < words)]).tolist():
            phrases = sorted((shingles[i][0], items[i][0]) for i in np.flatnonzero(sizes == n))
            self.phrases[n] = np.array([h for h, _ in phrases], np.uint64), np.array([i for _, i in phrases], np.int64)
        self.ids = np.array([items[i][0] for i in used], np.int64)
        self.n_words = sizes[used]
        self.sets = [np.unique(shingles[i], return_counts=True) for i in used]
        self.known = np.unique(np.concatenate([*(s for s, _ in self.sets), np.empty(0, np.uint64)]))
        where = [(h, k, p) for k, i in enumerate(used) for p, h in enumerate(shingles[i])]
        order = np.argsort(np.array([w[0] for w in where], np.uint64), kind="stable")
        self.at = np.array([w[1:] for w in where], np.int32).reshape(-1, 2)[order]
        self.at_hash = np.array([w[0] for w in where], np.uint64)[order]
        self.prints = np.array([simhash(shingles[i]) for i in used], np.uint64).reshape(-1, 2)
        # Items in order of block and block value, and where each value's items start.
        keys = (self.prints.view(np.uint16).reshape(-1, BLOCKS) + np.arange(BLOCKS) * VALUES).ravel()
        self.listed = (np.argsort(keys, kind="stable") // BLOCKS).astype(np.int32)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=BLOCKS * VALUES))]).astype(np.int32)
        values = np.arange(VALUES, dtype=np.uint16)
        self.flips = values[np.bitwise_count(values) <= radius // BLOCKS]

    def near(self, own: np.ndarray) -> np.ndarray:
        """Numbers of the items whose fingerprints are within the radius of ``own``."""
        keys = ((own.view(np.uint16)[:, None] ^ self.flips) + np.arange(BLOCKS)[:, None] * VALUES).ravel()
        low, size = self.starts[keys], self.starts[keys + 1] - self.starts[keys]
        some = np.flatnonzero(size)
        low, size = low[some], size[some]
        found = self.listed[np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)]
        first, second = (self.prints[found] ^ own).T
        return np.unique(found[np.bitwise_count(first) + np.bitwise_count(second) <= self.radius])

    def matches(self, shingles: np.ndarray, similarity: float) -> list[tuple[int, float, int, int]]:
        """(item id, similarity, first word, number of words) of the best window for each item found."""
        if not len(self.known):
            return []
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == shingles)
        if not len(hits):
            return []
        low, high = (np.searchsorted(self.at_hash, shingles[hits], side) for side in ("left", "right"))
        each = np.repeat(np.arange(len(hits)), high - low)
        entry = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[each]
        item, offset = self.at[entry].T
        windows = np.unique(np.stack([np.maximum(0, hits[each] - offset), self.n_words[item]], 1), axis=0)
        best: dict[int, tuple[float, int, int]] = {}
        for start, size in windows.tolist():
            window = shingles[start : start + max(1, size - self.words + 1)]
            near = self.near(simhash(window))
            if not len(near):
                continue
            inside, times = np.unique(window, return_counts=True)
            for k in near.tolist():
                held, item_times = self.sets[k]
                _, a, b = np.intersect1d(inside, held, assume_unique=True, return_indices=True)
                shared = np.minimum(times[a], item_times[b]).sum()
                score = shared / (len(window) + item_times.sum() - shared)
                if score >= similarity and score > best.get(k, (0.0,))[0]:
                    best[k] = (float(score), start, size)
        return [(int(self.ids[k]), *found) for k, found in sorted(best.items())]

    def phrase_matches(self, shingles: np.ndarray, n: int) -> list[tuple[int, float, int, int]]:
        """The same for items of ``n`` words, fewer than a shingle has, at their first place among ``n``-word shingles."""
        known, ids = self.phrases[n]
        hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles)
        found, first = np.unique(shingles[hits], return_index=True)
        low, high = (np.searchsorted(known, found, side) for side in ("left", "right"))
        return [(int(i), 1.0, int(start), n) for a, b, start in zip(low, high, hits[first], strict=True) for i in ids[a:b]]


def _indexes(items: DataFrame, words: int, radius: int) -> Iterator[ItemIndex]:
    """Indexes over all items with a text, each over a part of bounded size."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // INDEX_BYTES)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = ItemIndex([tuple(r) for r in rows], words, radius)
        if len(index.ids) or index.phrases:
            yield index


def _per_text(texts: pa.Array, index: ItemIndex, similarity: float) -> Iterator[list]:
    data, bounds = utf8(texts)
    for i, j in runs(bounds):
        hashed = hashed_words(data, bounds[i : j + 1])
        found = [index.matches(shingles, similarity) for shingles in hashed_shingles(*hashed, j - i, index.words)]
        for n in index.phrases:
            for each, shingles in zip(found, hashed_shingles(*hashed, j - i, n), strict=True):
                each += index.phrase_matches(shingles, n)
        yield from found


def contaminated(
    docs: DataFrame, items: DataFrame, words: int = 5, similarity: float = 0.8, radius: int = 31
) -> DataFrame:
    """Documents that hold a benchmark item: one row for each document and item found.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored. Returns ``doc_id``, ``item_id``, ``similarity`` (of the best window), ``first_word`` and
    ``n_words`` (the window's place in the document). Null, blank or no texts on either
    side match nothing. Items shorter than a shingle match wherever a text has the same words
    in a row, so an item of one common word matches many. Repeated documents are reported each.
    """
    schema = "doc_id bigint, item_id bigint, similarity double, first_word int, n_words int"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = None
    for index in _indexes(items, words, radius):

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                found = _per_text(batch.column("text"), index, similarity)
                rows = [(i, *m) for i, each in zip(ids, found, strict=True) for m in each]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
                arrays = [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        part = texts.mapInArrow(search, schema)
        out = part if out is None else out.unionByName(part)
    return out if out is not None else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, words: int = 5, similarity: float = 0.8, radius: int = 31
) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns unchanged."""
    for index in _indexes(items, words, radius):

        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held = [not m for m in _per_text(batch.column("text"), index, similarity)]
                yield batch.filter(pc.cast(pa.array(held, pa.bool_()), pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
