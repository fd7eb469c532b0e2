"""Vector codes against plain loops over all entries."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from shelfwise.llm.vector_codes import EntryTree, compress

VECTORS = "vec_id bigint, embedding array<double>, label string, code int"


def plain_codes(vectors, parts, entries, rounds, scale):
    """{row number: (code, error)} and the codebooks' digest, without a tree."""
    whole = np.floor(scale * np.array(vectors, float)).astype(np.int64)
    width, codes, error, numbers = whole.shape[1] // parts, [], 0, []
    for i in range(parts):
        part = whole[:, i * width : (i + 1) * width]
        book = part[:entries].copy()
        for _ in range(rounds):
            near = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for e in set(near.tolist()):
                book[e] = part[near == e].sum(axis=0) // (near == e).sum()
        apart = ((part[:, None] - book) ** 2).sum(axis=2)
        codes.append(apart.argmin(axis=1))
        error = error + apart.min(axis=1)
        numbers += book.ravel().tolist()
    text = ["".join(f"{c[k]:02x}" for c in codes) for k in range(len(whole))]
    return dict(enumerate(zip(text, error.tolist(), strict=True))), hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.mark.parametrize(("entries", "spread"), [(1, 5), (2, 2), (16, 2), (16, 4000), (120, 20)])
def test_tree_finds_the_lowest_nearest_entry(entries, spread):
    rng = np.random.default_rng(entries)
    book, points = rng.integers(-spread, spread, (entries, 6)), rng.integers(-spread, spread, (3000, 6))
    entry, square = EntryTree(book).nearest(points)
    apart = ((points[:, None] - book) ** 2).sum(axis=2)
    assert (entry == apart.argmin(axis=1)).all() and (square == apart.min(axis=1)).all()


def test_tree_leaves_out_far_groups():
    book = np.array([[x + d, 0] for x in (0, 10_000, 20_000, 30_000) for d in range(8)])
    tree, visited = EntryTree(book), []
    for child in tree.children:
        child._visit = lambda points, rows, *best: visited.append(len(rows))
    tree.nearest(np.array([[3, 1]] * 10))
    assert visited == [10]


def test_codes_equal_plain_loops(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(0, 0.3, 8).tolist() for _ in range(200)]
    vectors += vectors[:40]  # repeated vectors, so that parts tie
    labels = [[None, "", "a", "b"][min(i % 7, 3)] for i in range(len(vectors))]
    rows = [(i, v, lab, 9) for i, (v, lab) in enumerate(zip(vectors, labels, strict=True))]
    bad = [(-1, None, "a", 1), (-2, [None] * 8, "a", 1), (-3, [float("nan")] * 8, None, 1), (-4, [float("inf")] * 8, None, 1)]
    got = compress(spark.createDataFrame([*rows[::-1], *bad], VECTORS).repartition(7), parts=4, entries=16, rounds=3, scale=64).collect()
    want, digest = plain_codes(vectors, 4, 16, 3, 64)
    assert {r.vec_id: (r.code, r.error) for r in got} == want and {r.codebooks_sha256 for r in got} == {digest}
    sums = {lab: sum(want[i][1] for i in want if labels[i] == lab) for lab in set(labels)}
    assert all(r.label_error == sums[labels[r.vec_id]] for r in got)


def test_odd_tables(spark):
    few = spark.createDataFrame([(1, [0.5, 0.25, 0.125], None, 1), (1, [0.5, 0.25, 0.125], None, 1), (None, [], "x", 1)], VECTORS)
    got = compress(few, parts=2, entries=16).collect()
    assert sorted((r.vec_id or 0, r.code, r.error) for r in got) == [(0, "0202", 0), (1, "0000", 0), (1, "0000", 0)]
    assert compress(few.limit(0)).count() == 0 and compress(few.where("embedding is null")).columns == got[0].__fields__
    with pytest.raises(OverflowError, match="could exceed 64 bits"):
        compress(spark.createDataFrame([(1, [1e300], None, 1)], VECTORS))
