"""The index of benchmark items: what it finds near a window, and how little else it looks at."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from shelfwise.llm.decontamination import ItemIndex, simhash
from shelfwise.llm.words import text_shingles


def test_index_finds_all_within_the_radius_and_most_edited_items():
    rng = random.Random(5)
    items = [[f"w{rng.randrange(5000)}" for _ in range(rng.randrange(20, 120))] for _ in range(600)]
    index = ItemIndex([(i, " ".join(t)) for i, t in enumerate(items)], 5, 31)
    similar = found = 0
    for i, item in enumerate(items):
        edited = list(item)
        edited[rng.randrange(len(item))] = "edit"
        shingles, own = text_shingles(pa.array([" ".join(item), " ".join(edited)]), 5)
        print_of_edited = simhash(own)
        near = index.near(print_of_edited)
        apart = np.bitwise_count(index.prints ^ print_of_edited).sum(axis=1)
        assert near.tolist() == np.flatnonzero(apart <= 31).tolist()
        both = len(np.intersect1d(shingles, own))
        if both >= 0.8 * (2 * len(own) - both):
            similar += 1
            found += i in near
            assert len(near) < 5
    assert similar > 300 and found >= 0.99 * similar


def test_index_of_nothing_finds_nothing():
    index = ItemIndex([], 5, 31)
    assert not len(index.near(simhash(np.arange(9, dtype=np.uint64)))) and index.matches(np.arange(9, dtype=np.uint64), 0.8) == []
