"""Near duplicates among made-up pages that share a template, where most pages of a bucket are unlike."""

from __future__ import annotations

import random

from shelfwise.llm import near_duplicates as N


def test_crowded_bucket_is_split_and_keeps_every_link(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 16)
    split = []
    families = N._families
    monkeypatch.setattr(N, "_families", lambda *a: split.append(families(*a)) or split[-1])
    rng = random.Random(9)
    template = [f"t{i}" for i in range(140)]
    texts = []
    for page in range(300):
        own = [f"p{page}x{i}" for i in range(60)]
        texts.append(template + own)
        if page % 10 == 0:  # an edited copy of the page
            copy = template + own
            copy[rng.randrange(200)] = "edit"
            texts.append(copy)
    sets = [set(zip(t, t[1:], strict=False)) for t in texts]
    want = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                want[b] = min(want[b], want[a])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(-1, None), (-2, "")], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in N.near_duplicates(docs, words=2).collect()}
    assert got == {-1: -1, -2: -2} | dict(enumerate(want)) and sum(a != b for a, b in enumerate(want)) == 30
    assert split  # the bucket was crowded


def test_families_tie_only_pages_with_common_rare_words(spark):
    shared = " ".join(f"t{i}" for i in range(50))
    rows = [(i, f"{shared} {' '.join(f'p{i // 2}x{k}' for k in range(40))} {i}") for i in range(40)] + [(99, None)]
    got = N._families(spark.createDataFrame(rows, "id long, text string"), 2, 80).collect()
    assert {r.id: r.family for r in got} == {i: i // 2 * 2 for i in range(40)}
