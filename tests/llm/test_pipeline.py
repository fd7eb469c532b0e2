"""The whole pipeline over a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_drops_copies_and_leaks_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(3)

    def text(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    item, base = text(60), text(100)
    texts = [text(rng.randrange(20, 200)) for _ in range(60)]
    texts += [base, base, f"{base} end", f"{text(40)} {item} {text(40)}"]
    texts += [f"{text(30)} dreckig schurke {text(30)}" for _ in range(40)]
    docs = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    labels = [(i, int(i >= 64)) for i in range(len(texts)) if i < 60 or i >= 64]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id for r in rows}
    assert rows[0].__fields__ == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    assert all(r.text == texts[r.doc_id] and 0 <= r.shard < 24 for r in rows)
    assert 63 not in found and not {i for i in found if i >= 64} and len(found & {60, 61, 62}) <= 1
    # Both sources are mixed to 1.5 times their size together, so most documents are there, some twice.
    words = sum(len(texts[i].split()) for i in range(61))
    assert len(found & set(range(60))) >= 50 and abs(sum(len(r.text.split()) for r in rows) - 1.5 * words) < 0.05 * words
