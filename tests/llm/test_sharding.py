"""Shards over a stored slot map that later runs edit."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from shelfwise.llm import sharding

ROWS = "id as doc_id", "if(id % 50 = 0, null, repeat('x', cast(id * 7919 % 900 as int))) as text"


def loads(rows, shards):
    return [sum(r["size"] for r in rows if r.shard == s) for s in range(shards)]


def test_later_runs_edit_the_stored_map(spark, tmp_path):
    folder = str(tmp_path / "maps")
    before = {r.doc_id: r.shard for r in sharding.assign_shards(spark.range(20_000).selectExpr(*ROWS), 6, folder).collect()}
    grown = sharding.assign_shards(spark.range(21_000).selectExpr(*ROWS), 6, folder).collect()
    moved = sum(before[r.doc_id] != r.shard for r in grown if r.doc_id in before)
    assert moved < 0.05 * len(before) and max(loads(grown, 6)) - min(loads(grown, 6)) < 0.01 * sum(loads(grown, 6)) / 6

    # A write that stopped leaves a version without its marker.
    Path(folder, "version=4").mkdir()
    more = sharding.assign_shards(spark.range(21_000).selectExpr(*ROWS), 7, folder).collect()
    now = {r.doc_id: r.shard for r in more}
    moved, every = (sum(r["size"] for r in grown if all_rows or now[r.doc_id] != r.shard) for all_rows in (False, True))
    assert sharding.map_versions(spark, folder) == (5, 5)
    assert moved < every / 7 * 1.05  # little more than the bytes of the new shard
    assert max(loads(more, 7)) - min(loads(more, 7)) < 0.01 * sum(loads(more, 7)) / 7


def test_sizes_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "é🙂"), (1, "é🙂"), (2, None), (None, ""), (3, "x" * 1_000_000)], "doc_id bigint, text string")
    rows = sharding.assign_shards(docs, 3).collect()
    assert sorted((r.doc_id or 0, r["size"]) for r in rows) == [(0, 8), (1, 14), (1, 14), (2, 8), (3, 1_000_008)]
    assert len({(r.shard, r.slot) for r in rows}) == 5
    assert sharding.with_shards(docs).where(F.col("shard").isNull()).count() == 0
