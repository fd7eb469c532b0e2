"""Removing writes that are not live, and erasing customers from every write."""

from __future__ import annotations

import os

import pytest

from shelfwise.schema import CATALOG_TABLES
from shelfwise.sinks import versioned as V
from shelfwise.sinks.files import publish_catalog, write_tables
from shelfwise.sinks.retention import catalog_retention, erase_customers
from shelfwise.sources.catalog import load_catalog


@pytest.fixture()
def tables(spark, small_dir):
    return {name: df.limit(50) for name, df in load_catalog(spark, small_dir).tables().items()}


def contents(spark, folder):
    return {name: sorted(df.collect()) for name, df in load_catalog(spark, folder).tables().items()}


def test_only_the_live_write_stays(spark, tables, scratch):
    publish_catalog(spark, tables, scratch)
    write_tables(spark, {"products": tables["products"]}, V.new_version(spark, scratch))  # stopped after one table
    publish_catalog(spark, tables, scratch)
    V.new_version(spark, scratch, "stream_batch")  # stopped before it wrote anything
    publish_catalog(spark, tables, scratch, kind="stream_batch")
    live, every = contents(spark, scratch), sum(df.count() for df in tables.values())
    want = [(1, "load", "superseded", every), (2, "load", "uncommitted", tables["products"].count()), (3, "load", "superseded", every)]

    def listed(**options):
        return sorted(map(tuple, catalog_retention(spark, scratch, **options).collect()))

    assert listed(remove=False) == [(*w, False) for w in want] == listed(keep_hours=1)
    assert listed() == [(*w, True) for w in want]
    assert listed() == [] and contents(spark, scratch) == live
    assert len(os.listdir(f"{scratch}/{V.VERSIONS}")) == 1


def test_writes_of_other_processes_are_never_deleted(spark, tables, scratch, monkeypatch):
    publish_catalog(spark, tables, scratch)
    publish_catalog(spark, tables, scratch)
    monkeypatch.setattr(V, "_made", set())
    assert [r.removed for r in catalog_retention(spark, scratch).collect()] == [False]
    with pytest.raises(PermissionError):
        V.remove_version(spark, V.versions(spark, scratch)[0].path)
    with pytest.raises(PermissionError, match="other processes: 1"):
        erase_customers(spark, scratch, tables["reviews"].limit(0))


def test_erased_customers_are_in_no_file(spark, tables, scratch):
    for _ in range(2):
        publish_catalog(spark, tables, scratch)
    before = contents(spark, scratch)
    gone = {before["reviews"][0].customer_id, before["reviews"][7].customer_id}
    asked = spark.createDataFrame([(c,) for c in [*gone, *gone, None, next(iter(gone)).swapcase() + "x"]], "customer_id string")
    got = {r.product_asin: (r.n_erased, r.n_left) for r in erase_customers(spark, scratch, asked).collect()}
    want = {}
    for r in before["reviews"]:
        erased, left = want.get(r.product_asin, (0, 0))
        want[r.product_asin] = (erased + (r.customer_id in gone), left + (r.customer_id not in gone))
    assert got == {asin: n for asin, n in want.items() if n[0]}
    after = contents(spark, scratch)
    assert after["reviews"] == [r for r in before["reviews"] if r.customer_id not in gone]
    assert all(after[t] == before[t] for t in CATALOG_TABLES if t != "reviews")
    assert len(V.versions(spark, scratch)) == 1 and erase_customers(spark, scratch, asked).count() == 0


def test_erasure_goes_on_after_a_stop(spark, tables, scratch, monkeypatch):
    publish_catalog(spark, tables, scratch)
    asked = tables["reviews"].limit(1).select("customer_id")
    name = asked.first()[0]
    with monkeypatch.context() as patched:
        patched.setattr("shelfwise.sinks.retention.catalog_retention", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erase_customers(spark, scratch, asked)
    assert len(V.versions(spark, scratch)) == 2
    assert erase_customers(spark, scratch, asked).count() == 0 and len(V.versions(spark, scratch)) == 1
    assert load_catalog(spark, scratch).reviews.where(f"customer_id = '{name}'").count() == 0
