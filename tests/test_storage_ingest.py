"""Table writes, CSV export, the checked load and the text-file reader."""

from __future__ import annotations

import csv
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import extract as X
from shelfwise.operators import normalize as N
from shelfwise.plans import dashboard as B
from shelfwise.plans.ingest import LoadRejected, ingest
from shelfwise.sinks.files import export_csv, publish_catalog, write_tables
from shelfwise.session import checkpoint_base
from shelfwise.sources.catalog import load_catalog, load_stored_catalog, stored_load_summary
from shelfwise.sources.dump import read_dump_text
from tests.conftest import dump_frame
from tests.test_golden_dump import GOLDEN


def test_write_tables_round_trip_twice(spark, data_root, scratch):
    cat = load_catalog(spark, str(data_root / "odd"))
    for _ in range(2):
        counts = publish_catalog(spark, cat.tables(), scratch)
    back = load_catalog(spark, scratch)
    for name, df in cat.tables().items():
        assert counts[name] == df.count()
        assert back.tables()[name].schema == df.schema
        assert sorted(back.tables()[name].collect()) == sorted(df.collect())


def test_stored_catalog_schema_is_checked(spark, data_root, scratch):
    rows = {r["table_name"]: r["n_rows"] for r in load_stored_catalog(spark, str(data_root / "odd")).collect()}
    assert rows["reviews"] == spark.read.parquet(str(data_root / "odd" / "reviews.parquet")).count()
    cat = load_catalog(spark, str(data_root / "odd"))
    tables = cat.tables()
    tables["products"] = tables["products"].withColumn("salesrank", F.col("salesrank").cast("string"))
    write_tables(spark, {k: v for k, v in tables.items() if k != "products"}, scratch)
    tables["products"].write.parquet(f"{scratch}/products.parquet")
    with pytest.raises(ValueError, match="salesrank"):
        load_catalog(spark, scratch).products
    with pytest.raises(ValueError, match="salesrank"):
        load_stored_catalog(spark, scratch)


def test_csv_export_round_trip(spark, data_root, scratch):
    cat = load_catalog(spark, str(data_root / "odd"))
    out = {r["report_name"]: r for r in B.export_reports(spark, cat, scratch).collect()}
    for name, df in B.global_reports(cat).items():
        assert out[name]["written"] and out[name]["n_rows"] == df.count()
        with open(os.path.join(scratch, f"{name}.csv"), newline="", encoding="utf-8") as fh:
            rows = list(csv.reader(fh))
        assert rows[0] == df.columns
        want = sorted([["" if v is None else str(v) for v in r] for r in df.collect()])
        assert sorted(rows[1:]) == want
    # Titles with commas, quotes and spaces, made up for the test.
    odd_text = spark.createDataFrame([(" a, \"b\" ", None), ("", "x")], "t string, u string")
    assert export_csv(odd_text, scratch, "quoted") == (2, True)
    with open(os.path.join(scratch, "quoted.csv"), newline="", encoding="utf-8") as fh:
        assert list(csv.reader(fh))[1:] == [[' a, "b" ', ""], ["", "x"]]
    empty = cat.products.where(F.lit(False))
    assert export_csv(empty, scratch, "empty") == (0, False)
    assert not os.path.exists(os.path.join(scratch, "empty.csv"))


def test_load_writes_checked_tables(spark, scratch):
    lines = dump_frame(spark, GOLDEN)
    counts = {r["table_name"]: r["n_rows"] for r in ingest(spark, lines, scratch).collect()}
    p = X.ParsedDump(lines)
    assert counts == {
        "products": 4,
        "reviews": 6,
        "categories": 5,
        "category_hierarchy": 3,
        "related_products": 3,
        "product_category": 7,
    }
    first = {k: sorted(v.collect()) for k, v in load_catalog(spark, scratch).tables().items()}
    assert sorted(tuple(r) for r in first["reviews"]) == sorted(tuple(r) for r in N.build_reviews(p).collect())
    ingest(spark, lines, scratch)
    again = {k: sorted(v.collect()) for k, v in load_catalog(spark, scratch).tables().items()}
    assert again == first


def test_load_keeps_its_summary_and_no_intermediate_tables(spark, scratch):
    work = Path(checkpoint_base(spark), "shelfwise")
    before = set(os.listdir(work)) if work.exists() else set()
    # Made-up record without a title, whose average doesn't fit the stored type but is never stored.
    extra = "\nId: 77\nASIN: A77\n  reviews: total: 1  downloaded: 1  avg rating: 12.5\n"
    ingest(spark, dump_frame(spark, GOLDEN + extra), scratch)
    summary = {r.metric: r.value for r in stored_load_summary(spark, scratch).collect()}
    assert summary == {"categories_found": 5, "valid_product_records": 4, "related_pairs": 3}
    with pytest.raises(LoadRejected, match="average_too_large"):
        ingest(spark, dump_frame(spark, GOLDEN + extra.replace("A77", "A77\n title: T\n group: Book")), scratch)
    assert set(os.listdir(work)) == before


def test_dashboards_of_a_small_catalog(spark, scratch):
    ingest(spark, dump_frame(spark, GOLDEN), scratch)
    cat = load_catalog(spark, scratch)
    everywhere = {"top_sellers_by_group": 3, "top_products_by_helpfulness": 3, "top_categories_by_helpfulness": 5, "top_reviewers_by_group": 4}
    of_one = {"helpful_reviews_high": 3, "helpful_reviews_low": 3, "better_selling_similar": 2, "daily_rating_trend": 2}

    def rows(report):
        return {r.report_name: r.n_rows for r in report.collect()}

    assert rows(B.global_dashboard(spark, cat)) == everywhere
    assert rows(B.product_dashboard(spark, cat, asin="A1")) == of_one | everywhere
    assert rows(B.product_dashboard(spark, cat, asin="zz")) == everywhere
    assert rows(B.product_dashboard(spark, cat, title="rivers")) == everywhere  # two products match


def test_bad_dump_writes_nothing(spark, scratch):
    # An impossible date, made up for the test.
    bad = GOLDEN.replace("2002-1-15", "2002-2-30")
    target = os.path.join(scratch, "catalog")
    with pytest.raises(LoadRejected, match="review_date_null"):
        ingest(spark, dump_frame(spark, bad), target)
    assert not os.path.exists(target)


def test_text_reader_matches_line_table(spark, scratch):
    path = os.path.join(scratch, "catalog_000.txt")
    with open(path, "wb") as fh:
        fh.write(GOLDEN.replace("\n", "\r\n").encode("utf-8") + b"\n  title: bad \xff byte")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        lines = read_dump_text(spark, path).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = GOLDEN.split("\n")
    assert [r["line_no"] for r in lines] == list(range(1, len(want) + 2))
    assert [r["line"].rstrip("\r") for r in lines[:-1]] == want
    assert lines[-1]["line"] == "  title: bad � byte"
    assert {r["file_name"] for r in lines} == {"catalog_000.txt"}


def test_unfinished_version_is_never_read(spark, data_root, scratch):
    from shelfwise.sinks import versioned as V

    cat = load_catalog(spark, str(data_root / "odd"))
    publish_catalog(spark, cat.tables(), scratch)
    stale = V.new_version(spark, scratch)
    write_tables(spark, {"products": cat.products.limit(1)}, stale)
    assert load_catalog(spark, scratch).products.count() == cat.products.count()


def test_text_files_of_the_same_name_stay_apart(spark, tmp_path):
    for folder, line in (("a", "Id: 1"), ("b", "Id: 2")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.txt").write_text(f"{line}\n")
    lines = read_dump_text(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    assert sorted(map(tuple, lines.collect())) == [("a/part.txt", 1, "Id: 1"), ("b/part.txt", 1, "Id: 2")]
