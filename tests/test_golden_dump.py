"""A five-record dump with every table and report worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import extract as X
from shelfwise.operators import lookup as L
from shelfwise.operators import normalize as N
from shelfwise.operators import reports as R
from shelfwise.plans.ingest import ingest
from shelfwise.sources.catalog import load_catalog
from tests.conftest import dump_frame

# Invented catalog, made up for the test. "cutomer" is the format's own spelling.
GOLDEN = """# sample catalog
Total items: 5

Id:   0
ASIN: A0
  discontinued product

Id:   1
ASIN: A1
  title: Rivers: A Field Guide
  group: Book
  salesrank: 300
  similar: 5  A2  A3  A1  A0  Z9
  categories: 2
   |Books[10]|Nature[11]|Rivers[12]
   |Books[10]|Travel[13]
  reviews: total: 4  downloaded: 3  avg rating: 3.5
    2001-7-4  cutomer: C1  rating: 5  votes:  10  helpful:   8
    2001-7-4  cutomer: C2  rating: 2  votes:   9  helpful:   8
    2002-1-15  cutomer: C3  rating: 3  votes:   2  helpful:   1

Id:   2
ASIN: A2
  title: Rivers of Europe
  group: Book
  salesrank: 100
  similar: 1  A1
  categories: 1
   |Books[10]|Travel[13]
  reviews: total: 2  downloaded: 2  avg rating: 4
    2003-3-3  cutomer: C1  rating: 4  votes:   5  helpful:   4
    2003-3-3  cutomer: C1  rating: 4  votes:   5  helpful:   4

Id:   3
ASIN: A3
  title: Night Songs
  group: Music
  salesrank: -1
  similar: 0
  categories: 1
   |[20]|Jazz[21]
  reviews: total: 1  downloaded: 1  avg rating: 5
    2004-12-1  cutomer: C2  rating: 5  votes:   1  helpful:   1

Id:   4
ASIN: A4
  title: Day Songs
  group: Music
  salesrank: 50
  similar: 1  A1
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0"""


@pytest.fixture(scope="module")
def golden(spark):
    return X.ParsedDump(dump_frame(spark, GOLDEN))


@pytest.fixture(scope="module")
def catalog(spark, golden, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden-catalog"))
    ingest(spark, golden.dump_lines, folder)
    return load_catalog(spark, folder)


def test_tables(golden):
    cats = {tuple(r) for r in N.build_categories(golden).collect()}
    assert cats == {(1, 10, "Books"), (2, 11, "Nature"), (3, 12, "Rivers"), (4, 13, "Travel"), (5, 21, "Jazz")}
    assert {tuple(r) for r in N.build_category_hierarchy(golden).collect()} == {(1, 2), (2, 3), (1, 4)}
    prods = {r["asin"]: r for r in N.build_products(golden).collect()}
    assert sorted(prods) == ["A1", "A2", "A3", "A4"]
    assert [prods[a]["salesrank"] for a in ["A1", "A2", "A3", "A4"]] == [300, 100, None, 50]
    assert [prods[a]["categories_count"] for a in ["A1", "A2", "A3", "A4"]] == [5, 2, 1, 0]
    assert [prods[a]["similar_products_count"] for a in ["A1", "A2", "A3", "A4"]] == [5, 1, 0, 1]
    assert prods["A1"]["average_rating"] == Decimal("3.50")
    members = {tuple(r) for r in N.build_product_category(golden).collect()}
    assert members == {("A1", 1), ("A1", 2), ("A1", 3), ("A1", 4), ("A2", 1), ("A2", 4), ("A3", 5)}
    reviews = N.build_reviews(golden).orderBy("review_id").collect()
    assert [r["review_id"] for r in reviews] == [1, 2, 3, 4, 5, 6]
    assert [r["product_asin"] for r in reviews] == ["A1", "A1", "A1", "A2", "A2", "A3"]
    links = {tuple(r) for r in N.build_related_products(golden).collect()}
    assert links == {("A1", "A2"), ("A1", "A3"), ("A1", "A4")}
    dropped = {(r["product_asin"], r["similar_asin"], r["reason"]) for r in N.dropped_similar_links(golden).collect()}
    assert dropped == {("A1", "A1", "self"), ("A1", "A0", "dangling"), ("A1", "Z9", "dangling")}


def test_lookups(catalog):
    p = catalog.products
    amb = L.resolve_product(p, title="rivers").collect()
    assert {r["status"] for r in amb} == {"ambiguous"} and {r["asin"] for r in amb} == {"A1", "A2"}
    found = L.resolve_product(p, title="night").collect()
    assert [(r["status"], r["asin"]) for r in found] == [("found", "A3")]
    missing = L.resolve_product(p, source_id=0).collect()
    assert [(r["status"], r["asin"], r["title"]) for r in missing] == [("not_found", None, None)]
    assert [r["asin"] for r in L.find_by_source_id(p, 2).collect()] == ["A2"]


def test_product_reports(catalog):
    rv, p, rel = catalog.reviews, catalog.products, catalog.related_products
    high = R.helpful_reviews(rv, "A1", rating_desc=True).orderBy("rank").collect()
    assert [r["customer_id"] for r in high] == ["C1", "C2", "C3"]
    low = R.helpful_reviews(rv, "A1", rating_desc=False).orderBy("rank").collect()
    assert [r["customer_id"] for r in low] == ["C2", "C1", "C3"]
    better = R.better_selling_similar(p, rel, "A1").orderBy("position").collect()
    assert [(r["asin"], r["salesrank"]) for r in better] == [("A4", 50), ("A2", 100)]
    assert R.better_selling_similar(p, rel, "A3").count() == 0
    trend = [tuple(r) for r in R.daily_rating_trend(rv, "A1").collect()]
    assert trend == [(dt.date(2001, 7, 4), 2, Decimal("3.50")), (dt.date(2002, 1, 15), 1, Decimal("3.00"))]


def test_global_reports(catalog):
    c = catalog
    sellers = R.top_sellers_by_group(c.products).orderBy("group_name", "rank_in_group").collect()
    assert [(r["group_name"], r["title"]) for r in sellers] == [
        ("Book", "Rivers of Europe"),
        ("Book", "Rivers: A Field Guide"),
        ("Music", "Day Songs"),
    ]
    top = R.top_products_by_helpfulness(c.products, c.reviews).orderBy("position").collect()
    assert [(r["asin"], r["avg_helpful"], r["n_positive_reviews"]) for r in top] == [
        ("A1", Decimal("4.50"), 2),
        ("A2", Decimal("4.00"), 2),
        ("A3", Decimal("1.00"), 1),
    ]
    direct = {r["category_id"]: (r["total_helpful"], r["total_reviews"]) for r in R.category_direct_totals(c.product_category, c.reviews).collect()}
    assert direct == {1: (17, 4), 2: (9, 2), 3: (9, 2), 4: (17, 4), 5: (1, 1)}
    child = R.category_child_totals(R.category_direct_totals(c.product_category, c.reviews), c.category_hierarchy)
    assert {r["category_id"]: (r["total_helpful"], r["total_reviews"]) for r in child.collect()} == {1: (26, 6), 2: (9, 2)}
    cats = R.top_categories_by_helpfulness(c.categories, c.category_hierarchy, c.product_category, c.reviews)
    assert [(r["category_name"], r["avg_helpful"], r["total_reviews"]) for r in cats.orderBy("position").collect()] == [
        ("Nature", Decimal("4.50"), 4),
        ("Rivers", Decimal("4.50"), 2),
        ("Books", Decimal("4.30"), 10),
        ("Travel", Decimal("4.25"), 4),
        ("Jazz", Decimal("1.00"), 1),
    ]
    reviewers = R.top_reviewers_by_group(c.products, c.reviews).orderBy("group_name", "rank_in_group").collect()
    assert [(r["group_name"], r["customer_id"], r["n_reviews"]) for r in reviewers] == [
        ("Book", "C1", 3),
        ("Book", "C2", 1),
        ("Book", "C3", 1),
        ("Music", "C2", 1),
    ]
