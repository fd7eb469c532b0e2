"""The stored catalog's rules and the log of product changes, on small tables made for the tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from shelfwise.operators.normalize import product_change_log
from shelfwise.operators.quality import stored_catalog_violations
from shelfwise.schema import CATALOG_TABLES
from tests.conftest import dump_frame


def test_every_stored_rule_counts_rows_once(spark):
    day, long_id = date(2001, 1, 1), "C" * 21
    rows = {
        # A1 shares its ASIN and, with B1, its source id.
        "products": [(s, a, "t", "Book", None, None, None, Decimal("4.5"), 0, 0) for s, a in [(1, "A1"), (2, "A1"), (1, "B1"), (4, "D1")]],
        "reviews": [
            (1, "A1", "C", 5, day, 0, 0),
            (1, "A1", "C", 0, day, 0, 0),
            (2, "gone", long_id, 6, day, 0, 0),
            (None, None, "C", 3, day, 0, 0),
            (None, "B1", "C", None, day, 0, 0),
        ],
        "categories": [(1, 10, "x"), (2, 10, "y"), (3, 30, None)],
        "category_hierarchy": [(1, 2), (1, 2), (3, 3), (8, 9)],
        "related_products": [("A1", "B1"), ("B1", "A1"), ("A1", "gone")],
        "product_category": [("A1", 1), ("A1", 1), ("gone", 9), ("D1", None)],
    }
    tables = {}
    for name, values in rows.items():
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CATALOG_TABLES[name].fields)
        tables[name] = spark.createDataFrame(values, schema)
    got = {}
    for r in stored_catalog_violations(tables).collect():
        got.setdefault(r["table_name"], {})[r["rule"]] = r["n_violations"]
    assert got == {
        "products": {"null": 0, "key": 3, "reference": 0, "check": 0},
        "reviews": {"null": 2, "key": 2, "reference": 1, "check": 2},
        "categories": {"null": 1, "key": 2, "reference": 0, "check": 0},
        "category_hierarchy": {"null": 0, "key": 2, "reference": 1, "check": 1},
        "related_products": {"null": 0, "key": 0, "reference": 1, "check": 1},
        "product_category": {"null": 1, "key": 2, "reference": 1, "check": 0},
    }
    empty = stored_catalog_violations({name: df.limit(0) for name, df in tables.items()}).collect()
    assert len(empty) == 24 and not any(r["n_violations"] for r in empty)


def test_change_log_follows_each_product(spark):
    # Made-up records: B1 gets a rank and an average, an invalid copy in between is skipped, then the rank goes again.
    text = """Id: 1
ASIN: B1
  title: One
  group: Book
Id: 2
ASIN: B2
  title: Two
  group: Book
Id: 3
ASIN: B1
  title: One
  group: Book
  salesrank: 7
  reviews: total: 2  downloaded: 2  avg rating: 4.5
Id: 4
ASIN: B1
Id: 5
ASIN: B1
  title: ONE
  group: Book
  reviews: total: 2  downloaded: 2  avg rating: 4.5"""
    got = sorted(tuple(r) for r in product_change_log(dump_frame(spark, text)).collect())
    assert got == [
        ("B1", 3, 1, "average_rating", None, "4.50"),
        ("B1", 3, 1, "downloaded_reviews", "0", "2"),
        ("B1", 3, 1, "salesrank", None, "7"),
        ("B1", 3, 1, "total_reviews", "0", "2"),
        ("B1", 5, 3, "salesrank", "7", None),
        ("B1", 5, 3, "title", "One", "ONE"),
    ]
