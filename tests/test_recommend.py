"""Recommendations: held-out quality, and customers and products with few ratings."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from shelfwise.operators import recommend
from shelfwise.operators.recommend import best_unrated, learn_tastes, recommend_products

RATINGS = "customer_id string, product_asin string, rating int, rating_date date"
EARLY, LATE = datetime.date(2004, 5, 1), datetime.date(2005, 1, 1)


def test_later_ratings_of_recommended_products_are_high(spark, data_root):
    ratings = spark.read.parquet(str(data_root / "sf0.01" / "ratings.parquet"))
    got = recommend_products(ratings)
    later = ratings.where("rating_date >= '2005-01-01'")
    met = later.join(got, ["customer_id", "product_asin"])
    assert met.agg({"rating": "avg"}).first()[0] - later.agg({"rating": "avg"}).first()[0] >= 0.7
    earlier = ratings.where("rating_date < '2005-01-01'")
    assert got.join(earlier, ["customer_id", "product_asin"]).count() == 0
    assert got.groupBy("customer_id").count().where("count != 10").count() == 0
    assert got.select("customer_id").distinct().count() == earlier.select("customer_id").distinct().count()


def test_few_candidates_and_odd_rows(spark):
    rows = [("a", f"p{i}", 5, EARLY) for i in range(4)] + [("b", "p0", 1, EARLY), ("b", "p0", 3, EARLY), ("B", "p1", 4, EARLY)]
    rows += [("a", "p9", 5, LATE), ("new", "p0", 5, LATE), ("null", "p0", None, EARLY)]
    got = recommend_products(spark.createDataFrame(rows, RATINGS), k=3).collect()
    found = {c: sorted((r.rank, r.product_asin) for r in got if r.customer_id == c) for c in {r.customer_id for r in got}}
    assert set(found) == {"b", "B"}  # a rated everything
    assert [n for n, _ in found["b"]] == [1, 2, 3] and {p for _, p in found["b"]} == {"p1", "p2", "p3"}
    assert len(found["B"]) == 3 and "p1" not in {p for _, p in found["B"]}
    assert recommend_products(spark.createDataFrame([], RATINGS)).count() == 0


@pytest.mark.parametrize("block", [7, 10_000])
def test_best_products_equal_all_inner_products(spark, monkeypatch, block):
    monkeypatch.setattr(recommend, "CUSTOMER_BLOCK", block)
    monkeypatch.setattr(recommend, "PRODUCT_BLOCK", block)
    rng = np.random.default_rng(2)
    rated = {(int(c), int(p)) for c, p in rng.integers(0, 30, (300, 2))}
    rows = [(f"c{c}", f"p{p}", int(rng.integers(1, 6)), EARLY) for c, p in sorted(rated)]
    model = learn_tastes(spark.createDataFrame(rows, RATINGS), rank=3, rounds=2)
    customers = {r.customer: (r.customer_id, np.array(r.factors)) for r in model.customers.collect()}
    products = {r["product"]: (r.product_asin, np.array(r.factors)) for r in model.products.collect()}
    want = {}
    for c, (name, taste) in customers.items():
        open_ones = [(float(taste @ f), p) for p, (asin, f) in products.items() if (int(name[1:]), int(asin[1:])) not in rated]
        want[c] = sorted(open_ones, key=lambda x: (-x[0], x[1]))[:5]
    got = {c: [] for c in customers}
    for r in best_unrated(model, 5).orderBy("rank").collect():
        got[r.customer].append((r.predicted_rating, r["product"]))
    assert {c: [p for _, p in v] for c, v in got.items()} == {c: [p for _, p in v] for c, v in want.items()}
