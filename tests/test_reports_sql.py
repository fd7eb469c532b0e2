"""Reports, lookups and graph jobs against their reference SQL run in DuckDB."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from shelfwise import jobs
from shelfwise.functions.numeric import rounded_mean
from shelfwise.operators import graph, lookup, reports

TABLES = ["products", "reviews", "categories", "category_hierarchy", "related_products", "product_category"]
MOST_REVIEWED = reports.MOST_REVIEWED_ASIN_SQL

CASES = {
    "helpful_reviews_high": reports.HELPFUL_REVIEWS_HIGH_SQL.replace("{asin}", MOST_REVIEWED),
    "helpful_reviews_low": reports.HELPFUL_REVIEWS_LOW_SQL.replace("{asin}", MOST_REVIEWED),
    "helpful_reviews_high_all": reports.HELPFUL_REVIEWS_HIGH_ALL_SQL,
    "helpful_reviews_low_all": reports.HELPFUL_REVIEWS_LOW_ALL_SQL,
    "better_selling_similar": reports.BETTER_SELLING_SIMILAR_SQL.replace("{asin}", reports.MOST_LINKED_ASIN_SQL),
    "better_selling_similar_all": reports.BETTER_SELLING_SIMILAR_ALL_SQL,
    "daily_rating_trend": reports.DAILY_RATING_TREND_SQL.replace("{asin}", MOST_REVIEWED),
    "daily_rating_trend_all": reports.DAILY_RATING_TREND_ALL_SQL,
    "top_sellers_by_group": reports.TOP_SELLERS_BY_GROUP_SQL,
    "top_products_by_helpfulness": reports.TOP_PRODUCTS_BY_HELPFULNESS_SQL,
    "category_direct_totals": reports.CATEGORY_DIRECT_TOTALS_SQL,
    "category_child_totals": reports.CATEGORY_CHILD_TOTALS_SQL,
    "top_categories_by_helpfulness": reports.TOP_CATEGORIES_BY_HELPFULNESS_SQL,
    "top_reviewers_by_group": reports.TOP_REVIEWERS_BY_GROUP_SQL,
    "find_by_asin": lookup.FIND_BY_ASIN_SQL.replace("{asin}", MOST_REVIEWED),
    "find_by_title": lookup.FIND_BY_TITLE_SQL.replace("{pattern}", "'%sol%'"),
    "category_ancestor_closure": graph.CATEGORY_ANCESTOR_CLOSURE_SQL,
    "category_depth": graph.CATEGORY_DEPTH_SQL,
    "category_subtree_totals": graph.CATEGORY_SUBTREE_TOTALS_SQL,
}


def _norm(rows):
    def cell(v):
        return float(v) if isinstance(v, decimal.Decimal) else v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    folder = data_root / "odd"
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, duck, name):
    got = getattr(jobs, name)(spark, str(data_root / "odd")).collect()
    want = duck.execute(CASES[name]).fetchall()
    assert _norm(got) == _norm(want)


def test_title_search_escapes_and_case(spark, data_root):
    products = jobs.load_catalog(spark, str(data_root / "odd")).products
    lower = {tuple(r) for r in lookup.find_by_title(products, "sol").collect()}
    upper = {tuple(r) for r in lookup.find_by_title(products, "SOL").collect()}
    assert lower == upper and lower
    assert lookup.title_pattern(r"50\% off\x") == r"%50\% off" + "x%"


def test_means_round_halves_away_from_zero_without_decimal_division(spark):
    rows = [(1, 200, "0.01"), (-1, 200, "-0.01"), (1, 201, "0.00"), (10, 4, "2.50"), (9 * 10**15, 7, "1285714285714285.71"), (5, 0, None), (None, 2, None)]
    sums = spark.createDataFrame([r[:2] for r in rows], "total long, n long")
    means = sums.select(rounded_mean(sums.total, sums.n))
    assert [r[0] for r in means.collect()] == [w and decimal.Decimal(w) for *_, w in rows]
    assert " / " not in means._jdf.queryExecution().optimizedPlan().toString()
