"""Physical plans: built-in expressions only, no cartesian products, per-group limits, pushdown."""

from __future__ import annotations

import pytest

from shelfwise import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

REPORTS = [
    "helpful_reviews_high_all",
    "helpful_reviews_low_all",
    "better_selling_similar_all",
    "daily_rating_trend_all",
    "top_sellers_by_group",
    "top_products_by_helpfulness",
    "top_categories_by_helpfulness",
    "top_reviewers_by_group",
    "category_direct_totals",
    "approx_distinct_reviewers_by_group",
    "approx_helpful_quantiles_by_group",
    "build_reviews",
    "build_product_category",
    "build_related_products",
    "check_constraints",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not [b for b in BANNED if b in plan]


@pytest.mark.parametrize("name", ["top_sellers_by_group", "top_reviewers_by_group", "helpful_reviews_high_all"])
def test_per_group_limit_before_shuffle(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lookup_filter_reaches_scan(spark, small_dir):
    plan = _plan(jobs.find_by_asin(spark, small_dir))
    assert "PushedFilters: [IsNotNull(asin), EqualTo(asin," in plan
    assert "ReadSchema: struct<asin:string,title:string>" in plan



def test_salted_joins_give_the_same_rows(spark, data_root):
    from shelfwise.operators import reports as R
    from shelfwise.sources.catalog import load_catalog

    from shelfwise.plans.joins import hot_keys

    cat = load_catalog(spark, str(data_root / "odd"))
    assert hot_keys(cat.reviews.select("product_asin", "customer_id").distinct(), "product_asin", 0.002)
    plain = sorted(R.top_reviewers_by_group(cat.products, cat.reviews, hot_share=1.0).collect())
    salted = sorted(R.top_reviewers_by_group(cat.products, cat.reviews, hot_share=0.002).collect())
    assert plain == salted
    a = sorted(R.better_selling_similar_all(cat.products, cat.related_products, hot_share=1.0).collect())
    b = sorted(R.better_selling_similar_all(cat.products, cat.related_products, hot_share=0.002).collect())
    assert a == b


def test_salted_semi_and_anti_joins(spark):
    from shelfwise.plans.joins import salted_join

    # Made-up keys: "h" is hot, "x" has no dimension row.
    facts = spark.createDataFrame([("h", i) for i in range(50)] + [("c", 1), ("x", 2)], "k string, v long")
    dim = spark.createDataFrame([("h",), ("c",)], "k string")
    for how in ("inner", "left_semi", "left_anti"):
        want = sorted(facts.join(dim, "k", how).collect())
        assert sorted(salted_join(facts, dim, "k", "v", ["h"], salts=4, how=how).collect()) == want
