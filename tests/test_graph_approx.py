"""Graph jobs on small hand-made graphs, and per-group estimates against exact values."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwise.operators import approx as A
from shelfwise.operators import graph as G
from shelfwise.sources.catalog import load_catalog


def test_closure_depth_with_cycle_and_missing_parent(spark):
    # A made-up forest: 1 -> 2 -> 3, a repeated edge, a cycle 7 <-> 8, and 9 whose parent 99 is no category.
    h = spark.createDataFrame(
        [(1, 2), (2, 3), (2, 3), (7, 8), (8, 7), (99, 9)], "parent_category_id long, child_category_id long"
    )
    cats = spark.createDataFrame([(i, f"c{i}") for i in (1, 2, 3, 7, 8, 9)], "category_id long, category_name string")
    clo = {tuple(r) for r in G.category_ancestor_closure(h).collect()}
    assert clo == {(1, 2, 1), (2, 3, 1), (1, 3, 2), (7, 8, 1), (8, 7, 1), (99, 9, 1)}
    depth = {r["category_id"]: (r["root_category_id"], r["depth"]) for r in G.category_depth(cats, h).collect()}
    assert depth == {1: (1, 1), 2: (1, 2), 3: (1, 3), 7: (None, None), 8: (None, None), 9: (None, None)}


def _components_brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark, data_root):
    rel = load_catalog(spark, str(data_root / "odd")).related_products
    # A long chain and a self-link, made up for the test, on top of the real links.
    chain = spark.createDataFrame([(f"Z{i:03d}", f"Z{i + 1:03d}") for i in range(40)] + [("Y", "Y")], "product1_asin string, product2_asin string")
    edges = rel.unionByName(chain)
    got = {r["asin"]: (r["component_id"], r["component_size"]) for r in G.similar_product_components(edges).collect()}
    assert got == _components_brute([tuple(r) for r in edges.collect()])


def test_estimates_within_bounds(spark, data_root):
    cat = load_catalog(spark, str(data_root / "sf0.01"))
    joined = cat.reviews.join(
        cat.products.where(F.col("group_name").isNotNull()).select(F.col("asin").alias("product_asin"), "group_name"),
        "product_asin",
    ).select("group_name", "customer_id", "helpful").collect()
    by_group = defaultdict(list)
    for g, c, h in joined:
        by_group[g].append((c, h))
    distinct = {r["group_name"]: r for r in A.approx_distinct_reviewers_by_group(cat.products, cat.reviews).collect()}
    quant = {r["group_name"]: r for r in A.approx_helpful_quantiles_by_group(cat.products, cat.reviews).collect()}
    top = defaultdict(dict)
    for r in A.approx_top_reviewers_by_group(cat.products, cat.reviews).collect():
        top[r["group_name"]][r["customer_id"]] = r["est_reviews"]
    assert set(distinct) == set(by_group) == set(quant)
    for g, rows in by_group.items():
        n = len(rows)
        exact = len({c for c, _ in rows})
        assert distinct[g]["n_reviews"] == n
        assert abs(distinct[g]["approx_customers"] - exact) <= 0.05 * exact
        values = sorted(h for _, h in rows)
        for q, col in ((0.5, "helpful_p50"), (0.9, "helpful_p90")):
            v = quant[g][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= max(1, 0.01 * n)
        counts = Counter(c for c, _ in rows)
        tenth = sorted(counts.values(), reverse=True)[9] if len(counts) >= 10 else 0
        for c, est in top[g].items():
            assert abs(est - counts[c]) <= 0.001 * n and counts[c] >= tenth - 0.002 * n
        for c, k in counts.items():
            if k >= tenth + 0.002 * n:
                assert c in top[g]


def test_subtree_totals_deal_products_to_more_tasks_as_they_grow(spark, monkeypatch, capsys):
    from shelfwise.operators import graph

    monkeypatch.setattr(graph, "MEMBERSHIPS_PER_TASK", 4)
    # Made-up catalog: category 1 holds 2; every product is in both, and one is listed twice.
    closure = spark.createDataFrame([(1, 2, 1)], "ancestor_category_id long, descendant_category_id long, distance int")
    members = spark.createDataFrame([(f"p{i}", c) for i in range(10) for c in (1, 2)] + [("p0", 2)], "product_asin string, category_id long")
    reviews = spark.createDataFrame([(f"p{i}", 5, i) for i in range(10)], "product_asin string, rating int, helpful int")
    categories = spark.createDataFrame([(1,), (2,)], "category_id long")
    got = graph.category_subtree_totals(categories, closure, members, reviews, closure=closure)
    got.explain()
    assert "hashpartitioning(product_asin" in (plan := capsys.readouterr().out) and ", 6), REPARTITION_BY_NUM" in plan
    assert sorted(tuple(r)[:3] for r in got.collect()) == [(1, 45, 10), (2, 45, 10)]
