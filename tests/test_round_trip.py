"""Round trip: a stored catalog rendered as dump text loads back to the same catalog."""

from __future__ import annotations

from collections import defaultdict

from shelfwise.operators import extract as X
from shelfwise.operators import normalize as N
from shelfwise.sources.catalog import load_catalog


def _render(cat) -> list[tuple[str, int, str]]:
    """Dump lines for every stored product, in source-id order."""
    cats = {r["category_id"]: (r["category_source_id"], r["category_name"]) for r in cat.categories.collect()}
    parent = {r["child_category_id"]: r["parent_category_id"] for r in cat.category_hierarchy.collect()}
    members = defaultdict(set)
    for r in cat.product_category.collect():
        members[r["product_asin"]].add(r["category_id"])
    links = defaultdict(list)
    for r in cat.related_products.orderBy("product1_asin", "product2_asin").collect():
        links[r["product1_asin"]].append(r["product2_asin"])
    reviews = defaultdict(list)
    for r in cat.reviews.orderBy("review_id").collect():
        reviews[r["product_asin"]].append(r)

    def path(c):
        chain = [c]
        while chain[-1] in parent:
            chain.append(parent[chain[-1]])
        return "".join(f"|{cats[x][1]}[{cats[x][0]}]" for x in reversed(chain))

    lines = ["# catalog rendered for a round trip", ""]
    for p in cat.products.orderBy("source_id").collect():
        own = members[p["asin"]]
        leaves = sorted(c for c in own if not any(parent.get(o) == c for o in own))
        avg = "0" if p["average_rating"] is None else str(p["average_rating"])
        lines += [
            f"Id:   {p['source_id']}",
            f"ASIN: {p['asin']}",
            f"  title: {p['title']}",
            f"  group: {p['group_name']}",
            f"  salesrank: {-1 if p['salesrank'] is None else p['salesrank']}",
            "  similar: " + "  ".join([str(p["similar_products_count"])] + links[p["asin"]]),
            f"  categories: {len(leaves)}",
            *[f"   {path(c)}" for c in leaves],
            f"  reviews: total: {p['total_reviews']}  downloaded: {p['downloaded_reviews']}  avg rating: {avg}",
            *[
                f"    {r['review_date'].year}-{r['review_date'].month}-{r['review_date'].day}  cutomer: "
                f"{r['customer_id']}  rating: {r['rating']}  votes: {r['votes']}  helpful: {r['helpful']}"
                for r in reviews[p["asin"]]
            ],
            "",
        ]
    return [("catalog_000.txt", i + 1, line) for i, line in enumerate(lines)]


def test_stored_catalog_survives_a_round_trip(spark, small_dir):
    cat = load_catalog(spark, small_dir)
    lines = spark.createDataFrame(_render(cat), "file_name string, line_no bigint, line string")
    p = X.ParsedDump(lines).persist()

    keep = ["source_id", "asin", "title", "group_name", "salesrank", "total_reviews", "downloaded_reviews", "similar_products_count"]
    stored = {r["asin"]: tuple(r[c] for c in keep) for r in cat.products.collect()}
    loaded = {r["asin"]: tuple(r[c] for c in keep) for r in N.build_products(p).collect()}
    assert loaded == stored
    stored_avg = {r["asin"]: r["average_rating"] for r in cat.products.collect() if r["average_rating"] is not None}
    loaded_avg = {r["asin"]: r["average_rating"] for r in N.build_products(p).collect()}
    assert {a: loaded_avg[a] for a in stored_avg} == stored_avg

    def review_rows(df):
        return sorted((r["product_asin"], r["customer_id"], r["rating"], r["review_date"], r["votes"], r["helpful"]) for r in df.collect())

    stored_products = set(stored)
    assert review_rows(N.build_reviews(p)) == review_rows(cat.reviews.where(cat.reviews.product_asin.isin(stored_products)))
    assert {tuple(r) for r in N.build_related_products(p).collect()} == {tuple(r) for r in cat.related_products.collect()}

    src = {r["category_id"]: r["category_source_id"] for r in cat.categories.collect()}
    new_src = {r["category_id"]: r["category_source_id"] for r in N.build_categories(p).collect()}
    stored_members = {(r["product_asin"], src[r["category_id"]]) for r in cat.product_category.collect()}
    loaded_members = {(r["product_asin"], new_src[r["category_id"]]) for r in N.build_product_category(p).collect()}
    assert loaded_members == stored_members
    p.unpersist()
