"""Reports over the stored catalog.

Per-product reports come in two forms: for one ASIN (a pushed-down equality
filter) and for every product at once (a window or group on ``product_asin``).
Top-k per group uses ``row_number() <= k``, which Spark plans as a
``WindowGroupLimit`` that keeps only k rows per group on the map side. Sums
and counts are aggregated per product before any join, so hot products and hot
categories meet the joins as single rows.

Each ``*_SQL`` constant states the same report in DuckDB SQL over views named
after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rounded_mean
from shelfwise.plans.joins import HOT_SHARE, hot_keys, salted_join

REVIEW_COLUMNS = ["review_id", "rating", "helpful", "votes", "customer_id", "review_date"]


def _helpful_order(rating_desc: bool) -> list:
    rating = F.col("rating").desc() if rating_desc else F.col("rating").asc()
    return [F.col("helpful").desc(), rating, F.col("review_id").asc()]


def helpful_reviews(reviews: DataFrame, asin: str, k: int = 5, rating_desc: bool = True) -> DataFrame:
    """The ``k`` most helpful reviews of one product.

    Ordered by ``helpful`` descending, then ``rating`` descending (or ascending
    when ``rating_desc`` is false), then ``review_id``; ``rank`` is 1..k.
    """
    top = reviews.where(F.col("product_asin") == F.lit(asin))
    w = Window.orderBy(*_helpful_order(rating_desc))
    ranked = top.orderBy(*_helpful_order(rating_desc)).limit(k)
    return ranked.select(F.row_number().over(w).alias("rank"), *REVIEW_COLUMNS)


def helpful_reviews_all(reviews: DataFrame, k: int = 5, rating_desc: bool = True) -> DataFrame:
    """Every product's ``k`` most helpful reviews, ``rank`` 1..k within the product."""
    w = Window.partitionBy("product_asin").orderBy(*_helpful_order(rating_desc))
    return (
        reviews.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("product_asin", "rank", *REVIEW_COLUMNS)
    )


def _neighbours(related: DataFrame) -> DataFrame:
    """Undirected links as (``product_asin``, ``neighbour_asin``), self-links dropped."""
    both = related.select(
        F.explode(
            F.array(
                F.struct(F.col("product1_asin").alias("a"), F.col("product2_asin").alias("b")),
                F.struct(F.col("product2_asin").alias("a"), F.col("product1_asin").alias("b")),
            )
        ).alias("e")
    )
    return (
        both.select(F.col("e.a").alias("product_asin"), F.col("e.b").alias("neighbour_asin"))
        .where(F.col("product_asin") != F.col("neighbour_asin"))
        .distinct()
    )


def better_selling_similar(products: DataFrame, related: DataFrame, asin: str) -> DataFrame:
    """Neighbours of one product that sell better: ``0 < salesrank <`` its own.

    Empty when the product is unknown or its rank is NULL or 0. ``position`` is
    1.. by neighbour sales rank, then ASIN.
    """
    links = related.where((F.col("product1_asin") == asin) | (F.col("product2_asin") == asin))
    nb = _neighbours(links).where(F.col("product_asin") == asin)
    target = products.where((F.col("asin") == asin) & (F.col("salesrank") > 0)).select(
        F.col("asin").alias("product_asin"), F.col("salesrank").alias("_t")
    )
    cand = products.where(F.col("salesrank") > 0).select(
        F.col("asin").alias("neighbour_asin"), "title", "salesrank"
    )
    rows = (
        nb.join(target, "product_asin")
        .join(cand, "neighbour_asin")
        .where(F.col("salesrank") < F.col("_t"))
    )
    w = Window.orderBy("salesrank", "neighbour_asin")
    return rows.select(
        F.row_number().over(w).alias("position"),
        F.col("neighbour_asin").alias("asin"),
        "title",
        "salesrank",
    )


def better_selling_similar_all(
    products: DataFrame, related: DataFrame, hot_share: float = HOT_SHARE
) -> DataFrame:
    """For every product with a positive rank, its neighbours that sell better.

    Best sellers have very many links, so an ASIN holding at least
    ``hot_share`` of the link ends is spread over several join tasks on both
    joins (the neighbour table is symmetric, so one list serves both).
    """
    ranked = products.where(F.col("salesrank") > 0)
    own = ranked.select(F.col("asin").alias("product_asin"), F.col("salesrank").alias("_t"))
    cand = ranked.select(
        F.col("asin").alias("neighbour_asin"),
        F.col("title").alias("neighbour_title"),
        F.col("salesrank").alias("neighbour_salesrank"),
    )
    nb = _neighbours(related)
    ends = related.select(F.explode(F.array("product1_asin", "product2_asin")).alias("product_asin"))
    hot = hot_keys(ends, "product_asin", hot_share)
    rows = salted_join(
        salted_join(nb, own, "product_asin", "neighbour_asin", hot),
        cand,
        "neighbour_asin",
        "product_asin",
        hot,
    ).where(F.col("neighbour_salesrank") < F.col("_t"))
    w = Window.partitionBy("product_asin").orderBy("neighbour_salesrank", "neighbour_asin")
    return rows.select(
        "product_asin",
        "neighbour_asin",
        "neighbour_title",
        "neighbour_salesrank",
        F.row_number().over(w).alias("position"),
    )


def daily_rating_trend_all(reviews: DataFrame) -> DataFrame:
    """Per (product, day): review count and exact mean rating to 2 decimals."""
    g = reviews.groupBy("product_asin", "review_date").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("rating").alias("_s")
    )
    return g.select(
        "product_asin",
        "review_date",
        F.col("n_reviews").cast("long").alias("n_reviews"),
        rounded_mean(F.col("_s"), F.col("n_reviews"), 3).alias("avg_rating"),
    )


def daily_rating_trend(reviews: DataFrame, asin: str) -> DataFrame:
    """One product's daily review count and mean rating, by date."""
    return (
        daily_rating_trend_all(reviews.where(F.col("product_asin") == F.lit(asin)))
        .select("review_date", "n_reviews", "avg_rating")
        .orderBy("review_date")
    )


def top_sellers_by_group(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest positive sales ranks per group, ties by ASIN."""
    w = Window.partitionBy("group_name").orderBy("salesrank", "asin")
    return (
        products.where(F.col("group_name").isNotNull() & (F.col("salesrank") > 0))
        .withColumn("rank_in_group", F.row_number().over(w))
        .where(F.col("rank_in_group") <= k)
        .select("group_name", "rank_in_group", "asin", "title", "salesrank")
    )


def top_products_by_helpfulness(
    products: DataFrame, reviews: DataFrame, min_rating: int = 3, k: int = 10
) -> DataFrame:
    """The ``k`` products whose reviews rated ``min_rating``+ have the highest mean helpful."""
    per_product = (
        reviews.where(F.col("rating") >= min_rating)
        .groupBy("product_asin")
        .agg(F.count(F.lit(1)).alias("n_positive_reviews"), F.sum("helpful").alias("_h"))
    )
    rows = per_product.join(
        products.select(F.col("asin").alias("product_asin"), "title"), "product_asin"
    ).select(
        F.col("product_asin").alias("asin"),
        "title",
        rounded_mean(F.col("_h"), F.col("n_positive_reviews")).alias("avg_helpful"),
        F.col("n_positive_reviews").cast("long").alias("n_positive_reviews"),
    )
    order = [F.col("avg_helpful").desc(), F.col("asin").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "asin",
        "title",
        "avg_helpful",
        "n_positive_reviews",
    )


def category_direct_totals(
    product_category: DataFrame, reviews: DataFrame, min_rating: int = 3
) -> DataFrame:
    """Per category: helpful sum and review count over its member products.

    Reviews are summed per product first, so each membership row joins one
    pre-aggregated row rather than every review of a popular product.
    """
    per_product = (
        reviews.where(F.col("rating") >= min_rating)
        .groupBy("product_asin")
        .agg(F.sum("helpful").alias("_h"), F.count(F.lit(1)).alias("_n"))
    )
    return (
        product_category.join(per_product, "product_asin")
        .groupBy("category_id")
        .agg(
            F.sum("_h").cast("long").alias("total_helpful"),
            F.sum("_n").cast("long").alias("total_reviews"),
        )
    )


def category_child_totals(direct: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Per parent category: the sums of its immediate children's direct totals."""
    return (
        hierarchy.join(direct.withColumnRenamed("category_id", "child_category_id"), "child_category_id")
        .groupBy(F.col("parent_category_id").alias("category_id"))
        .agg(
            F.sum("total_helpful").cast("long").alias("total_helpful"),
            F.sum("total_reviews").cast("long").alias("total_reviews"),
        )
    )


def top_categories_by_helpfulness(
    categories: DataFrame,
    hierarchy: DataFrame,
    product_category: DataFrame,
    reviews: DataFrame,
    min_rating: int = 3,
    k: int = 5,
) -> DataFrame:
    """The ``k`` categories with the highest mean helpful count, direct plus children.

    By definition a review is counted again for every child category that
    holds its product; :func:`shelfwise.operators.graph.category_subtree_totals`
    counts each review once.
    """
    direct = category_direct_totals(product_category, reviews, min_rating)
    child = category_child_totals(direct, hierarchy)
    d = direct.select("category_id", F.col("total_helpful").alias("_dh"), F.col("total_reviews").alias("_dn"))
    c = child.select("category_id", F.col("total_helpful").alias("_ch"), F.col("total_reviews").alias("_cn"))
    rows = (
        categories.select("category_id", "category_name")
        .join(d, "category_id", "left")
        .join(c, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            (F.coalesce("_dh", F.lit(0)) + F.coalesce("_ch", F.lit(0))).alias("_h"),
            (F.coalesce("_dn", F.lit(0)) + F.coalesce("_cn", F.lit(0))).cast("long").alias("total_reviews"),
        )
        .where(F.col("total_reviews") > 0)
        .withColumn("avg_helpful", rounded_mean(F.col("_h"), F.col("total_reviews")))
    )
    order = [F.col("avg_helpful").desc(), F.col("category_id").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        F.col("category_id").cast("long").alias("category_id"),
        "category_name",
        "avg_helpful",
        "total_reviews",
    )


def top_reviewers_by_group(
    products: DataFrame,
    reviews: DataFrame,
    k: int = 10,
    count_col: str | None = None,
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """The ``k`` customers with the most review rows per product group.

    Reviews are counted per (product, customer) before the join to products,
    then per (group, customer); ties go to the smaller customer id. A product
    with at least ``hot_share`` of the review rows is spread over several join
    tasks by customer. With ``count_col``, ``reviews`` already
    holds one count per (product, customer).
    """
    if count_col is None:
        per_product = reviews.groupBy("product_asin", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    else:
        per_product = reviews.select("product_asin", "customer_id", F.col(count_col).alias("_n"))
    groups = products.where(F.col("group_name").isNotNull()).select(
        F.col("asin").alias("product_asin"), "group_name"
    )
    source = per_product if count_col is not None else reviews.select("product_asin")
    hot = hot_keys(source, "product_asin", hot_share)
    counts = (
        salted_join(per_product, groups, "product_asin", "customer_id", hot)
        .groupBy("group_name", "customer_id")
        .agg(F.sum("_n").cast("long").alias("n_reviews"))
    )
    w = Window.partitionBy("group_name").orderBy(F.col("n_reviews").desc(), F.col("customer_id"))
    return (
        counts.withColumn("rank_in_group", F.row_number().over(w))
        .where(F.col("rank_in_group") <= k)
        .select("group_name", "rank_in_group", "customer_id", "n_reviews")
    )


def most_reviewed_asin(reviews: DataFrame) -> str | None:
    """The ``product_asin`` with the most review rows, ties to the smallest."""
    row = (
        reviews.groupBy("product_asin")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("product_asin"))
        .select("product_asin")
        .first()
    )
    return row[0] if row else None


def most_linked_asin(related: DataFrame) -> str | None:
    """The ASIN in the most links (either column), ties to the smallest."""
    ends = related.select(F.explode(F.array("product1_asin", "product2_asin")).alias("asin"))
    row = (
        ends.groupBy("asin")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("asin"))
        .select("asin")
        .first()
    )
    return row[0] if row else None


# Reference statements in DuckDB SQL. ``{asin}`` marks the report's product.
MOST_REVIEWED_ASIN_SQL = (
    "(SELECT product_asin FROM reviews GROUP BY product_asin "
    "ORDER BY count(*) DESC, product_asin LIMIT 1)"
)
MOST_LINKED_ASIN_SQL = (
    "(SELECT a FROM (SELECT product1_asin AS a FROM related_products UNION ALL "
    "SELECT product2_asin FROM related_products) GROUP BY a ORDER BY count(*) DESC, a LIMIT 1)"
)

HELPFUL_REVIEWS_HIGH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY helpful DESC, rating DESC, review_id) AS INTEGER) AS rank,
       review_id, rating, helpful, votes, customer_id, review_date
FROM reviews WHERE product_asin = {asin}
ORDER BY helpful DESC, rating DESC, review_id LIMIT 5
"""

HELPFUL_REVIEWS_LOW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY helpful DESC, rating ASC, review_id) AS INTEGER) AS rank,
       review_id, rating, helpful, votes, customer_id, review_date
FROM reviews WHERE product_asin = {asin}
ORDER BY helpful DESC, rating ASC, review_id LIMIT 5
"""

HELPFUL_REVIEWS_HIGH_ALL_SQL = """
SELECT * FROM (
  SELECT product_asin,
         CAST(row_number() OVER (PARTITION BY product_asin
              ORDER BY helpful DESC, rating DESC, review_id) AS INTEGER) AS rank,
         review_id, rating, helpful, votes, customer_id, review_date
  FROM reviews) WHERE rank <= 5
"""

HELPFUL_REVIEWS_LOW_ALL_SQL = """
SELECT * FROM (
  SELECT product_asin,
         CAST(row_number() OVER (PARTITION BY product_asin
              ORDER BY helpful DESC, rating ASC, review_id) AS INTEGER) AS rank,
         review_id, rating, helpful, votes, customer_id, review_date
  FROM reviews) WHERE rank <= 5
"""

_NEIGHBOURS_SQL = """
SELECT DISTINCT a AS product_asin, b AS neighbour_asin FROM (
  SELECT product1_asin AS a, product2_asin AS b FROM related_products
  UNION ALL SELECT product2_asin, product1_asin FROM related_products) WHERE a <> b
"""

BETTER_SELLING_SIMILAR_SQL = (
    """
WITH nb AS ("""
    + _NEIGHBOURS_SQL
    + """)
SELECT CAST(row_number() OVER (ORDER BY n.salesrank, n.asin) AS INTEGER) AS position,
       n.asin, n.title, n.salesrank
FROM nb JOIN products t ON t.asin = nb.product_asin
        JOIN products n ON n.asin = nb.neighbour_asin
WHERE nb.product_asin = {asin} AND t.salesrank > 0 AND n.salesrank > 0 AND n.salesrank < t.salesrank
"""
)

BETTER_SELLING_SIMILAR_ALL_SQL = (
    """
WITH nb AS ("""
    + _NEIGHBOURS_SQL
    + """)
SELECT nb.product_asin, n.asin AS neighbour_asin, n.title AS neighbour_title,
       n.salesrank AS neighbour_salesrank,
       CAST(row_number() OVER (PARTITION BY nb.product_asin ORDER BY n.salesrank, n.asin) AS INTEGER)
         AS position
FROM nb JOIN products t ON t.asin = nb.product_asin
        JOIN products n ON n.asin = nb.neighbour_asin
WHERE t.salesrank > 0 AND n.salesrank > 0 AND n.salesrank < t.salesrank
"""
)

DAILY_RATING_TREND_SQL = """
SELECT review_date, count(*) AS n_reviews,
       CAST(((200 * sum(rating) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(3,2)) AS avg_rating
FROM reviews WHERE product_asin = {asin} GROUP BY review_date ORDER BY review_date
"""

DAILY_RATING_TREND_ALL_SQL = """
SELECT product_asin, review_date, count(*) AS n_reviews,
       CAST(((200 * sum(rating) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(3,2)) AS avg_rating
FROM reviews GROUP BY product_asin, review_date
"""

TOP_SELLERS_BY_GROUP_SQL = """
SELECT group_name, rank_in_group, asin, title, salesrank FROM (
  SELECT group_name, CAST(row_number() OVER (PARTITION BY group_name ORDER BY salesrank, asin)
         AS INTEGER) AS rank_in_group, asin, title, salesrank
  FROM products WHERE group_name IS NOT NULL AND salesrank > 0)
WHERE rank_in_group <= 10
"""

TOP_PRODUCTS_BY_HELPFULNESS_SQL = """
WITH s AS (
  SELECT p.asin, p.title, count(*) AS n, sum(r.helpful) AS h
  FROM reviews r JOIN products p ON p.asin = r.product_asin
  WHERE r.rating >= 3 GROUP BY p.asin, p.title),
m AS (SELECT asin, title, CAST(((200 * h + n) // (2 * n)) * 0.01 AS DECIMAL(20,2)) AS avg_helpful,
             n AS n_positive_reviews FROM s)
SELECT CAST(row_number() OVER (ORDER BY avg_helpful DESC, asin) AS INTEGER) AS position,
       asin, title, avg_helpful, n_positive_reviews
FROM m ORDER BY avg_helpful DESC, asin LIMIT 10
"""

CATEGORY_DIRECT_TOTALS_SQL = """
SELECT pc.category_id, CAST(sum(r.helpful) AS BIGINT) AS total_helpful,
       CAST(count(*) AS BIGINT) AS total_reviews
FROM product_category pc JOIN reviews r ON r.product_asin = pc.product_asin
WHERE r.rating >= 3 GROUP BY pc.category_id
"""

CATEGORY_CHILD_TOTALS_SQL = (
    """
WITH d AS ("""
    + CATEGORY_DIRECT_TOTALS_SQL
    + """)
SELECT h.parent_category_id AS category_id, CAST(sum(d.total_helpful) AS BIGINT) AS total_helpful,
       CAST(sum(d.total_reviews) AS BIGINT) AS total_reviews
FROM category_hierarchy h JOIN d ON d.category_id = h.child_category_id
GROUP BY h.parent_category_id
"""
)

TOP_CATEGORIES_BY_HELPFULNESS_SQL = (
    """
WITH d AS ("""
    + CATEGORY_DIRECT_TOTALS_SQL
    + """),
c AS (SELECT h.parent_category_id AS category_id, sum(d.total_helpful) AS total_helpful,
             sum(d.total_reviews) AS total_reviews
      FROM category_hierarchy h JOIN d ON d.category_id = h.child_category_id
      GROUP BY h.parent_category_id),
t AS (SELECT k.category_id, k.category_name,
             coalesce(d.total_helpful, 0) + coalesce(c.total_helpful, 0) AS h,
             coalesce(d.total_reviews, 0) + coalesce(c.total_reviews, 0) AS n
      FROM categories k LEFT JOIN d ON d.category_id = k.category_id
                        LEFT JOIN c ON c.category_id = k.category_id),
m AS (SELECT category_id, category_name,
             CAST(((200 * h + n) // (2 * n)) * 0.01 AS DECIMAL(20,2)) AS avg_helpful,
             CAST(n AS BIGINT) AS total_reviews FROM t WHERE n > 0)
SELECT CAST(row_number() OVER (ORDER BY avg_helpful DESC, category_id) AS INTEGER) AS position,
       category_id, category_name, avg_helpful, total_reviews
FROM m ORDER BY avg_helpful DESC, category_id LIMIT 5
"""
)

TOP_REVIEWERS_BY_GROUP_SQL = """
SELECT group_name, rank_in_group, customer_id, n_reviews FROM (
  SELECT p.group_name, r.customer_id, count(*) AS n_reviews,
         CAST(row_number() OVER (PARTITION BY p.group_name
              ORDER BY count(*) DESC, r.customer_id) AS INTEGER) AS rank_in_group
  FROM reviews r JOIN products p ON p.asin = r.product_asin
  WHERE p.group_name IS NOT NULL GROUP BY p.group_name, r.customer_id)
WHERE rank_in_group <= 10
"""
