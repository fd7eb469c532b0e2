"""Per-group distinct counts, quantiles and top reviewers for very large catalogs.

All three first reduce reviews to one small row per product (a sketch or a
histogram) and only then join products, so a product holding a large share of
all reviews reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# log2 of the HyperLogLog bucket count: 2^14 buckets give a relative
# standard error near 0.8%.
HLL_LG_K = 14
# Customers tracked by a frequent-items sketch.
TRACKED = 10_000


def _groups(products: DataFrame) -> DataFrame:
    return products.where(F.col("group_name").isNotNull()).select(
        F.col("asin").alias("product_asin"), "group_name"
    )


def approx_distinct_reviewers_by_group(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per group: exact review count and an HLL estimate of distinct customers.

    One HLL sketch per product is merged per group; the sketches stay sparse
    for products with few reviewers.
    """
    per_product = reviews.groupBy("product_asin").agg(
        F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("customer_id", HLL_LG_K).alias("_s")
    )
    return (
        per_product.join(_groups(products), "product_asin")
        .groupBy("group_name")
        .agg(F.sum("_n").cast("long").alias("n_reviews"), F.hll_union_agg("_s", True).alias("_u"))
        .select("group_name", "n_reviews", F.hll_sketch_estimate("_u").cast("long").alias("approx_customers"))
    )


def approx_helpful_quantiles_by_group(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per group: review count and the helpful values at the 50th and 90th percentiles.

    The group's histogram of helpful values (one row per distinct value) gives
    the smallest value whose cumulative count reaches ``q * n``: a value that
    occurs in the group, at the exact rank.
    """
    per_product = reviews.groupBy("product_asin", "helpful").agg(F.count(F.lit(1)).alias("_c"))
    hist = (
        per_product.join(_groups(products), "product_asin")
        .groupBy("group_name", "helpful")
        .agg(F.sum("_c").alias("_c"))
    )
    w = Window.partitionBy("group_name").orderBy("helpful").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy("group_name")
    cum = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(wall))

    def pick(q: float) -> F.Column:
        return F.min(F.when(F.col("_cum") >= F.col("_n") * q, F.col("helpful")))

    return cum.groupBy("group_name").agg(
        F.max("_n").cast("long").alias("n_reviews"),
        pick(0.5).cast("int").alias("helpful_p50"),
        pick(0.9).cast("int").alias("helpful_p90"),
    )


def approx_top_reviewers_by_group(products: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per group: up to ``k`` customers with the most reviews, and estimates of their counts.

    One frequent-items sketch per product is merged per group, so no step holds a row for each
    customer. A sketch that tracks ``TRACKED`` customers is off by less than 0.05 percent of the
    group's reviews, and leaves out only customers with fewer reviews than that.
    """
    sketch = F.expr(f"approx_top_k_accumulate(customer_id, {TRACKED})").alias("_s")
    merged = (
        reviews.where(F.col("customer_id").isNotNull())
        .groupBy("product_asin")
        .agg(sketch)
        .join(_groups(products), "product_asin")
        .groupBy("group_name")
        .agg(F.expr(f"approx_top_k_combine(_s, {TRACKED})").alias("_s"))
    )
    top = merged.select("group_name", F.inline(F.expr(f"approx_top_k_estimate(_s, {k})")))
    return top.select("group_name", F.col("item").alias("customer_id"), F.col("count").alias("est_reviews"))
