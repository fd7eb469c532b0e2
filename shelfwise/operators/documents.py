"""The stored catalog as one nested document per product, for a search index or a web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rounded_mean
from shelfwise.operators.graph import category_ancestor_closure, category_depth
from shelfwise.plans.joins import broadcast_if_small, hot_keys, salted_join
from shelfwise.session import materialize
from shelfwise.sources.catalog import Catalog

DOCUMENT_SCHEMA = (
    "source_id bigint, asin string, title string, group_name string, salesrank int, category_paths array<array<string>>, "
    "similar array<string>, rating_counts array<bigint>, avg_rating decimal(3,2)"
)


def category_paths(categories: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """(``category_id``, ``path``, ``parents``): names from the root down to the category, NULL without a root, and its parents' ids."""
    rooted = category_depth(categories, hierarchy).select("category_id", F.col("root_category_id").isNotNull().alias("rooted"))
    own = rooted.select(F.col("category_id").alias("ancestor"), "category_id", F.lit(0).alias("distance"))
    above = category_ancestor_closure(hierarchy).toDF("ancestor", "category_id", "distance")
    names = categories.select(F.col("category_id").alias("ancestor"), "category_name")
    steps = own.unionByName(above).join(names, "ancestor").groupBy("category_id").agg(
        F.sort_array(F.collect_list(F.struct(-F.col("distance"), "category_name")))["category_name"].alias("path"),
        F.collect_set(F.when(F.col("distance") == 1, F.col("ancestor"))).alias("parents"),
    )
    return rooted.join(steps, "category_id").select("category_id", F.when(F.col("rooted"), F.col("path")).alias("path"), "parents")


def _paths_of_products(cat: Catalog) -> DataFrame:
    """Per product the paths of its deepest categories, by category id.

    Only ids are shuffled: the paths are joined, by broadcast while the taxonomy is small, to products already gathered.
    """
    known = materialize(category_paths(cat.categories, cat.category_hierarchy), "category-paths")
    members = cat.product_category.join(broadcast_if_small(known.select("category_id", "parents")), "category_id")
    held = members.groupBy(F.col("product_asin").alias("asin")).agg(
        F.collect_set("category_id").alias("ids"), F.array_distinct(F.flatten(F.collect_set("parents"))).alias("parents")
    )
    deepest = held.select("asin", F.explode(F.array_except("ids", "parents")).alias("category_id"))
    paths = deepest.join(broadcast_if_small(known.where("path is not null").select("category_id", "path")), "category_id")
    return paths.groupBy("asin").agg(F.sort_array(F.collect_list(F.struct("category_id", "path")))["path"].alias("category_paths"))


def _similar_products(cat: Catalog) -> DataFrame:
    """Per product the stored products linked to it in either direction."""
    links = cat.related_products.where("product1_asin != product2_asin").toDF("asin", "other")
    ends = links.unionByName(links.toDF("other", "asin"))
    stored = cat.products.select(F.col("asin").alias("other")).distinct()
    ends = salted_join(ends, stored, "other", "asin", hot_keys(ends, "other"), how="left_semi")
    return ends.groupBy("asin").agg(F.sort_array(F.collect_set("other")).alias("similar"))


def product_documents(cat: Catalog) -> DataFrame:
    """One document per product: its own fields, category paths, similar products and ratings.

    ``category_paths`` has the names from the root down for each of the product's categories that is no parent of another
    one; categories outside the forest give none. ``similar`` holds the linked products that are stored, in
    code-point order. ``rating_counts`` counts the reviews rated 1 to 5, and ``avg_rating`` is their exact mean,
    NULL without any. Lists without entries are empty.
    """
    rated = cat.reviews.where("rating between 1 and 5").groupBy(F.col("product_asin").alias("asin")).agg(
        F.array(*(F.count_if(F.col("rating") == r) for r in range(1, 6))).alias("rating_counts"),
        rounded_mean(F.sum("rating"), F.count("rating"), 3).alias("avg_rating"),
    )
    out = cat.products
    for part in (_paths_of_products(cat), _similar_products(cat), rated):
        out = out.join(part, "asin", "left")
    return out.select(
        *("source_id", "asin", "title", "group_name", "salesrank"),
        F.coalesce("category_paths", F.expr("cast(array() as array<array<string>>)")).alias("category_paths"),
        F.coalesce("similar", F.expr("cast(array() as array<string>)")).alias("similar"),
        F.coalesce("rating_counts", F.expr("array_repeat(0L, 5)")).alias("rating_counts"),
        "avg_rating",
    )
