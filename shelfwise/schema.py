"""Declared schemas of the six stored catalog tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


PRODUCTS = _schema(
    ("source_id", LongType()),
    ("asin", StringType()),
    ("title", StringType()),
    ("group_name", StringType()),
    ("salesrank", IntegerType()),
    ("total_reviews", IntegerType()),
    ("downloaded_reviews", IntegerType()),
    ("average_rating", DecimalType(3, 2)),
    ("similar_products_count", IntegerType()),
    ("categories_count", IntegerType()),
)
REVIEWS = _schema(
    ("review_id", LongType()),
    ("product_asin", StringType()),
    ("customer_id", StringType()),
    ("rating", ShortType()),
    ("review_date", DateType()),
    ("votes", IntegerType()),
    ("helpful", IntegerType()),
)
CATEGORIES = _schema(
    ("category_id", LongType()),
    ("category_source_id", LongType()),
    ("category_name", StringType()),
)
CATEGORY_HIERARCHY = _schema(("parent_category_id", LongType()), ("child_category_id", LongType()))
RELATED_PRODUCTS = _schema(("product1_asin", StringType()), ("product2_asin", StringType()))
PRODUCT_CATEGORY = _schema(("product_asin", StringType()), ("category_id", LongType()))

CATALOG_TABLES: dict[str, StructType] = {
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "categories": CATEGORIES,
    "category_hierarchy": CATEGORY_HIERARCHY,
    "related_products": RELATED_PRODUCTS,
    "product_category": PRODUCT_CATEGORY,
}

# Sort key of each stored table: files sorted by it let Parquet min/max
# statistics skip row groups for key lookups.
SORT_KEYS: dict[str, list[str]] = {
    "products": ["asin"],
    "reviews": ["product_asin", "review_id"],
    "categories": ["category_id"],
    "category_hierarchy": ["parent_category_id", "child_category_id"],
    "related_products": ["product1_asin", "product2_asin"],
    "product_category": ["product_asin", "category_id"],
}
