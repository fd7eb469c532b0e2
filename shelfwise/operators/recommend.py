"""Product recommendations from customers' past ratings.

A rating is taken as the sum of what the product gets, what the customer gives, and how
well the customer's tastes fit the product. The first two are damped means; the tastes are learned as short vectors of
customers and products by alternating least squares over what the means leave unexplained.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

# Ratings by which a product's or a customer's mean is drawn towards zero.
DAMPING = 5.0
# Customers and products that one task compares.
CUSTOMER_BLOCK, PRODUCT_BLOCK = 16_384, 16_384
# Buckets that ids are numbered in; their sizes are summed in one task.
_BUCKETS = 4096


def numbered(keys: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct ``key`` values with numbers from 0 without gaps, the same for the same keys."""
    dealt = keys.select(key).distinct().withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(_BUCKETS)))
    sizes = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(key)) - 1
    return dealt.withColumn("place", place).join(F.broadcast(starts), "bucket").select(key, (F.col("start") + F.col("place")).cast("int").alias(name))


@dataclass(frozen=True)
class TasteModel:
    """Learned factors; the predicted rating is the inner product of a customer's and a product's."""

    customers: DataFrame  # customer_id, customer (its number), factors
    products: DataFrame  # product_asin, product (its number), factors
    rated: DataFrame  # customer, product


def learn_tastes(ratings: DataFrame, rank: int = 12, rounds: int = 12, penalty: float = 0.12, seed: int = 1) -> TasteModel:
    """Learn from all of ``ratings`` (``customer_id``, ``product_asin``, ``rating``); repeated ratings of a product count as their mean."""
    customers = materialize(numbered(ratings, "customer_id", "customer"), "customers")
    products = materialize(numbered(ratings, "product_asin", "product"), "rated-products")
    by_pair = ratings.groupBy("customer_id", "product_asin").agg(F.avg("rating").alias("rating"))
    rated = by_pair.join(customers, "customer_id").join(products, "product_asin").select("customer", "product", "rating")
    rated = materialize(rated, "rated")
    mean = rated.agg(F.avg("rating")).first()[0] or 0.0

    left = rated.withColumn("rating", F.col("rating") - mean)
    of_product = left.groupBy("product").agg((F.sum("rating") / (F.count(F.lit(1)) + DAMPING)).alias("product_level"))
    of_product = materialize(of_product, "product-levels")
    left = left.join(of_product, "product").withColumn("rating", F.col("rating") - F.col("product_level"))
    of_customer = left.groupBy("customer").agg((F.sum("rating") / (F.count(F.lit(1)) + DAMPING)).alias("customer_level"))
    of_customer = materialize(of_customer, "customer-levels")
    left = left.join(of_customer, "customer").withColumn("rating", (F.col("rating") - F.col("customer_level")).cast("float"))
    left = materialize(left.select("customer", "product", "rating"), "unexplained")

    als = ALS(rank=rank, maxIter=rounds, regParam=penalty, userCol="customer", itemCol="product", ratingCol="rating", seed=seed, checkpointInterval=2)
    tastes = als.fit(left)

    def with_levels(keys: DataFrame, name: str, levels: DataFrame, factors: DataFrame, ends: list) -> DataFrame:
        known = keys.join(levels, name).join(factors.withColumnRenamed("id", name), name, "left")
        none = F.array_repeat(F.lit(0.0), rank)
        both = F.concat(F.coalesce(F.col("features").cast("array<double>"), none), F.array(*ends))
        return known.select(*keys.columns, both.alias("factors"))

    one = F.lit(1.0)
    return TasteModel(
        materialize(with_levels(customers, "customer", of_customer, tastes.userFactors, [F.col("customer_level") + mean, one]), "customer-tastes"),
        materialize(with_levels(products, "product", of_product, tastes.itemFactors, [one, F.col("product_level")]), "product-tastes"),
        rated.select("customer", "product"),
    )


def best_unrated(model: TasteModel, k: int) -> DataFrame:
    """(``customer``, ``product``, ``predicted_rating``, ``rank``) of each customer's ``k`` best products without a rating.

    Customers and products meet in blocks, each of which gives the best of its own.
    """
    n_customers, n_products = model.customers.count(), model.products.count()
    rows, columns = -(-n_customers // CUSTOMER_BLOCK) or 1, -(-n_products // PRODUCT_BLOCK) or 1
    row, column = F.pmod("customer", F.lit(rows)).alias("row"), F.pmod("product", F.lit(columns)).alias("column")
    every_row = F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row")
    every_column = F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column")
    products = model.products.select(every_row, column, "product", "factors")
    done = model.rated.groupBy("customer", column).agg(F.collect_set("product").alias("done"))
    customers = model.customers.select(row, every_column, "customer", "factors").join(done, ["customer", "column"], "left")

    def best(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(offered):
            offered = offered.sort_values("product")
            product, tastes = offered["product"].to_numpy(), np.stack(offered["factors"])
            n = min(k, len(product))
            for first in range(0, len(asked), 512):
                part = asked.iloc[first : first + 512]
                scores = np.stack(part["factors"]) @ tastes.T
                for i, done in enumerate(part["done"]):
                    if done is not None:
                        scores[i, np.searchsorted(product, done)] = -np.inf
                top = np.argpartition(-scores, n - 1, axis=1)[:, :n]
                score = np.take_along_axis(scores, top, axis=1)
                found.append(pd.DataFrame({"customer": np.repeat(part["customer"].to_numpy(), n), "product": product[top].ravel(), "predicted_rating": score.ravel()}))
        every = pd.concat(found) if found else pd.DataFrame({"customer": [], "product": [], "predicted_rating": []})
        return every[every["predicted_rating"] > -np.inf]

    by_block = customers.groupBy("row", "column").cogroup(products.groupBy("row", "column"))
    found = by_block.applyInPandas(best, "customer int, product int, predicted_rating double")
    order = Window.partitionBy("customer").orderBy(F.desc("predicted_rating"), "product")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def recommend_products(ratings: DataFrame, cutoff: datetime.date = datetime.date(2005, 1, 1), k: int = 10) -> DataFrame:
    """Recommend each customer ``k`` products they have not rated, by what they rated before ``cutoff``.

    One row per recommendation: ``customer_id``, ``rank`` from 1, ``product_asin`` and ``predicted_rating``, the rating
    expected from this customer, which may leave the range 1 to 5. Products that nobody rated before ``cutoff`` are not recommended;
    customers without an earlier rating get no rows, and those who rated nearly everything get fewer than ``k``.
    """
    earlier = ratings.where((F.col("rating_date") < F.lit(cutoff)) & F.col("rating").isNotNull())
    if earlier.isEmpty():
        return ratings.sparkSession.createDataFrame([], "customer_id string, rank int, product_asin string, predicted_rating double")
    model = learn_tastes(earlier)
    found = best_unrated(model, k).join(model.customers.drop("factors"), "customer").join(model.products.drop("factors"), "product")
    return found.select("customer_id", "rank", "product_asin", "predicted_rating")
