"""Alerts when a product's latest ratings fall well below its earlier ones, while reviews arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rounded_mean
from shelfwise.sinks.versioned import committed_batches
from shelfwise.streaming.changelog import read_all, run_available
from shelfwise.streaming.reports import review_stream

# What is kept of a product's last reviews: their ratings, and the sum and number of all its ratings up to each.
LAST = "product_asin string, review_id bigint, rating smallint, total bigint, n bigint"


def rating_drops(reviews: DataFrame, last: DataFrame, k: int = 10, drop: int = 1) -> DataFrame:
    """Alerts over newly arrived ``reviews``, and what the next arrival needs to know of them.

    At each review, a product is low if it has at least ``k`` ratings before its last ``k``, and the mean of the last ``k`` is at
    least ``drop`` below the mean of all before them. An alert is raised when a product becomes low. ``review_id`` gives the order; a
    review that arrives after a later one of its product fails the job.

    ``last`` holds at least the last ``k`` reviews of each product from earlier arrivals, as returned then: the rows
    with ``is_last``. Rows with ``is_alert`` are the alerts.
    """
    new = reviews.select("product_asin", "review_id", "rating", "review_date", F.lit(False).alias("known"))
    rows = new.unionByName(last.withColumn("known", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy("product_asin").orderBy("review_id", "known", "rating")
    so_far, latest = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1 - k, 0)
    added = F.when(~F.col("known"), F.col("rating"))
    rows = rows.select(
        "product_asin", "review_id", "rating", "review_date", "known",
        (F.coalesce(F.max("total").over(so_far), F.lit(0)) + F.coalesce(F.sum(added).over(so_far), F.lit(0))).alias("total"),
        (F.coalesce(F.max("n").over(so_far), F.lit(0)) + F.count(added).over(so_far)).alias("n"),
        F.sum("rating").over(latest).alias("recent"),
        F.lead(F.lit(True), k).over(order).isNull().alias("is_last"),
        (F.col("known") & ~F.lag("known", 1, True).over(order)).alias("late"),
    )
    earlier, n = F.col("total") - F.col("recent"), F.col("n") - k
    text = F.concat(F.lit("reviews of "), "product_asin", F.lit(" arrived after later ones: one came before "), F.col("review_id").cast("string"))
    low = F.when(F.col("late"), F.raise_error(text).cast("boolean")).otherwise((n >= k) & (F.col("recent") * n + drop * k * n <= earlier * k))
    rows = rows.withColumn("low", low)
    rows = rows.withColumn("is_alert", F.col("low") & ~F.lag("low", 1, False).over(order)).where(~F.col("known") & (F.col("is_alert") | F.col("is_last")))
    means = rounded_mean(F.col("recent"), F.lit(k), 3).alias("recent_rating"), rounded_mean(earlier, n, 3).alias("earlier_rating")
    return rows.select("product_asin", "review_id", "review_date", "rating", "total", "n", *means, "is_alert", "is_last")


def update_rating_alerts(spark: SparkSession, source_dir: str, state_dir: str, k: int = 10, drop: int = 1) -> None:
    """Follow every review file available in ``source_dir``; files that arrive together are taken together."""
    target = f"{state_dir}/followed"

    def follow(batch: DataFrame, batch_id: int) -> DataFrame:
        session = batch.sparkSession
        last = session.createDataFrame([], LAST)
        if any(b < batch_id for b in committed_batches(session, f"{target}/_commits")):
            before = read_all(session, target).where((F.col("batch_id") < batch_id) & F.col("is_last"))
            last = before.select(*last.columns)
        return rating_drops(batch, last, k, drop)

    run_available(review_stream(spark, source_dir), target, f"{state_dir}/followed-checkpoint", follow)


def read_rating_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every alert raised so far, once."""
    alerts = read_all(spark, f"{state_dir}/followed").where("is_alert")
    return alerts.select("product_asin", "review_id", "review_date", "recent_rating", "earlier_rating")
