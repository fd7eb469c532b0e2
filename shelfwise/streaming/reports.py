"""Reports kept current while reviews arrive as a stream.

Each batch is summed by itself, into one row per (product, day) with count and
rating sum, or per (product, customer) with count, and the report adds up all
batches. So a late review updates its day however late it arrives, and a batch
costs no more the more reviews came before it. The report is read from the
changelog with the same operators as the batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rounded_mean
from shelfwise.operators.patterns import review_bursts
from shelfwise.operators.reports import top_reviewers_by_group
from shelfwise.schema import REVIEWS
from shelfwise.streaming.changelog import read_all, read_total, run_available


def review_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1_000_000) -> DataFrame:
    """Reviews files in ``source_dir`` as a stream, oldest file first; files that arrive together are taken together."""
    return (
        spark.readStream.schema(REVIEWS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def daily_rating_state(reviews: DataFrame) -> DataFrame:
    """Per (product, day) review count and rating sum."""
    return reviews.groupBy("product_asin", "review_date").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("rating").alias("rating_sum")
    )


def update_daily_rating_trend(spark: SparkSession, source_dir: str, state_dir: str) -> None:
    """Fold every review file available in ``source_dir`` into the running trend."""
    run_available(
        review_stream(spark, source_dir),
        f"{state_dir}/sums",
        f"{state_dir}/sums-checkpoint",
        lambda batch, _: daily_rating_state(batch),
    )


def read_daily_rating_trend(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current trend: (product, day, review count, exact mean rating)."""
    cur = read_total(spark, f"{state_dir}/sums", ["product_asin", "review_date"], ["n_reviews", "rating_sum"])
    return cur.select(
        "product_asin",
        "review_date",
        F.col("n_reviews").cast("long").alias("n_reviews"),
        rounded_mean(F.col("rating_sum"), F.col("n_reviews"), 3).alias("avg_rating"),
    )


def read_review_bursts(spark: SparkSession, state_dir: str, gap_days: int = 7, min_reviews: int = 3) -> DataFrame:
    """The current bursts of reviews (see :func:`shelfwise.operators.patterns.review_bursts`).

    They are read from the state that ``update_daily_rating_trend`` keeps. A late review
    updates its day, so it can begin or lengthen a burst or join two, whenever it arrives.
    The sums of each batch go into bursts as they are, since adding them up by day first would
    move and sort them once more.
    """
    return review_bursts(read_all(spark, f"{state_dir}/sums"), gap_days, min_reviews)


def reviewer_state(reviews: DataFrame) -> DataFrame:
    """Per (product, customer) review count."""
    return reviews.groupBy("product_asin", "customer_id").agg(F.count(F.lit(1)).alias("n"))


def update_top_reviewers(spark: SparkSession, source_dir: str, state_dir: str) -> None:
    """Fold every review file available in ``source_dir`` into the reviewer counts."""
    run_available(
        review_stream(spark, source_dir),
        f"{state_dir}/sums",
        f"{state_dir}/sums-checkpoint",
        lambda batch, _: reviewer_state(batch),
    )


def read_top_reviewers(spark: SparkSession, state_dir: str, products: DataFrame, k: int = 10) -> DataFrame:
    """The current top ``k`` reviewers per product group.

    The batch report's first step is the same per (product, customer) count,
    so it continues from the streamed counts.
    """
    cur = read_total(spark, f"{state_dir}/sums", ["product_asin", "customer_id"], ["n"])
    return top_reviewers_by_group(products, cur, k, count_col="n")
