"""Standing of products in the network of similar-product lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.extract import ParsedDump, as_parsed
from shelfwise.operators.normalize import similar_entries, valid_asins
from shelfwise.plans.joins import hot_keys, salted_join
from shelfwise.session import materialize

# Steps between two looks at how close the scores are. Each look is a Spark job that stores the scores so far.
STEPS = 6


def listed_products(dump: DataFrame | ParsedDump) -> DataFrame:
    """(``asin``, ``similar_asin``): each product and another product on one of its similar lists, once."""
    p = as_parsed(dump)
    pairs = materialize(similar_entries(p).where("product_asin != similar_asin").distinct(), "listed-pairs")
    known = valid_asins(p).withColumnRenamed("asin", "similar_asin")
    found = salted_join(pairs, known, "similar_asin", "product_asin", hot_keys(pairs, "similar_asin"), how="left_semi")
    return found.select(F.col("product_asin").alias("asin"), "similar_asin")


def network_scores(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """(``node``, ``score``) of a random walk over ``links`` (``node``, ``to``) that restarts anywhere.

    A walker at a node follows one of its links with probability ``damping``, and otherwise jumps to any of ``nodes``; from a node
    without links it always jumps. The score is the share of time spent at a node, within ``tolerance`` of the exact
    value, relative to it. Links are distinct and both ends are nodes.

    Jumps reach all nodes alike. So the scores are proportional to the expected visits between two jumps: the
    sum over all lengths of the walks that end at a node, each further step weighing ``damping`` times as much. If walks that are
    ``STEPS`` longer bring no node more than r < 1 times as much, then all walks still missing bring it at
    most r / (1 - r) times what the last ``STEPS`` lengths did, which tells when to stop.

    A step is one join on the linking node and one sum for each linked one. Partial sums within the tasks take up
    the very many links of a best-seller.
    """
    lists = materialize(links.groupBy("node").agg(F.collect_list("to").alias("targets")), "link-lists")
    zero = F.lit(0.0)
    now = materialize(nodes.select("node", zero.alias("visits"), F.lit(1.0).alias("latest")), "visits")
    missing = now.count() / (1 - damping)
    while True:
        now = now.select("node", "visits", zero.alias("gained"), F.col("latest").alias("before"), "latest")
        for _ in range(STEPS):
            arrived = (F.col("visits") + F.col("latest")).alias("visits"), (F.col("gained") + F.col("latest")).alias("gained")
            own = F.struct("node", *arrived, "before", zero.alias("latest"))
            share = F.col("latest") * damping / F.size("targets")
            moved = now.join(lists, "node", "left").select(F.inline(F.concat(F.array(own), _sent(share))))
            now = moved.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("visits", "gained", "before", "latest")))
        now = materialize(now, "visits")
        growth = F.max(F.when(F.col("latest") > 0, F.col("latest") / F.col("before")))
        growth, gained, total = now.agg(growth, F.max(F.col("gained") / F.col("visits")), F.sum(F.col("visits") + F.col("latest"))).first()
        missing *= damping**STEPS
        # The sum of all scores is off by the same share at most, hence the half. A node has one visit at least.
        even = not growth or (growth < 1 and gained * growth / (1 - growth) <= tolerance / 2)
        if even or missing <= tolerance / 2:
            return now.select("node", ((F.col("visits") + F.col("latest")) / F.lit(total)).alias("score"))


def _sent(share: Column) -> Column:
    """What a node passes on: an array with one row for each node it links to."""
    zero = F.lit(0.0)
    rows = F.transform(
        "targets",
        lambda to: F.struct(to.alias("node"), zero.alias("visits"), zero.alias("gained"), zero.alias("before"), share.alias("latest")),
    )
    return F.coalesce(rows, F.array().cast("array<struct<node: string, visits: double, gained: double, before: double, latest: double>>"))


def co_purchase_rank(dump: DataFrame | ParsedDump, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """Score every product by its standing in the network of similar lists, to find those that others lead to.

    One row per distinct ASIN of valid records, linked or not: ``asin``, ``n_pointing`` (products that list it) and
    ``score``; scores add up to 1. See :func:`network_scores`.
    """
    p = as_parsed(dump)
    links = materialize(listed_products(p), "product-links")
    nodes = materialize(valid_asins(p).withColumnRenamed("asin", "node"), "products")
    scores = network_scores(nodes, links.select(F.col("asin").alias("node"), F.col("similar_asin").alias("to")), damping, tolerance)
    pointing = links.groupBy(F.col("similar_asin").alias("node")).agg(F.count(F.lit(1)).alias("n_pointing"))
    joined = scores.join(pointing, "node", "left")
    return joined.select(F.col("node").alias("asin"), F.coalesce("n_pointing", F.lit(0)).cast("long").alias("n_pointing"), "score")
