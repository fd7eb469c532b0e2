"""Graph jobs over the category forest and the similar-product graph.

Each is an iteration of joins whose count of rounds is bounded by the graph
(the forest's depth, or O(log^2 n) rounds for components). Every round's new
rows are checkpointed to the shared checkpoint folder, so lineage stays short
and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rounded_mean
from shelfwise.plans.joins import HOT_SHARE, broadcast_if_small, hot_keys, salted_join
from shelfwise.session import checkpoint_base, materialize

# Rows of the membership table that one task takes.
MEMBERSHIPS_PER_TASK = 100_000


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint a small round result (category forest) in the checkpoint folder."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def _cut_large(df: DataFrame) -> DataFrame:
    """Write a round result that grows with the data (graph edges) as a Parquet table."""
    return materialize(df, "graph-round")


def category_ancestor_closure(hierarchy: DataFrame) -> DataFrame:
    """Every (ancestor, descendant) pair reachable by one or more edges, with the fewest edges.

    Breadth-first: round ``k`` extends the pairs first found in round ``k - 1`` by
    one edge and keeps only pairs not seen before, so ``distance`` is the
    shortest path and cycles end the search. A category is never its own pair.
    """
    edges = _cut(
        hierarchy.select(
            F.col("parent_category_id").cast("long").alias("a"),
            F.col("child_category_id").cast("long").alias("d"),
        )
        .where(F.col("a") != F.col("d"))
        .distinct()
    )
    step = edges.select(F.col("a").alias("mid"), F.col("d").alias("next"))
    closure = edges.withColumn("distance", F.lit(1))
    frontier = closure
    level = 1
    while True:
        level += 1
        grown = (
            frontier.join(step, frontier["d"] == step["mid"])
            .select("a", F.col("next").alias("d"))
            .where(F.col("a") != F.col("d"))
            .distinct()
            .join(closure.select("a", "d"), ["a", "d"], "left_anti")
            .withColumn("distance", F.lit(level))
        )
        grown = _cut(grown)
        if grown.isEmpty():
            break
        closure = closure.unionByName(grown)
        frontier = grown
    return closure.select(
        F.col("a").alias("ancestor_category_id"),
        F.col("d").alias("descendant_category_id"),
        F.col("distance").cast("int").alias("distance"),
    )


def category_depth(categories: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Each category's root and depth (a root has depth 1).

    Walks down from the roots one level per round. A category whose parent
    chain never reaches a root (a cycle, or a parent that is not a category)
    is never reached and gets NULL.
    """
    cats = categories.select(F.col("category_id").cast("long").alias("category_id")).distinct()
    edges = hierarchy.select(
        F.col("parent_category_id").cast("long").alias("p"),
        F.col("child_category_id").cast("long").alias("category_id"),
    ).distinct()
    roots = cats.join(edges.select("category_id"), "category_id", "left_anti")
    frontier = _cut(roots.select("category_id", F.col("category_id").alias("root"), F.lit(1).alias("depth")))
    reached = frontier
    while True:
        grown = (
            frontier.select(F.col("category_id").alias("p"), "root", "depth")
            .join(edges, "p")
            .join(cats, "category_id", "left_semi")
            .join(reached.select("category_id"), "category_id", "left_anti")
            .select("category_id", "root", (F.col("depth") + 1).alias("depth"))
        )
        grown = _cut(grown)
        if grown.isEmpty():
            break
        reached = reached.unionByName(grown)
        frontier = grown
    return cats.join(reached, "category_id", "left").select(
        "category_id",
        F.col("root").alias("root_category_id"),
        F.col("depth").cast("int").alias("depth"),
    )


def category_subtree_totals(
    categories: DataFrame,
    hierarchy: DataFrame,
    product_category: DataFrame,
    reviews: DataFrame,
    min_rating: int = 3,
    closure: DataFrame | None = None,
) -> DataFrame:
    """Per category: helpful totals over reviews of products anywhere in its subtree.

    Each review counts once per category however many subtree members hold its
    product: reviews are summed per product, products are deduplicated per
    (category, product), and only then joined. Root categories are members of
    almost every product, so the (category, member) table, bounded by the
    taxonomy, is broadcast after a size check. Products are dealt to more tasks
    the more memberships there are, so that no task has to hold many.
    """
    clo = closure if closure is not None else category_ancestor_closure(hierarchy)
    cats = categories.select(F.col("category_id").cast("long").alias("category_id")).distinct()
    subtree = clo.select(
        F.col("ancestor_category_id").alias("category_id"),
        F.col("descendant_category_id").alias("member_id"),
    ).join(cats, "category_id", "left_semi").unionByName(
        cats.select("category_id", F.col("category_id").alias("member_id"))
    )
    tasks = product_category.count() // MEMBERSHIPS_PER_TASK + 1
    members = product_category.select(
        "product_asin", F.col("category_id").cast("long").alias("member_id")
    ).repartition(tasks, "product_asin")
    in_subtree = (
        members.join(broadcast_if_small(subtree), "member_id").select("category_id", "product_asin").distinct()
    )
    per_product = (
        reviews.where(F.col("rating") >= min_rating)
        .groupBy("product_asin")
        .agg(F.sum("helpful").alias("_h"), F.count(F.lit(1)).alias("_n"))
    )
    totals = (
        in_subtree.join(per_product, "product_asin")
        .groupBy("category_id")
        .agg(F.sum("_h").cast("long").alias("total_helpful"), F.sum("_n").cast("long").alias("total_reviews"))
    )
    return totals.select(
        "category_id",
        "total_helpful",
        "total_reviews",
        rounded_mean(F.col("total_helpful"), F.col("total_reviews")).alias("avg_helpful"),
    )


def _undirected(edges: DataFrame, distinct: bool = True) -> DataFrame:
    """Undirected edges as (``lo``, ``hi``), self-loops dropped, by default distinct."""
    out = edges.select(F.least("u", "v").alias("lo"), F.greatest("u", "v").alias("hi")).where(
        F.col("lo") != F.col("hi")
    )
    return out.distinct() if distinct else out


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )


def _large_star(e: DataFrame, hubs: list) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour-or-self.

    Repeated edges are left for the small-star step that always follows.
    """
    both = _both_ways(e)
    m = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    out = salted_join(larger, m, "u", "v", hubs).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _undirected(out, distinct=False)


def _small_star(e: DataFrame, hubs: list) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them.

    Every edge is re-emitted by its larger end, so the new edge set replaces
    the old one entirely.
    """
    both = _both_ways(e)
    smaller = both.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = salted_join(smaller, m, "u", "v", hubs).select(F.col("v").alias("u"), F.col("m").alias("v"))
    hub = m.select("u", F.col("m").alias("v"))
    return _undirected(spokes.unionByName(hub))


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Equal edge sets: the same count and no edge of ``b`` missing from ``a``."""
    return a.count() == b.count() and b.join(a, ["lo", "hi"], "left_anti").isEmpty()


def similar_product_components(related: DataFrame) -> DataFrame:
    """Connected components of the undirected similar-product graph.

    Alternates the large-star and small-star rounds of Kiveris et al.
    (Connected Components in MapReduce and Beyond, 2014) until the edge set is
    a set of stars around each component's smallest ASIN. Every ASIN in either
    column appears, with ``component_id`` (smallest ASIN of its component) and
    ``component_size``. Hub ASINs (many links) are salted in the star joins,
    and so is a giant component when sizes are attached.
    """
    ends = related.select(F.explode(F.array("product1_asin", "product2_asin")).alias("asin"))
    nodes = ends.distinct()
    hubs = hot_keys(ends, "asin")
    e = _cut_large(_undirected(related.select(F.col("product1_asin").alias("u"), F.col("product2_asin").alias("v"))))
    while True:
        after = _cut_large(_small_star(_large_star(e, hubs), hubs))
        if _same_edges(e, after):
            break
        e = after
    label = _both_ways(e).groupBy("u").agg(F.min("v").alias("m"))
    comp = nodes.join(label.withColumnRenamed("u", "asin"), "asin", "left").select(
        "asin", F.least(F.col("asin"), F.coalesce(F.col("m"), F.col("asin"))).alias("component_id")
    )
    comp = _cut_large(comp)
    sizes = _cut_large(comp.groupBy("component_id").agg(F.count(F.lit(1)).cast("long").alias("component_size")))
    total = comp.count()
    giants = [
        r[0]
        for r in sizes.where(F.col("component_size") >= max(1, int(total * HOT_SHARE)))
        .select("component_id")
        .limit(int(1 / HOT_SHARE) + 1)
        .collect()
    ]
    return salted_join(comp, sizes, "component_id", "asin", giants).select(
        "asin", "component_id", "component_size"
    )


CATEGORY_ANCESTOR_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT parent_category_id AS a, child_category_id AS d FROM category_hierarchy
  WHERE parent_category_id <> child_category_id),
walk(a, d, dist) AS (
  SELECT a, d, 1 FROM e
  UNION SELECT w.a, e.d, w.dist + 1 FROM walk w JOIN e ON e.a = w.d
  WHERE w.dist < (SELECT count(*) FROM e))
SELECT a AS ancestor_category_id, d AS descendant_category_id, CAST(min(dist) AS INTEGER) AS distance
FROM walk WHERE a <> d GROUP BY a, d
"""

CATEGORY_DEPTH_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT parent_category_id AS p, child_category_id AS c FROM category_hierarchy),
walk(category_id, root, depth) AS (
  SELECT category_id, category_id, 1 FROM categories
  WHERE category_id NOT IN (SELECT c FROM e)
  UNION ALL SELECT e.c, w.root, w.depth + 1 FROM walk w JOIN e ON e.p = w.category_id
  JOIN categories k ON k.category_id = e.c)
SELECT k.category_id, w.root AS root_category_id, CAST(w.depth AS INTEGER) AS depth
FROM categories k LEFT JOIN walk w ON w.category_id = k.category_id
"""

CATEGORY_SUBTREE_TOTALS_SQL = (
    """
WITH RECURSIVE e AS (
  SELECT DISTINCT parent_category_id AS a, child_category_id AS d FROM category_hierarchy
  WHERE parent_category_id <> child_category_id),
walk(a, d, dist) AS (
  SELECT a, d, 1 FROM e
  UNION SELECT w.a, e.d, w.dist + 1 FROM walk w JOIN e ON e.a = w.d
  WHERE w.dist < (SELECT count(*) FROM e)),
sub AS (SELECT DISTINCT a AS category_id, d AS member_id FROM walk
        WHERE a IN (SELECT category_id FROM categories)
        UNION SELECT category_id, category_id FROM categories),
rv AS (SELECT DISTINCT s.category_id, r.review_id, r.helpful
       FROM sub s JOIN product_category pc ON pc.category_id = s.member_id
       JOIN reviews r ON r.product_asin = pc.product_asin WHERE r.rating >= 3)
SELECT category_id, CAST(sum(helpful) AS BIGINT) AS total_helpful, CAST(count(*) AS BIGINT) AS total_reviews,
       CAST(((200 * sum(helpful) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(20,2)) AS avg_helpful
FROM rv GROUP BY category_id
"""
)
