"""Normalisation: from the parsed dump to the six catalog tables.

Repeated ASINs are upserted (first id, last attributes); reviews, memberships
and links accumulate over every valid copy. Surrogate ids follow file order and
are assigned by block-wise numbering, never by a window over a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import text as T
from shelfwise.operators.extract import ParsedDump, as_parsed, review_rows
from shelfwise.plans.joins import broadcast_if_small, hot_keys, salted_join
from shelfwise.plans.ordered import dense_number, exclusive_prefix_sum
from shelfwise.session import materialize
from shelfwise.sources import dump as D


def valid_records(p: ParsedDump) -> DataFrame:
    """Record-table rows that can become products (non-empty ASIN and title)."""
    return p.records.where(D.is_valid_record())


def valid_products(dump: DataFrame | ParsedDump) -> DataFrame:
    """One row per valid record: ``record_seq``, ``source_id``, ``asin``, ``title``."""
    p = as_parsed(dump)
    return valid_records(p).select(
        "record_seq", D.checked_source_id(F.col("id_text")).alias("source_id"), "asin", "title"
    )


def category_first_seen(dump: DataFrame | ParsedDump) -> DataFrame:
    """Every category id in the dump with its first name, parent and position.

    See :func:`shelfwise.sources.dump.first_seen_categories`.
    """
    return as_parsed(dump).first_seen


def distinct_categories(dump: DataFrame | ParsedDump) -> DataFrame:
    """One row per category id seen anywhere: ``source_id``, first ``name`` and parent."""
    return category_first_seen(dump).select("source_id", "name", "parent_source_id")


def build_categories(dump: DataFrame | ParsedDump) -> DataFrame:
    """Named categories numbered 1..N in first-seen order.

    Blank names are dropped. Columns ``category_id``, ``category_source_id``,
    ``category_name``.
    """
    named = category_first_seen(dump).where(F.length("name") > 0)
    numbered = dense_number(named, ["line_no", "depth"], "category_id", group_col="file_name")
    return numbered.select(
        F.col("category_id").cast("int").alias("category_id"),
        F.col("source_id").alias("category_source_id"),
        F.col("name").alias("category_name"),
    )


def build_category_hierarchy(
    dump: DataFrame | ParsedDump, categories: DataFrame | None = None
) -> DataFrame:
    """Parent-child edges re-keyed to surrogate ids.

    A first-seen parent that is missing, 0, unnamed or the node itself gives no
    edge, so the child is a root.
    """
    p = as_parsed(dump)
    cats = categories if categories is not None else build_categories(p)
    ids = broadcast_if_small(cats.select("category_source_id", "category_id"))
    edges = category_first_seen(p).where(
        F.col("parent_source_id").isNotNull() & (F.col("parent_source_id") != 0)
    )
    child = ids.select(
        F.col("category_source_id").alias("source_id"), F.col("category_id").alias("child_category_id")
    )
    parent = ids.select(
        F.col("category_source_id").alias("parent_source_id"),
        F.col("category_id").alias("parent_category_id"),
    )
    return (
        edges.join(child, "source_id")
        .join(parent, "parent_source_id")
        .where(F.col("parent_category_id") != F.col("child_category_id"))
        .select("parent_category_id", "child_category_id")
        .distinct()
    )


PRODUCT_COLUMNS = [
    "title",
    "group_name",
    "salesrank",
    "total_reviews",
    "downloaded_reviews",
    "average_rating",
    "similar_products_count",
    "categories_count",
]


def _product_versions(p: ParsedDump, strict: bool) -> DataFrame:
    """Every valid record with the stored columns of its product."""
    source_id = D.checked_source_id if strict else D.source_id_value
    average = D.average_value if strict else D.average_value_or_null
    return valid_records(p).select(
        "record_seq",
        "asin",
        source_id(F.col("id_text")).alias("source_id"),
        "title",
        "group_name",
        D.salesrank_value(F.col("salesrank_text")).alias("salesrank"),
        F.coalesce(T.digits_to_int(F.col("total_text")), F.lit(0)).alias("total_reviews"),
        F.coalesce(T.digits_to_int(F.col("downloaded_text")), F.lit(0)).alias("downloaded_reviews"),
        average(F.col("avg_text")).alias("average_rating"),
        F.coalesce(T.digits_to_int(F.col("similar_count_text")), F.lit(0)).alias(
            "similar_products_count"
        ),
        "categories_count",
    )


def product_change_log(dump: DataFrame | ParsedDump) -> DataFrame:
    """What each later record of a product changed, which the load's upsert doesn't keep.

    One row per valid record and attribute that differs from the previous valid record of the same ASIN:
    ``asin``, ``record_seq``, ``previous_record_seq``, ``attribute``, ``old_value`` and ``new_value`` as text. NULL
    equals only NULL.
    """
    versions = _product_versions(as_parsed(dump), strict=True)
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in PRODUCT_COLUMNS])
    in_order = Window.partitionBy("asin").orderBy("record_seq")
    pairs = versions.select("asin", "record_seq", values.alias("new")).select(
        "*", F.lag("record_seq").over(in_order).alias("previous_record_seq"), F.lag("new").over(in_order).alias("old")
    )
    changes = F.array(
        *[F.struct(F.lit(c).alias("attribute"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value")) for c in PRODUCT_COLUMNS]
    )
    return (
        pairs.where(F.col("previous_record_seq").isNotNull())
        .select("asin", "record_seq", "previous_record_seq", F.inline(changes))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def build_products(dump: DataFrame | ParsedDump, strict: bool = True) -> DataFrame:
    """One product per distinct ASIN: the first valid record's id, the last one's fields.

    With ``strict`` a non-integer id or malformed average fails the job; without
    it such values are NULL, for the checks that count them.
    """
    p = as_parsed(dump)
    v = _product_versions(p, strict)
    agg = v.groupBy("asin").agg(
        F.min(F.struct("record_seq", "source_id")).alias("first"),
        F.max(F.struct("record_seq", *PRODUCT_COLUMNS)).alias("last"),
    )
    return agg.select(
        F.col("first.source_id").alias("source_id"),
        "asin",
        *[F.col("last." + c).alias(c) for c in PRODUCT_COLUMNS],
    )


def review_offsets(p: ParsedDump) -> DataFrame:
    """Valid records with ``review_offset``: valid review lines in earlier records."""
    v = p.records.withColumn("_valid", D.is_valid_record())
    return exclusive_prefix_sum(
        v,
        "record_seq",
        F.when(F.col("_valid"), F.col("n_review_lines")).otherwise(F.lit(0)),
        "review_offset",
    ).where(F.col("_valid"))


def build_reviews(dump: DataFrame | ParsedDump) -> DataFrame:
    """Reviews of valid records, numbered 1..N in file order; repeats kept."""
    p = as_parsed(dump)
    rows = review_rows(p, review_offsets(p), "asin", "review_offset")
    return rows.select(
        (F.col("review_offset") + F.col("pos")).cast("long").alias("review_id"),
        F.col("asin").alias("product_asin"),
        "customer_id",
        T.digits_to_int(F.col("rating_text")).try_cast("smallint").alias("rating"),
        "review_date",
        T.digits_to_int(F.col("votes_text")).alias("votes"),
        T.digits_to_int(F.col("helpful_text")).alias("helpful"),
    )


def build_product_category(
    dump: DataFrame | ParsedDump, categories: DataFrame | None = None
) -> DataFrame:
    """Each product linked once to every named node on its valid records' path lines."""
    p = as_parsed(dump)
    cats = categories if categories is not None else build_categories(p)
    lines = p.tagged.where((F.col("kind") == D.PATH) & F.col("record_seq").isNotNull())
    nodes = D.path_nodes(lines, ["record_seq", "block"]).select("record_seq", "block", "source_id")
    owned = D.attach(nodes, valid_records(p), "asin").select("asin", "source_id").distinct()
    ids = broadcast_if_small(
        cats.select(F.col("category_source_id").alias("source_id"), "category_id")
    )
    return (
        owned.join(ids, "source_id")
        .select(F.col("asin").alias("product_asin"), "category_id")
        .distinct()
    )


def similar_entries(p: ParsedDump) -> DataFrame:
    """(``product_asin``, ``similar_asin``) for every final-list entry of valid records."""
    return valid_records(p).select(
        F.col("asin").alias("product_asin"), F.explode("similar").alias("similar_asin")
    )


def valid_asins(p: ParsedDump) -> DataFrame:
    return valid_records(p).select("asin").distinct()


def build_related_products(dump: DataFrame | ParsedDump) -> DataFrame:
    """Undirected similar-product links whose both ends are valid products.

    Pairs are ordered (``product1_asin`` < ``product2_asin``) and deduplicated
    before the membership check, so each distinct pair is checked once; an
    ASIN in a large share of the pairs (a best seller) is spread over several
    join tasks.
    """
    p = as_parsed(dump)
    pairs = (
        similar_entries(p)
        .where(F.col("product_asin") != F.col("similar_asin"))
        .select(
            F.least("product_asin", "similar_asin").alias("product1_asin"),
            F.greatest("product_asin", "similar_asin").alias("product2_asin"),
        )
        .distinct()
    )
    pairs = materialize(pairs, "related-pairs")  # read three times below
    ok = valid_asins(p)
    ends = pairs.select(F.explode(F.array("product1_asin", "product2_asin")).alias("asin"))
    hot = hot_keys(ends, "asin")
    first = salted_join(
        pairs, ok.withColumnRenamed("asin", "product1_asin"), "product1_asin", "product2_asin", hot, how="left_semi"
    )
    both = salted_join(
        first, ok.withColumnRenamed("asin", "product2_asin"), "product2_asin", "product1_asin", hot, how="left_semi"
    )
    return both.select("product1_asin", "product2_asin")


def dropped_similar_links(dump: DataFrame | ParsedDump) -> DataFrame:
    """Similar-list entries the load drops: self-links and links to no valid product.

    Counts are pre-aggregated per (product, listed ASIN) before the anti-join.
    """
    p = as_parsed(dump)
    counted = similar_entries(p).groupBy("product_asin", "similar_asin").agg(
        F.count(F.lit(1)).alias("n_entries")
    )
    counted = materialize(counted, "similar-entries")  # read three times below
    own = counted.where(F.col("product_asin") == F.col("similar_asin")).withColumn(
        "reason", F.lit("self")
    )
    others = counted.where(F.col("product_asin") != F.col("similar_asin"))
    dangling = salted_join(
        others,
        valid_asins(p).withColumnRenamed("asin", "similar_asin"),
        "similar_asin",
        "product_asin",
        hot_keys(others, "similar_asin"),
        how="left_anti",
    ).withColumn("reason", F.lit("dangling"))
    return own.unionByName(dangling).select(
        "product_asin", "similar_asin", "reason", F.col("n_entries").cast("long")
    )
