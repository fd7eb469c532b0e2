"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``dump_lines.parquet`` (the raw dump as a line table) and the
six stored catalog tables (``products.parquet`` and so on). Parameterised
reports use their documented defaults: the most reviewed product for
per-product reports, the most linked product for similar-product reports, the
title text ``"sol"`` for title search. Jobs that write get a fresh folder under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import approx as A
from shelfwise.operators import documents as D
from shelfwise.operators import extract as X
from shelfwise.operators import graph as G
from shelfwise.operators import lookup as L
from shelfwise.operators import normalize as N
from shelfwise.operators import patterns as P
from shelfwise.operators import quality as Q
from shelfwise.operators import ranking as K
from shelfwise.operators import recommend as M
from shelfwise.operators import reports as R
from shelfwise.plans import dashboard as B
from shelfwise.plans.ingest import ingest
from shelfwise.session import new_work_dir
from shelfwise.sinks.files import publish_catalog, write_json_lines
from shelfwise.sources.catalog import load_catalog, load_stored_catalog as _load_stored, table_counts
from shelfwise.sources.dump import read_dump_lines
from shelfwise.streaming import ingest as S

DEFAULT_TITLE_TEXT = "sol"


def dump(spark: SparkSession, data_dir: str) -> X.ParsedDump:
    """The folder's dump, classified and numbered once into the checkpoint folder."""
    return X.ParsedDump(read_dump_lines(spark, f"{data_dir.rstrip('/')}/dump_lines.parquet")).checkpoint()


# Extraction ------------------------------------------------------------------


def read_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.read_dump_records(dump(spark, data_dir))


def extract_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_product_fields(dump(spark, data_dir))


def extract_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_similar(dump(spark, data_dir))


def extract_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_category_paths(dump(spark, data_dir))


def extract_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_review_summary(dump(spark, data_dir))


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_reviews(dump(spark, data_dir))


def read_catalog_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.read_catalog_nested(dump(spark, data_dir))


# Normalisation and checks ----------------------------------------------------


def valid_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.valid_products(dump(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.distinct_categories(dump(spark, data_dir))


def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_categories(dump(spark, data_dir))


def build_category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_category_hierarchy(dump(spark, data_dir))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_products(dump(spark, data_dir))


def product_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.product_change_log(dump(spark, data_dir))


def build_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_product_category(dump(spark, data_dir))


def build_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_reviews(dump(spark, data_dir))


def build_related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.build_related_products(dump(spark, data_dir))


def dropped_similar_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.dropped_similar_links(dump(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_constraints(dump(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.load_summary(dump(spark, data_dir))


# Load and storage ------------------------------------------------------------


def ingest_catalog_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's dump into a fresh catalog folder; row counts per table."""
    lines = read_dump_lines(spark, f"{data_dir.rstrip('/')}/dump_lines.parquet")
    return ingest(spark, lines, new_work_dir(spark, "catalog"))


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump, then run the global dashboard over the tables just written."""
    lines = read_dump_lines(spark, f"{data_dir.rstrip('/')}/dump_lines.parquet")
    folder = new_work_dir(spark, "catalog")
    ingest(spark, lines, folder)
    return B.global_dashboard(spark, load_catalog(spark, folder))


def ingest_text_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the folder's whole dump files, as they arrive, into a fresh catalog; one row per product."""
    folder = new_work_dir(spark, "text-catalog")
    files = f"{data_dir.rstrip('/')}/{{dump_files.parquet}}"  # a pattern, since a stream takes a single file only as a match
    S.ingest_available_text(spark, S.dump_file_stream(spark, files), folder)
    return S.product_overview(spark, folder)


def load_stored_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_stored(spark, data_dir)


def write_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six stored tables to a fresh folder and count them as read back."""
    cat = load_catalog(spark, data_dir)
    folder = new_work_dir(spark, "catalog-copy")
    publish_catalog(spark, cat.tables(), folder)
    counts = {name: df.count() for name, df in load_catalog(spark, folder).tables().items()}
    return table_counts(spark, counts)


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.export_reports(spark, load_catalog(spark, data_dir), new_work_dir(spark, "reports"))


def product_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return B.product_dashboard(spark, cat, asin=R.most_reviewed_asin(cat.reviews))


def global_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.global_dashboard(spark, load_catalog(spark, data_dir))


# Lookup ----------------------------------------------------------------------


def find_by_asin(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return L.find_by_asin(cat.products, R.most_reviewed_asin(cat.reviews))


def _most_reviewed_source_id(cat) -> int | None:
    asin = R.most_reviewed_asin(cat.reviews)
    row = cat.products.where(F.col("asin") == asin).select("source_id").first()
    return row[0] if row else None


def find_by_source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    sid = _most_reviewed_source_id(cat)
    return L.find_by_source_id(cat.products, sid if sid is not None else -1)


def find_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.find_by_title(load_catalog(spark, data_dir).products, DEFAULT_TITLE_TEXT)


def resolve_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.resolve_product(load_catalog(spark, data_dir).products, title=DEFAULT_TITLE_TEXT)


# Reports ---------------------------------------------------------------------


def helpful_reviews_high(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return R.helpful_reviews(cat.reviews, R.most_reviewed_asin(cat.reviews), rating_desc=True)


def helpful_reviews_low(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return R.helpful_reviews(cat.reviews, R.most_reviewed_asin(cat.reviews), rating_desc=False)


def helpful_reviews_high_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.helpful_reviews_all(load_catalog(spark, data_dir).reviews, rating_desc=True)


def helpful_reviews_low_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.helpful_reviews_all(load_catalog(spark, data_dir).reviews, rating_desc=False)


def better_selling_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    asin = R.most_linked_asin(cat.related_products)
    return R.better_selling_similar(cat.products, cat.related_products, asin)


def better_selling_similar_all(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return R.better_selling_similar_all(cat.products, cat.related_products)


def daily_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return R.daily_rating_trend(cat.reviews, R.most_reviewed_asin(cat.reviews))


def daily_rating_trend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_rating_trend_all(load_catalog(spark, data_dir).reviews)


def top_sellers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_sellers_by_group(load_catalog(spark, data_dir).products)


def top_products_by_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return R.top_products_by_helpfulness(cat.products, cat.reviews)


def category_direct_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return R.category_direct_totals(cat.product_category, cat.reviews)


def category_child_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    direct = R.category_direct_totals(cat.product_category, cat.reviews)
    return R.category_child_totals(direct, cat.category_hierarchy)


def top_categories_by_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return R.top_categories_by_helpfulness(
        cat.categories, cat.category_hierarchy, cat.product_category, cat.reviews
    )


def top_reviewers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return R.top_reviewers_by_group(cat.products, cat.reviews)


# Graph -----------------------------------------------------------------------


def category_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.category_ancestor_closure(load_catalog(spark, data_dir).category_hierarchy)


def category_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return G.category_depth(cat.categories, cat.category_hierarchy)


def category_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return G.category_subtree_totals(
        cat.categories, cat.category_hierarchy, cat.product_category, cat.reviews
    )


def similar_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.similar_product_components(load_catalog(spark, data_dir).related_products)


def co_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.co_purchase_rank(dump(spark, data_dir))


def similar_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.similar_product_clusters(load_catalog(spark, data_dir).related_products)


# Patterns over all reviews -----------------------------------------------------


def review_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return P.review_totals_cube(cat.products, cat.reviews)


def co_reviewing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.co_reviewing_customers(load_catalog(spark, data_dir).reviews)


def products_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.products_liked_together(spark.read.parquet(f"{data_dir.rstrip('/')}/ratings.parquet"))


# Documents ---------------------------------------------------------------------


def product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's document, written as JSON lines to a fresh folder and read back."""
    return write_json_lines(D.product_documents(load_catalog(spark, data_dir)), new_work_dir(spark, "documents"))


# Recommendations ---------------------------------------------------------------


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.recommend_products(spark.read.parquet(f"{data_dir.rstrip('/')}/ratings.parquet"))


# Approximate per-group statistics ---------------------------------------------


def approx_distinct_reviewers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return A.approx_distinct_reviewers_by_group(cat.products, cat.reviews)


def approx_helpful_quantiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return A.approx_helpful_quantiles_by_group(cat.products, cat.reviews)


def approx_top_reviewers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = load_catalog(spark, data_dir)
    return A.approx_top_reviewers_by_group(cat.products, cat.reviews)
