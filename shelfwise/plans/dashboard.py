"""The dashboards: per-product reports for one identifier, and the global reports."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import reports as R
from shelfwise.operators.lookup import resolve_product
from shelfwise.sinks.files import export_csv
from shelfwise.sources.catalog import Catalog

GLOBAL_REPORTS = (
    "top_sellers_by_group",
    "top_products_by_helpfulness",
    "top_categories_by_helpfulness",
    "top_reviewers_by_group",
)
PRODUCT_REPORTS = (
    "helpful_reviews_high",
    "helpful_reviews_low",
    "better_selling_similar",
    "daily_rating_trend",
)


def global_reports(cat: Catalog) -> dict[str, DataFrame]:
    """The four catalog-wide reports with their default parameters, as lazy plans."""
    return {
        "top_sellers_by_group": R.top_sellers_by_group(cat.products),
        "top_products_by_helpfulness": R.top_products_by_helpfulness(cat.products, cat.reviews),
        "top_categories_by_helpfulness": R.top_categories_by_helpfulness(
            cat.categories, cat.category_hierarchy, cat.product_category, cat.reviews
        ),
        "top_reviewers_by_group": R.top_reviewers_by_group(cat.products, cat.reviews),
    }


def product_reports(cat: Catalog, asin: str) -> dict[str, DataFrame]:
    """The four per-product reports for one ASIN, as lazy plans."""
    return {
        "helpful_reviews_high": R.helpful_reviews(cat.reviews, asin, rating_desc=True),
        "helpful_reviews_low": R.helpful_reviews(cat.reviews, asin, rating_desc=False),
        "better_selling_similar": R.better_selling_similar(cat.products, cat.related_products, asin),
        "daily_rating_trend": R.daily_rating_trend(cat.reviews, asin),
    }


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "report_name string, n_rows bigint")


def run_reports(
    reports: dict[str, DataFrame], out: str | None = None, file_suffix: Callable[[str], str] | None = None
) -> list[tuple[str, int, bool]]:
    """Count (and with ``out`` set, export) each report.

    The reports are independent, so they run as concurrent Spark jobs; rows
    come back in the order of ``reports`` and any failure raises.
    """

    def one(name: str) -> tuple[str, int, bool]:
        df = reports[name]
        if out is None:
            return name, df.count(), False
        n, written = export_csv(df, out, file_suffix(name) if file_suffix else name)
        return name, n, written

    with ThreadPoolExecutor(max_workers=max(1, len(reports))) as pool:
        futures = [pool.submit(one, name) for name in reports]
        return [f.result() for f in futures]


def global_dashboard(spark: SparkSession, cat: Catalog, out: str | None = None) -> DataFrame:
    """(``report_name``, ``n_rows``) for the four global reports over the whole catalog."""
    rows = run_reports(global_reports(cat), out)
    return _summary(spark, [(n, c) for n, c, _ in rows])


def export_reports(spark: SparkSession, cat: Catalog, out: str) -> DataFrame:
    """Export each global report as one CSV file; (``report_name``, ``n_rows``, ``written``)."""
    rows = run_reports(global_reports(cat), out)
    return spark.createDataFrame(rows, "report_name string, n_rows bigint, written boolean")


def product_dashboard(
    spark: SparkSession,
    cat: Catalog,
    asin: str | None = None,
    source_id: int | None = None,
    title: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Resolve one identifier, run the per-product reports if found, always the global ones.

    Per-product CSV file names carry the ASIN. Returns (``report_name``, ``n_rows``).
    """
    resolved = resolve_product(cat.products, asin=asin, source_id=source_id, title=title).limit(2).collect()
    reports: dict[str, DataFrame] = {}
    found = len(resolved) == 1 and resolved[0]["status"] == "found"
    if found:
        reports.update(product_reports(cat, resolved[0]["asin"]))
    reports.update(global_reports(cat))
    target = resolved[0]["asin"] if found else None
    rows = run_reports(
        reports, out, lambda n: f"{n}_{target}" if (target and n in PRODUCT_REPORTS) else n
    )
    return _summary(spark, [(n, c) for n, c, _ in rows])
