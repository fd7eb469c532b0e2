"""The load job: dump lines to six checked, stored catalog tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.extract import ParsedDump
from shelfwise.operators.normalize import (
    build_categories,
    build_category_hierarchy,
    build_product_category,
    build_products,
    build_related_products,
    build_reviews,
    valid_records,
)
from shelfwise.operators.quality import check_constraints, values_too_large
from shelfwise.sinks.files import publish_catalog
from shelfwise.session import materialize, temporary_tables
from shelfwise.sources.catalog import table_counts


class LoadRejected(RuntimeError):
    """The dump broke at least one load rule; nothing was written."""


def normalised_tables(p: ParsedDump, categories: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six catalog tables derived from a parsed dump, in the stored schema."""
    cats = categories if categories is not None else materialize(build_categories(p), "categories")
    return {
        "products": build_products(p).withColumn("source_id", F.col("source_id").cast("long")),
        "reviews": build_reviews(p),
        "categories": cats.select(
            F.col("category_id").cast("long"),
            F.col("category_source_id").cast("long"),
            "category_name",
        ),
        "category_hierarchy": build_category_hierarchy(p, cats).select(
            F.col("parent_category_id").cast("long"), F.col("child_category_id").cast("long")
        ),
        "related_products": build_related_products(p),
        "product_category": build_product_category(p, cats).withColumn(
            "category_id", F.col("category_id").cast("long")
        ),
    }


def violations(p: ParsedDump) -> list[tuple[str, str, int]]:
    """The positive rule counts of a parsed dump (empty when it may be loaded)."""
    rows = check_constraints(p).unionByName(values_too_large(p)).where(F.col("n_violations") > 0).collect()
    return [(r["table_name"], r["rule"], int(r["n_violations"])) for r in rows]


def ingest(spark: SparkSession, dump_lines: DataFrame, folder: str) -> DataFrame:
    """Check the whole dump, then replace the six tables under ``folder``.

    The dump is classified and numbered once, checkpointed to the shared
    checkpoint folder, and read from there by every derived table. The checks
    run alongside the category numbering, and the summary alongside the
    writes, as concurrent Spark jobs; nothing is written before the checks
    pass.
    Any rule violation raises :class:`LoadRejected` before a file is written.
    Otherwise the six tables are published as a new complete version of the
    catalog, replacing the earlier one for every reader at once; a load that
    stopped halfway left no complete version, and the same input always gives
    the same tables.
    The load summary (categories found, valid product records, related pairs)
    is stored with the tables; :func:`shelfwise.sources.catalog.stored_load_summary` reads it.
    Returns (``table_name``, ``n_rows``) read back from storage. The load's intermediate tables
    are deleted when it ends, also when it fails.
    """
    with temporary_tables(spark):
        p = ParsedDump(dump_lines).checkpoint().materialize()
        with ThreadPoolExecutor(max_workers=2) as pool:
            # Each thread knows the open block, so that its tables go as well.
            checked = pool.submit(copy_context().run, violations, p)
            numbered = pool.submit(copy_context().run, lambda: materialize(build_categories(p), "categories"))
            bad, cats = checked.result(), numbered.result()
        if bad:
            detail = ", ".join(f"{t}.{r}={n}" for t, r, n in bad)
            raise LoadRejected(f"dump rejected, nothing written: {detail}")

        def summary(counts: dict[str, int]) -> DataFrame:
            found = {"categories_found": p.first_seen.count(), "valid_product_records": valid_records(p).count()}
            return spark.createDataFrame([*found.items(), ("related_pairs", counts["related_products"])], "metric string, value bigint")

        return table_counts(spark, publish_catalog(spark, normalised_tables(p, cats), folder, summarize=summary))
