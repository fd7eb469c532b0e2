"""Removing stored catalog writes that no reader needs any more, and customers' reviews from all of them.

Loads and streams store each catalog as a new version and delete nothing, so earlier versions and those of
stopped writes stay on disk. The functions here only ever delete versions that the same process
wrote. Versions of other processes are listed as not removed, for the storage's own tools.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import CATALOG_TABLES
from shelfwise.session import materialize, temporary_tables
from shelfwise.sinks import versioned as V
from shelfwise.sinks.files import publish_catalog
from shelfwise.sources.catalog import load_catalog, table_path


def _stored_rows(spark: SparkSession, version: str) -> int:
    """Rows of the tables of a version, as far as they were written."""
    found = [table_path(version, name) for name in CATALOG_TABLES]
    return sum(spark.read.schema("_any int").parquet(path).count() for path in found if V.exists(spark, path))


def catalog_retention(spark: SparkSession, folder: str, remove: bool = True, keep_hours: float = 0) -> DataFrame:
    """List, and with ``remove`` delete, every stored write of the catalog but the live one.

    The last committed write is live and stays as it is. One row for each other write: ``write_no`` (in the order in which the
    writes began), ``kind`` (``load`` or ``stream_batch``), ``state`` (``superseded`` if it was committed, else
    ``uncommitted``), ``n_rows`` over its tables, and ``removed``.

    Give ``keep_hours`` where other jobs may run: writes that began within that time stay, since
    an uncommitted one may still be running, and a superseded one may still be read.
    """
    live = V.latest_complete(spark, folder)
    rows = []
    for version in V.versions(spark, folder):
        if version.path == live:
            continue
        state = "superseded" if V.exists(spark, f"{version.path}/{V.COMPLETE}") else "uncommitted"
        n_rows = _stored_rows(spark, version.path)
        old = time.time() - version.started >= keep_hours * 3600
        removed = remove and old and V.made_here(version.path)
        if removed:
            V.remove_version(spark, version.path)
        rows.append((version.number, version.kind, state, n_rows, removed))
    return spark.createDataFrame(rows, "write_no int, kind string, state string, n_rows bigint, removed boolean")


def erase_customers(spark: SparkSession, folder: str, customers: DataFrame) -> DataFrame:
    """Delete all reviews of the given ``customer_id`` values from the catalog, so that no version holds them.

    The remaining reviews and the other five tables are stored as a new version, which becomes live at once. Then all
    other versions go. A stop on the way leaves either the old or the new version live, and running it again finishes the job, also
    if only the deletion of old versions is left. Raises if a version of another process remains, since it may hold erased rows.

    One row per product that lost reviews: ``product_asin``, ``n_erased`` and ``n_left``. Ids are compared exactly.
    """
    catalog = load_catalog(spark, folder)
    with temporary_tables(spark):
        gone = materialize(customers.select("customer_id").where("customer_id is not null").distinct(), "customers-to-erase")
        counted = catalog.reviews.join(gone.withColumn("gone", F.lit(True)), "customer_id", "left").groupBy("product_asin")
        counted = counted.agg(F.count("gone").alias("n_erased"), F.count_if(F.col("gone").isNull()).alias("n_left"))
        counted = materialize(counted.where("n_erased > 0"), "erased-reviews", result=True)
        if not counted.isEmpty():
            tables = catalog.tables()
            publish_catalog(spark, {**tables, "reviews": tables["reviews"].join(gone, "customer_id", "left_anti")}, folder)
    kept = catalog_retention(spark, folder).where("not removed").collect()
    if kept:
        raise PermissionError(f"erased reviews may remain in writes of other processes: {', '.join(str(r.write_no) for r in kept)}")
    return counted
