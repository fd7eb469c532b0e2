"""Reading the stored catalog tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import CATALOG_TABLES
from shelfwise.sinks.versioned import latest_complete

# The summary that a load stores beside its tables.
SUMMARY = "load_summary.parquet"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def current_folder(spark: SparkSession, folder: str) -> str:
    """The folder holding a catalog's live tables.

    A catalog written by :func:`shelfwise.sinks.files.publish_catalog` keeps
    versions; its newest complete one is live. Otherwise the tables lie in
    ``folder`` itself.
    """
    return latest_complete(spark, folder) or folder


def read_table(spark: SparkSession, folder: str, name: str, resolved: bool = False) -> DataFrame:
    """Read one catalog table, checking its columns against the declared schema.

    A missing column or one of another type fails the job. Extra columns are
    dropped; values are not changed.
    """
    declared = CATALOG_TABLES[name]
    where = folder if resolved else current_folder(spark, folder)
    df = spark.read.parquet(table_path(where, name))
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in found:
            raise ValueError(f"table {name} lacks column {field.name}")
        if found[field.name] != field.dataType:
            raise ValueError(
                f"table {name} column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[F.col(f.name) for f in declared.fields])


def _table(name: str) -> property:
    def get(self: Catalog) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._folder, name, resolved=True)
        return self._tables[name]

    return property(get, doc=f"The ``{name}`` table, read and checked on first use.")


class Catalog:
    """The six catalog tables of one folder (its live version), read lazily.

    A job that needs one table reads and checks only that table.
    """

    products = _table("products")
    reviews = _table("reviews")
    categories = _table("categories")
    category_hierarchy = _table("category_hierarchy")
    related_products = _table("related_products")
    product_category = _table("product_category")

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._tables: dict[str, DataFrame] = {}

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CATALOG_TABLES}


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """The six tables of a stored catalog with declared schemas, each read on first use.

    The live version is resolved once, so the six tables always match.
    """
    return Catalog(spark, current_folder(spark, folder))


def stored_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """(``metric``, ``value``) of the load that wrote the catalog's live tables: categories, product records and links found."""
    return spark.read.parquet(f"{current_folder(spark, folder)}/{SUMMARY}")


def table_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """(``table_name``, ``n_rows``) from already computed counts."""
    return spark.createDataFrame(
        [(k, int(v)) for k, v in counts.items()], "table_name string, n_rows bigint"
    )


def load_stored_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read all six tables with their declared schemas; one row per table with its row count.

    The counts are computed as one distributed union of per-table aggregates.
    """
    cat = load_catalog(spark, folder)
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name, df in cat.tables().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
