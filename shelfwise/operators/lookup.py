"""Product lookup by ASIN, dump id or title text, and resolution to one product."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RESOLVE_SCHEMA = StructType(
    [
        StructField("status", StringType(), False),
        StructField("asin", StringType(), True),
        StructField("title", StringType(), True),
    ]
)


def find_by_asin(products: DataFrame, asin: str) -> DataFrame:
    """Products whose ASIN equals ``asin`` exactly (case and spaces count)."""
    return products.where(F.col("asin") == F.lit(asin)).select("asin", "title")


def find_by_source_id(products: DataFrame, source_id: int) -> DataFrame:
    """Products loaded from the dump record with this ``Id:`` (0 is a valid id)."""
    return products.where(F.col("source_id") == F.lit(int(source_id))).select("asin", "title")


def title_pattern(text: str) -> str:
    """The LIKE pattern for a title search: ``%text%`` with SQL escapes kept.

    ``%`` and ``_`` stay wildcards, a backslash makes the next character
    literal, and a backslash before an ordinary character is dropped (Spark
    accepts an escape only before ``%``, ``_`` or another backslash).
    """
    pattern = "%" + text + "%"
    return re.sub(r"\\(.)", lambda m: m.group(0) if m.group(1) in "%_\\" else m.group(1), pattern, flags=re.S)


def find_by_title(products: DataFrame, text: str) -> DataFrame:
    """Products whose title contains ``text``, ignoring case, with LIKE wildcards."""
    # Lower-casing writes a sigma at the end of a word as another letter than elsewhere.
    pattern = title_pattern(text).lower().replace("ς", "σ")
    return products.where(F.translate(F.lower(F.col("title")), "ς", "σ").like(pattern)).select("asin", "title")


def resolve_product(
    products: DataFrame,
    asin: str | None = None,
    source_id: int | None = None,
    title: str | None = None,
) -> DataFrame:
    """Resolve exactly one identifier to ``found``, ``not_found`` or ``ambiguous``.

    One match gives one ``found`` row; none gives one ``not_found`` row with
    NULLs; two or more give one ``ambiguous`` row per candidate, even when one
    title equals the text exactly. Only the match count reaches the driver.
    """
    given = [x is not None for x in (asin, source_id, title)]
    if sum(given) != 1:
        raise ValueError("resolve_product takes exactly one of asin, source_id or title")
    if asin is not None:
        matches = find_by_asin(products, asin)
    elif source_id is not None:
        matches = find_by_source_id(products, source_id)
    else:
        matches = find_by_title(products, title)
    n = matches.limit(2).count()
    if n == 0:
        spark = products.sparkSession
        return spark.createDataFrame([("not_found", None, None)], RESOLVE_SCHEMA)
    status = "found" if n == 1 else "ambiguous"
    return matches.select(F.lit(status).alias("status"), "asin", "title")


FIND_BY_ASIN_SQL = "SELECT asin, title FROM products WHERE asin = {asin}"
FIND_BY_SOURCE_ID_SQL = "SELECT asin, title FROM products WHERE source_id = {source_id}"
FIND_BY_TITLE_SQL = (
    "SELECT asin, title FROM products WHERE lower(title) LIKE lower({pattern}) ESCAPE '\\'"
)
