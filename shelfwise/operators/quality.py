"""Load checks and load summary.

Plain Parquet tables enforce no constraints, so the load counts every rule
violation first and refuses to write when any count is positive. Row rules are
aggregated per record before meeting the record table, so a record with very
many reviews adds one partial row per task, not one row per review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text as T
from shelfwise.operators.extract import ParsedDump, as_parsed
from shelfwise.operators.normalize import (
    build_products,
    build_related_products,
    category_first_seen,
    valid_records,
)
from shelfwise.sources import dump as D

# Longest ASIN and customer id the catalog schema accepts.
MAX_KEY_LENGTH = 20


def _exceeds_int(c: Column) -> Column:
    return F.coalesce(T.is_ascii_digits(c) & T.digits_exceed_int(c), F.lit(False))


def check_constraints(dump: DataFrame | ParsedDump) -> DataFrame:
    """One row per (``table_name``, ``rule``) with ``n_violations``, zeros included.

    Row rules count every valid record (or its review lines), even one a later
    copy of the ASIN replaces. Key rules look at the built products and at every
    opening and summary line of the dump.
    """
    p = as_parsed(dump)
    v = valid_records(p)

    product_rules = v.agg(
        F.count_if(F.col("group_name").isNull()).alias("group_name_null"),
        F.count_if(F.length("asin") > MAX_KEY_LENGTH).alias("asin_too_long"),
        F.count_if(
            _exceeds_int(F.col("salesrank_text"))
            | _exceeds_int(F.col("total_text"))
            | _exceeds_int(F.col("downloaded_text"))
            | _exceeds_int(F.col("similar_count_text"))
            | (D.id_is_integer(F.col("id_text")) & D.source_id_value(F.col("id_text")).isNull())
        ).alias("value_out_of_range"),
    )

    rating_ok = F.regexp_replace(F.col("rating_text"), "^0+", "").isin("1", "2", "3", "4", "5")
    per_record = (
        D.review_lines(p.tagged)
        .groupBy("record_seq")
        .agg(
            F.count_if(F.col("review_date").isNull()).alias("review_date_null"),
            F.count_if(~rating_ok).alias("rating_out_of_range"),
            F.count_if(F.length("customer_id") > MAX_KEY_LENGTH).alias("customer_id_too_long"),
            F.count_if(_exceeds_int(F.col("votes_text")) | _exceeds_int(F.col("helpful_text"))).alias(
                "value_out_of_range"
            ),
        )
    )
    review_names = ["review_date_null", "rating_out_of_range", "customer_id_too_long", "value_out_of_range"]
    review_rules = per_record.join(v.select("record_seq"), "record_seq").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in review_names]
    )

    repeated = (
        build_products(p, strict=False)
        .where(F.col("source_id").isNotNull())
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("source_id_repeated"))
    )
    dump_rules = p.records.agg(
        F.count_if(~D.id_is_integer(F.col("id_text"))).alias("id_not_integer"),
        F.coalesce(F.sum("n_malformed_averages"), F.lit(0)).alias("average_malformed"),
    )

    def long_rows(df: DataFrame, table: str, names: list[str]) -> DataFrame:
        return df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(table).alias("table_name"),
                            F.lit(n).alias("rule"),
                            F.col(n).cast("long").alias("n_violations"),
                        )
                        for n in names
                    ]
                )
            ).alias("r")
        ).select("r.*")

    parts = [
        long_rows(product_rules, "products", ["group_name_null", "asin_too_long", "value_out_of_range"]),
        long_rows(review_rules, "reviews", review_names),
        long_rows(repeated, "products", ["source_id_repeated"]),
        long_rows(dump_rules, "dump", ["id_not_integer", "average_malformed"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def values_too_large(dump: DataFrame | ParsedDump) -> DataFrame:
    """(``table_name``, ``rule``, ``n_violations``) of dump values that the stored tables can't hold.

    Averages of records that become no product are not stored, so they don't count.
    """
    p = as_parsed(dump)
    paths = p.tagged.where(F.col("text").contains("|") & F.col("text").contains("["))
    categories = paths.agg(F.coalesce(F.sum(D.category_ids_too_large(F.col("text"))), F.lit(0)).cast("long").alias("n_violations"))
    averages = valid_records(p).agg(F.count_if(D.average_too_large(F.col("avg_text"))).alias("n_violations"))
    named = [("categories", "source_id_too_large", categories), ("products", "average_too_large", averages)]
    rows = [df.select(F.lit(t).alias("table_name"), F.lit(r).alias("rule"), "n_violations") for t, r, df in named]
    return rows[0].unionByName(rows[1])


def load_summary(dump: DataFrame | ParsedDump) -> DataFrame:
    """(``metric``, ``value``): categories found, valid product records, related pairs."""
    p = as_parsed(dump)
    cats = category_first_seen(p).agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("categories_found").alias("metric"), F.col("v").cast("long").alias("value")
    )
    recs = valid_records(p).agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("valid_product_records").alias("metric"), F.col("v").cast("long").alias("value")
    )
    pairs = build_related_products(p).agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("related_pairs").alias("metric"), F.col("v").cast("long").alias("value")
    )
    return cats.unionByName(recs).unionByName(pairs)


# Keys of the stored tables; each is unique.
STORED_KEYS = {
    "products": [["asin"], ["source_id"]],
    "reviews": [["review_id"]],
    "categories": [["category_id"], ["category_source_id"]],
    "category_hierarchy": [["parent_category_id", "child_category_id"]],
    "related_products": [["product1_asin", "product2_asin"]],
    "product_category": [["product_asin", "category_id"]],
}
# Columns of the stored tables that name a product or a category.
STORED_REFERENCES = {
    "reviews": {"product_asin": "asin"},
    "category_hierarchy": {"parent_category_id": "category_id", "child_category_id": "category_id"},
    "related_products": {"product1_asin": "asin", "product2_asin": "asin"},
    "product_category": {"product_asin": "asin", "category_id": "category_id"},
}
NULLABLE_PRODUCT_COLUMNS = ["salesrank", "total_reviews", "downloaded_reviews", "average_rating"]


def _any(conditions: list[Column]) -> Column:
    """Whether any condition holds; one that is NULL doesn't."""
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _repeated_rows(df: DataFrame, keys: list[list[str]]) -> DataFrame:
    """``n``: the rows of ``df`` that share the value of one of its ``keys`` with another row."""
    counted = df.groupBy(*dict.fromkeys(c for key in keys for c in key)).agg(F.count(F.lit(1)).alias("n"))
    if len(keys) == 1:
        return counted.where(F.col("n") > 1).dropna(subset=keys[0]).agg(F.sum("n").alias("n"))
    for i, key in enumerate(keys):
        shared = counted.dropna(subset=key).groupBy(*key).agg(F.sum("n").alias("_rows")).where(F.col("_rows") > 1)
        counted = counted.join(shared.select(*key, F.lit(True).alias(f"_shared_{i}")), key, "left")
    return counted.where(_any([F.col(f"_shared_{i}") for i in range(len(keys))])).agg(F.sum("n").alias("n"))


def _dangling_rows(df: DataFrame, references: dict[str, str], known: dict[str, DataFrame]) -> DataFrame:
    """``n``: the rows of ``df`` with a reference to a missing product or category.

    Rows are counted per reference first, so a best seller's reviews meet the join as one row.
    """
    counted = df.groupBy(*references).agg(F.count(F.lit(1)).alias("n"))
    for column, target in references.items():
        there = known[target].select(F.col(target).alias(column), F.lit(True).alias("_has_" + column))
        counted = counted.join(there, column, "left")
    missing = [F.col(c).isNotNull() & F.col("_has_" + c).isNull() for c in references]
    return counted.where(_any(missing)).agg(F.sum("n").alias("n"))


def stored_catalog_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored table and rule with ``n_violations``, the rows that break it.

    Rules: ``null`` (a required column is NULL), ``key`` (a unique value is shared), ``reference`` (a product
    or category is missing) and ``check`` (parent and child, or the ends of a link, in the wrong relation,
    a rating outside 1 to 5, or an ASIN or customer id that is too long). A NULL breaks only ``null``.
    """
    known = {
        "asin": tables["products"].select("asin").distinct(),
        "category_id": tables["categories"].select("category_id").distinct(),
    }
    ranges = {
        "reviews": [~F.col("rating").between(1, 5)],
        "category_hierarchy": [F.col("parent_category_id") == F.col("child_category_id")],
        "related_products": [F.col("product1_asin") >= F.col("product2_asin")],
    }
    parts = []
    for table, keys in STORED_KEYS.items():
        df = tables[table]
        required = [F.col(c).isNull() for c in df.columns if table != "products" or c not in NULLABLE_PRODUCT_COLUMNS]
        too_long = [F.length(c) > MAX_KEY_LENGTH for c in df.columns if c.endswith("asin") or c == "customer_id"]
        by_row = df.agg(
            F.count_if(_any(required)).alias("null"), F.count_if(_any(ranges.get(table, []) + too_long)).alias("check")
        )
        parts.append(by_row.unpivot([], ["null", "check"], "rule", "n"))
        parts.append(_repeated_rows(df, keys).select(F.lit("key").alias("rule"), "n"))
        if table in STORED_REFERENCES:
            dangling = _dangling_rows(df, STORED_REFERENCES[table], known)
        else:
            dangling = df.sparkSession.range(1).select(F.lit(0).alias("n"))
        parts.append(dangling.select(F.lit("reference").alias("rule"), "n"))
        parts[-3:] = [p.select(F.lit(table).alias("table_name"), "rule", F.coalesce("n", F.lit(0)).cast("long").alias("n_violations")) for p in parts[-3:]]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
