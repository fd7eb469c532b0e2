"""Incremental load: each arriving dump file is checked and merged into the catalog.

Dump files arrive in a source folder as Parquet line tables (``file_name``,
``line_no``, ``line``), or whole with their bytes (``file_name``, ``content``). A
Structured Streaming query picks up what is new, and a ``foreachBatch``
function merges the dump files in file-name order, whatever their times and
however many Parquet files hold their lines:

* products are upserted by ASIN (the first source id stays, the latest
  attributes win);
* reviews are appended with ids continuing after the existing ones;
* categories first seen in the file get the next ids in first-seen order, and
  their parent edges are added; memberships accumulate;
* a similar-product link is added once both its ends are valid products,
  whichever file made them valid.

Every table is stored as ``table/batch_id=N/attempt=A`` folders, and a batch counts only once its attempt is committed. A batch reads only committed
earlier batches; after a restart the files committed before are skipped,
so nothing is lost, counted twice or overwritten. A file that breaks
a load rule raises before anything of it is written, which stops the stream. So does a
file of which more lines arrive after it was merged, or one that arrives after a file with a later name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.extract import ParsedDump
from shelfwise.operators.normalize import (
    PRODUCT_COLUMNS,
    build_product_category,
    build_products,
    build_reviews,
    category_first_seen,
    similar_entries,
    valid_asins,
)
from shelfwise.plans.ingest import LoadRejected, violations
from shelfwise.plans.ordered import dense_number
from shelfwise.schema import CATALOG_TABLES
from shelfwise.session import materialize, temporary_tables
from shelfwise.sinks import versioned as V
from shelfwise.sinks.files import publish_catalog
from shelfwise.sources.dump import DUMP_FILES_SCHEMA, DUMP_LINES_SCHEMA, decode_dump_files, number_text_lines, with_split


class CatalogLog:
    """The batch-partitioned tables of an incrementally loaded catalog.

    Besides the six catalog tables it keeps five of its own: every category id
    seen (``_seen_categories``, blank names included), every valid ASIN
    (``_valid_asins``), every link candidate (``_link_candidates``), the
    last review and category ids of each batch (``_offsets``) and its dump files (``_files``).

    Each batch writes ``table/batch_id=N/attempt=A`` for every table and then
    commits attempt ``A``; only committed attempts are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.attempt = uuid.uuid4().hex

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def begin(self) -> None:
        """Start a new attempt (one per batch run)."""
        self.attempt = uuid.uuid4().hex

    def commit(self, batch_id: int) -> None:
        V.commit_batch(self.spark, f"{self.folder}/_commits", batch_id, self.attempt)

    def next_batch(self) -> int:
        """The number of the batch after the last committed one."""
        return max(V.committed_batches(self.spark, f"{self.folder}/_commits"), default=-1) + 1

    def _committed_paths(self, table: str, keep) -> list[str]:
        batches = V.committed_batches(self.spark, f"{self.folder}/_commits")
        return [V.attempt_path(self.path(table), b, a) for b, a in sorted(batches.items()) if keep(b)]

    def _read(self, table: str, paths: list[str], empty_schema: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], empty_schema + ", batch_id int")
        return self.spark.read.option("basePath", self.path(table)).parquet(*paths).drop("attempt")

    def before(self, table: str, batch_id: int, empty_schema: str, keep_batch: bool = False) -> DataFrame:
        """Rows committed by batches before ``batch_id`` (empty when none)."""
        df = self._read(table, self._committed_paths(table, lambda b: b < batch_id), empty_schema)
        return df if keep_batch else df.drop("batch_id")

    def write(self, table: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(V.attempt_path(self.path(table), batch_id, self.attempt))

    def written(self, table: str, batch_id: int) -> DataFrame:
        """What this attempt wrote for ``table`` in batch ``batch_id``."""
        return self.spark.read.parquet(V.attempt_path(self.path(table), batch_id, self.attempt))

    def current(self, table: str) -> DataFrame:
        """The table as of the last committed batch; products keep the latest row per ASIN."""
        log = self._read(table, self._committed_paths(table, lambda b: True), _schema_text(table))
        if table == "products":
            cols = [c for c in log.columns if c not in ("asin", "batch_id")]
            latest = log.groupBy("asin").agg(F.max(F.struct("batch_id", *cols)).alias("_l"))
            log = latest.select("asin", *[F.col("_l." + c).alias(c) for c in cols])
        else:
            log = log.drop("batch_id")
        declared = CATALOG_TABLES[table]
        return log.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])


def _schema_text(table: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CATALOG_TABLES[table].fields)


def merge_files(log: CatalogLog, lines: DataFrame, arrival: int) -> None:
    """Merge the dump files of one arrival, as if one by one in the order of their names.

    They are merged together, so history is read once for each arrival. Only if that breaks a load rule
    do they go one by one, up to the file at fault. Files that an interrupted run of the same arrival
    committed are skipped.
    """
    known = log.before("_files", log.next_batch(), "file_name string, arrival int")
    found = lines.select("file_name").distinct().join(known, "file_name", "left").collect()
    late = sorted(r["file_name"] for r in found if r["arrival"] not in (None, arrival))
    if late:
        raise LoadRejected(f"dump files were merged before all of their lines had arrived: {', '.join(late)}")
    names = sorted(r["file_name"] for r in found if r["arrival"] is None)
    if not names:
        return
    last = known.where(F.col("arrival") != arrival).agg(F.max("file_name")).first()[0]
    early = [name for name in names if last is not None and name < last]
    if early:
        raise LoadRejected(f"dump files arrived after {last}, which comes later by name: {', '.join(early)}")
    try:
        _merge_batch(log, lines, names, arrival)
    except LoadRejected:
        if len(names) == 1:
            raise
        for name in names:
            _merge_batch(log, lines, [name], arrival)


def _merge_batch(log: CatalogLog, lines: DataFrame, names: list[str], arrival: int) -> None:
    """Check the lines of the named dump files, merge them into the catalog log and commit them."""
    batch_id = log.next_batch()
    log.begin()
    p = ParsedDump(lines.where(F.col("file_name").isin(names))).persist()
    try:
        _merge(log, p, batch_id)
    finally:
        p.unpersist()
    files = log.spark.createDataFrame([(name, arrival) for name in names], "file_name string, arrival int")
    log.write("_files", batch_id, files)
    log.commit(batch_id)


def _merge(log: CatalogLog, p: ParsedDump, batch_id: int) -> None:
    current_old = _latest_products(log, batch_id)
    _check(p, current_old)

    # The last review and category ids of every batch are kept in a
    # one-row-per-batch table, so no batch re-reads earlier tables for them.
    ids_old = log.before("_offsets", batch_id, "max_review_id long, max_category_id long")
    last = ids_old.agg(
        F.coalesce(F.max("max_review_id"), F.lit(0)), F.coalesce(F.max("max_category_id"), F.lit(0))
    ).first()
    offset, max_id = int(last[0]), int(last[1])

    # The four merges are independent, so they run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        products = pool.submit(_merge_products, log, p, batch_id, current_old)
        reviews = pool.submit(_merge_reviews, log, p, batch_id, offset)
        categories = pool.submit(_merge_categories, log, p, batch_id, max_id)
        links = pool.submit(_merge_links, log, p, batch_id)
        for done in (products, links):
            done.result()
        n_reviews, n_cats = reviews.result(), categories.result()
    log.write(
        "_offsets",
        batch_id,
        log.spark.createDataFrame(
            [(offset + n_reviews, max_id + n_cats)], "max_review_id long, max_category_id long"
        ),
    )


def _check(p: ParsedDump, current_old: DataFrame) -> None:
    """Raise when the file breaks a load rule or reuses another product's source id."""
    bad = violations(p)
    merged_ids = (
        build_products(p, strict=False)
        .select("asin", F.col("source_id").cast("long").alias("new_id"))
        .join(current_old.select("asin", "source_id"), "asin", "full")
        .select("asin", F.coalesce("source_id", "new_id").alias("source_id"))
    )
    shared = merged_ids.groupBy("source_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    n_shared = shared.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    problems = [f"{table}.{rule}={n}" for table, rule, n in bad]
    if n_shared:
        problems.append(f"products.source_id_repeated={n_shared}")
    if problems:
        raise LoadRejected(f"dump file rejected, nothing written: {', '.join(problems)}")


def _merge_products(log: CatalogLog, p: ParsedDump, batch_id: int, current_old: DataFrame) -> None:
    """Upsert by ASIN, keeping the first source id."""
    upsert = build_products(p).join(
        current_old.select("asin", F.col("source_id").alias("_old_id")), "asin", "left"
    ).select(
        F.coalesce("_old_id", F.col("source_id").cast("long")).alias("source_id"),
        "asin",
        *PRODUCT_COLUMNS,
    )
    log.write("products", batch_id, upsert)


def _merge_reviews(log: CatalogLog, p: ParsedDump, batch_id: int, offset: int) -> int:
    """Append the file's reviews with ids after ``offset``; returns how many."""
    new_reviews = build_reviews(p).withColumn("review_id", F.col("review_id") + F.lit(offset))
    log.write("reviews", batch_id, new_reviews)
    return log.written("reviews", batch_id).count()


def _merge_categories(log: CatalogLog, p: ParsedDump, batch_id: int, max_id: int) -> int:
    """Add categories first seen in the file, their edges and the memberships.

    Ids seen before keep their first name and parent. Returns the number of
    new categories.
    """
    seen_old = log.before("_seen_categories", batch_id, "source_id int")
    first = category_first_seen(p).join(seen_old, "source_id", "left_anti").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    log.write("_seen_categories", batch_id, first.select("source_id"))
    cats_old = log.before("categories", batch_id, _schema_text("categories"))
    named = first.where(F.length("name") > 0)
    new_cats = dense_number(named, ["line_no", "depth"], "_n", group_col="file_name").select(
        (F.col("_n") + F.lit(max_id)).cast("long").alias("category_id"),
        F.col("source_id").cast("long").alias("category_source_id"),
        F.col("name").alias("category_name"),
    )
    log.write("categories", batch_id, new_cats)
    cats_new = log.written("categories", batch_id)
    all_cats = cats_old.unionByName(cats_new)

    child = all_cats.select(
        F.col("category_source_id").alias("source_id"), F.col("category_id").alias("child_category_id")
    )
    parent = all_cats.select(
        F.col("category_source_id").alias("parent_source_id"),
        F.col("category_id").alias("parent_category_id"),
    )
    edges = (
        first.where(F.col("parent_source_id").isNotNull() & (F.col("parent_source_id") != 0))
        .join(child, "source_id")
        .join(parent, "parent_source_id")
        .where(F.col("parent_category_id") != F.col("child_category_id"))
        .select("parent_category_id", "child_category_id")
        .distinct()
    )
    log.write("category_hierarchy", batch_id, edges)
    first.unpersist()

    members_old = log.before("product_category", batch_id, _schema_text("product_category"))
    members = (
        build_product_category(p, all_cats.select(F.col("category_id"), "category_source_id"))
        .select("product_asin", F.col("category_id").cast("long"))
        .join(members_old, ["product_asin", "category_id"], "left_anti")
    )
    log.write("product_category", batch_id, members)
    return cats_new.count()


def _merge_links(log: CatalogLog, p: ParsedDump, batch_id: int) -> None:
    """Add links once both ends are valid, in whichever batch that happens."""
    valid_old = log.before("_valid_asins", batch_id, "asin string")
    valid_new = valid_asins(p).join(valid_old, "asin", "left_anti")
    log.write("_valid_asins", batch_id, valid_new)
    valid_new = log.written("_valid_asins", batch_id)
    valid_all = valid_old.unionByName(valid_new)
    cand_old = log.before("_link_candidates", batch_id, "product1_asin string, product2_asin string")
    cand_file = (
        similar_entries(p)
        .where(F.col("product_asin") != F.col("similar_asin"))
        .select(
            F.least("product_asin", "similar_asin").alias("product1_asin"),
            F.greatest("product_asin", "similar_asin").alias("product2_asin"),
        )
        .distinct()
    )
    cand_new = cand_file.join(cand_old, ["product1_asin", "product2_asin"], "left_anti")
    log.write("_link_candidates", batch_id, cand_new)
    touched_old = cand_old.join(
        valid_new.withColumnRenamed("asin", "product1_asin"), "product1_asin", "left_semi"
    ).unionByName(
        cand_old.join(valid_new.withColumnRenamed("asin", "product2_asin"), "product2_asin", "left_semi")
    )
    related_old = log.before("related_products", batch_id, _schema_text("related_products"))
    links = (
        cand_file.unionByName(touched_old)
        .distinct()
        .join(valid_all.withColumnRenamed("asin", "product1_asin"), "product1_asin", "left_semi")
        .join(valid_all.withColumnRenamed("asin", "product2_asin"), "product2_asin", "left_semi")
        .join(related_old, ["product1_asin", "product2_asin"], "left_anti")
    )
    log.write("related_products", batch_id, links)


def _latest_products(log: CatalogLog, batch_id: int) -> DataFrame:
    """Products as of the batches before ``batch_id``: the latest row per ASIN."""
    raw = log.before("products", batch_id, _schema_text("products"), keep_batch=True)
    cols = [c for c in raw.columns if c not in ("asin", "batch_id")]
    latest = raw.groupBy("asin").agg(F.max(F.struct("batch_id", *cols)).alias("_l"))
    return latest.select("asin", *[F.col("_l." + c).alias(c) for c in cols])


def dump_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Parquet line tables in the folder ``source`` as a stream."""
    return spark.readStream.schema(DUMP_LINES_SCHEMA).parquet(source)


def dump_file_stream(spark: SparkSession, source: str) -> DataFrame:
    """Parquet tables of whole dump files (``file_name``, ``content``) as a stream."""
    return spark.readStream.schema(DUMP_FILES_SCHEMA).parquet(source)


def text_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The text files anywhere below ``folder``, plain or gzip, as a stream of whole files."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("file_name"), "content")


def text_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the text files anywhere below ``folder``, plain or compressed, as a stream.

    Spark reads large plain files in several tasks and compressed ones line by line, so files may have any size.
    """
    return with_split(spark.readStream.option("recursiveFileLookup", "true").text(folder))


def _merge_stream(spark: SparkSession, arriving: DataFrame, catalog_dir: str, merge: Callable[[DataFrame, int], None]) -> None:
    q = (
        arriving.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{catalog_dir.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_available_files(spark: SparkSession, source_dir: str, catalog_dir: str) -> None:
    """Merge every dump file available now into the catalog at ``catalog_dir``.

    Progress is kept in ``catalog_dir/_checkpoint``; calling this again later
    continues with the files that arrived since.
    """
    log = CatalogLog(spark, catalog_dir)
    _merge_stream(spark, dump_line_stream(spark, source_dir), catalog_dir, lambda df, n: merge_files(log, df, n))


def ingest_available_text(spark: SparkSession, text: DataFrame, catalog_dir: str) -> None:
    """Like :func:`ingest_available_files` for text: a ``text_line_stream``, or whole files (``file_name``, ``content``).

    Each arrival's files are turned into a line table once, which goes when they are merged. A whole file is decoded in
    one task, which limits it to 2 GB.
    """
    log = CatalogLog(spark, catalog_dir)

    def merge(arrived: DataFrame, arrival: int) -> None:
        with temporary_tables(spark):
            whole = "content" in arrived.columns
            lines = decode_dump_files(arrived) if whole else number_text_lines(arrived).withColumnRenamed("path", "file_name")
            merge_files(log, materialize(lines, "arrived-lines"), arrival)

    _merge_stream(spark, text, catalog_dir, merge)


def publish_current(spark: SparkSession, catalog_dir: str, target: str) -> dict[str, int]:
    """Store the incrementally loaded catalog, as of now, as a new version of the catalog in the folder ``target``.

    Reports read it there like any other catalog. Returns the row count of each table.
    """
    log = CatalogLog(spark, catalog_dir)
    return publish_catalog(spark, {table: log.current(table) for table in CATALOG_TABLES}, target, kind="stream_batch")


def catalog_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """(``table_name``, ``n_rows``) of the incrementally loaded catalog."""
    log = CatalogLog(spark, catalog_dir)
    parts = [
        log.current(t).agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows"
        )
        for t in CATALOG_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def product_overview(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One row per product of the incrementally loaded catalog, with its numbers of reviews, links and categories."""
    log = CatalogLog(spark, catalog_dir)
    ends = log.current("related_products").select(F.explode(F.array("product1_asin", "product2_asin")).alias("product_asin"))
    counted = {"n_reviews": log.current("reviews"), "n_similar": ends, "n_categories": log.current("product_category")}
    out = log.current("products").select("asin", F.col("source_id").cast("int"), "title", "group_name", "salesrank")
    for name, rows in counted.items():
        out = out.join(rows.groupBy(F.col("product_asin").alias("asin")).agg(F.count(F.lit(1)).alias(name)), "asin", "left")
    return out.fillna(0, list(counted))
