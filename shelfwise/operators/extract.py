"""Extraction: the dump's records and the fields each record declares.

Every function takes the dump-lines DataFrame, or a :class:`ParsedDump` that
several operators share so that the lines are classified and numbered once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text as T
from shelfwise.session import materialize
from shelfwise.sources import dump as D


class ParsedDump:
    """The dump's classified lines, its one-row-per-record table and its categories.

    All three are built on first use. After :meth:`checkpoint` (or :meth:`persist`) each is then
    materialised, so a job scans and classifies the dump once and derives every table from that. The categories alone
    need no record numbers, so a job that uses nothing else never numbers the lines.
    """

    def __init__(self, dump_lines: DataFrame, block_size: int | None = None):
        self.dump_lines = dump_lines
        self.block_size = block_size
        self._tagged: DataFrame | None = None
        self._records: DataFrame | None = None
        self._first_seen: DataFrame | None = None
        self._mode: str | None = None
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if self._mode == "checkpoint":
            return materialize(df, name)
        if self._mode == "persist":
            self._persisted.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    @property
    def tagged(self) -> DataFrame:
        if self._tagged is None:
            size = self.block_size or D.auto_block_size(self.dump_lines)
            self._tagged = D.tag_lines(D.spread(self.dump_lines), size, lambda df: self._keep(df, "dump-lines"))
        return self._tagged

    @property
    def records(self) -> DataFrame:
        if self._records is None:
            self._records = self._keep(D.record_table(self.tagged), "dump-records")
        return self._records

    @property
    def first_seen(self) -> DataFrame:
        if self._first_seen is None:
            lines = D.stripped_lines(D.spread(self.dump_lines)) if self._tagged is None else self._tagged
            self._first_seen = self._keep(D.first_seen_categories(lines), "dump-categories")
        return self._first_seen

    def persist(self) -> ParsedDump:
        self._mode = "persist"
        return self

    def checkpoint(self) -> ParsedDump:
        """Write what is built to the checkpoint folder and read it back from there.

        The tables are stored as Parquet: the dump is scanned and classified once, and a lost executor
        never forces a re-parse.
        """
        self._mode = "checkpoint"
        return self

    def materialize(self) -> ParsedDump:
        """Build the record table and the first-seen categories now, one job each.

        Done before concurrent jobs share them, so each is built once.
        """
        self._records = self.records
        self._first_seen = self.first_seen
        return self

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


def as_parsed(dump: DataFrame | ParsedDump) -> ParsedDump:
    return dump if isinstance(dump, ParsedDump) else ParsedDump(dump)


def read_dump_records(dump: DataFrame | ParsedDump) -> DataFrame:
    """One row per record: ``record_seq``, ``file_name``, ``source_id``, ``lines``.

    ``lines`` holds the record's stripped lines in order, opening line and empty
    lines included. This is the record-shaped view for inspection; the load
    derives its tables from line-level rows and never builds these arrays.
    A non-integer ``Id:`` fails the job.
    """
    p = as_parsed(dump)
    lines = (
        p.tagged.where(F.col("record_seq").isNotNull())
        .groupBy("record_seq")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_l"))
    )
    return p.records.join(lines, "record_seq").select(
        "record_seq",
        "file_name",
        D.checked_source_id(F.col("id_text")).alias("source_id"),
        F.transform("_l", lambda x: x["text"]).alias("lines"),
    )


def extract_product_fields(dump: DataFrame | ParsedDump) -> DataFrame:
    """Per record: ``source_id``, ``asin``, ``title``, ``group_name``, ``salesrank``.

    The last line of each kind wins, even when it sets NULL; a field without a
    line is NULL. ``salesrank`` is NULL unless its text is all ASCII digits.
    """
    r = as_parsed(dump).records
    return r.select(
        "record_seq",
        D.checked_source_id(F.col("id_text")).alias("source_id"),
        "asin",
        "title",
        "group_name",
        D.salesrank_value(F.col("salesrank_text")).alias("salesrank"),
    )


def extract_similar(dump: DataFrame | ParsedDump) -> DataFrame:
    """One row per entry of each record's final similar list.

    Columns ``record_seq``, ``pos`` (1-based), ``similar_asin`` and the declared
    ``similar_count`` (0 when never declared). Count and list are not reconciled.
    """
    r = as_parsed(dump).records
    return r.select(
        "record_seq",
        F.coalesce(T.digits_to_int(F.col("similar_count_text")), F.lit(0)).alias("similar_count"),
        F.posexplode("similar").alias("_p", "similar_asin"),
    ).select(
        "record_seq",
        (F.col("_p") + 1).cast("int").alias("pos"),
        "similar_asin",
        "similar_count",
    )


def extract_category_paths(dump: DataFrame | ParsedDump) -> DataFrame:
    """One row per category path node on the records' path lines.

    Columns ``record_seq``, ``line_no``, ``depth``, ``source_id``, ``name`` and
    ``parent_source_id`` (the previous match on the line, NULL for the first).
    """
    t = as_parsed(dump).tagged
    lines = t.where((F.col("kind") == D.PATH) & F.col("record_seq").isNotNull())
    return D.path_nodes(lines, ["record_seq", "line_no"]).select(
        "record_seq",
        "line_no",
        F.col("depth").cast("int").alias("depth"),
        "source_id",
        "name",
        "parent_source_id",
    )


def extract_review_summary(dump: DataFrame | ParsedDump) -> DataFrame:
    """Per record, the declared review totals and average (0, 0, NULL if absent).

    A declared average that is not a number fails the job.
    """
    r = as_parsed(dump).records
    return r.select(
        "record_seq",
        F.coalesce(T.digits_to_int(F.col("total_text")), F.lit(0)).alias("total_reviews"),
        F.coalesce(T.digits_to_int(F.col("downloaded_text")), F.lit(0)).alias("downloaded_reviews"),
        D.average_value(F.col("avg_text")).alias("average_rating"),
    )


def review_rows(p: ParsedDump, records: DataFrame, *cols: str) -> DataFrame:
    """Review lines joined to ``records`` (any subset of the record table).

    Adds ``pos``, the review's 1-based position in its record, and ``cols``.
    """
    lines = D.review_lines(p.tagged)
    return D.attach(lines, records, "rev_before", *cols).withColumn(
        "pos", (F.col("rev_cum") - F.col("rev_before")).cast("int")
    )


def extract_reviews(dump: DataFrame | ParsedDump) -> DataFrame:
    """One row per review line of every record, repeats kept.

    Columns ``record_seq``, ``pos``, ``review_date`` (NULL when impossible),
    ``customer_id``, ``rating``, ``votes``, ``helpful``.
    """
    p = as_parsed(dump)
    return review_rows(p, p.records).select(
        "record_seq",
        "pos",
        "review_date",
        "customer_id",
        T.digits_to_int(F.col("rating_text")).alias("rating"),
        T.digits_to_int(F.col("votes_text")).alias("votes"),
        T.digits_to_int(F.col("helpful_text")).alias("helpful"),
    )


NESTED_CATEGORY = "struct<source_id:int,name:string,parent_source_id:int>"
NESTED_REVIEW = "struct<review_date:date,customer_id:string,rating:int,votes:int,helpful:int>"


def read_catalog_nested(dump: DataFrame | ParsedDump) -> DataFrame:
    """The whole dump as one nested row per record.

    Scalars as in the other extract operators, plus ``similar`` (array of ASINs),
    ``categories`` (path nodes in line then depth order) and ``reviews`` (in
    position order). Like :func:`read_dump_records`, this shape holds each
    record's reviews in one row; the load does not use it.
    """
    p = as_parsed(dump)
    cats = (
        extract_category_paths(p)
        .groupBy("record_seq")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("line_no", "depth", F.struct("source_id", "name", "parent_source_id").alias("c"))
                )
            ).alias("_c")
        )
        .select("record_seq", F.transform("_c", lambda x: x["c"]).alias("categories"))
    )
    revs = (
        extract_reviews(p)
        .groupBy("record_seq")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "pos",
                        F.struct("review_date", "customer_id", "rating", "votes", "helpful").alias("r"),
                    )
                )
            ).alias("_r")
        )
        .select("record_seq", F.transform("_r", lambda x: x["r"]).alias("reviews"))
    )
    r = p.records
    return (
        r.join(cats, "record_seq", "left")
        .join(revs, "record_seq", "left")
        .select(
            "record_seq",
            D.checked_source_id(F.col("id_text")).alias("source_id"),
            "asin",
            "title",
            "group_name",
            D.salesrank_value(F.col("salesrank_text")).alias("salesrank"),
            F.coalesce(T.digits_to_int(F.col("similar_count_text")), F.lit(0)).alias("similar_count"),
            "similar",
            "categories_count",
            F.coalesce("categories", F.array().cast(f"array<{NESTED_CATEGORY}>")).alias("categories"),
            F.coalesce(T.digits_to_int(F.col("total_text")), F.lit(0)).alias("total_reviews"),
            F.coalesce(T.digits_to_int(F.col("downloaded_text")), F.lit(0)).alias("downloaded_reviews"),
            D.average_value(F.col("avg_text")).alias("average_rating"),
            F.coalesce("reviews", F.array().cast(f"array<{NESTED_REVIEW}>")).alias("reviews"),
        )
    )
