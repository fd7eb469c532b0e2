"""Reading the raw catalog dump.

The dump is a text file of multi-line product records, each opened by an
``Id:`` line. It arrives as a table of lines (``file_name``, ``line_no``,
``line``), or as text files that :func:`read_dump_text` turns into that table.

Records are found without grouping lines: a running count of opening lines in
(``file_name``, ``line_no``) order numbers them (see :mod:`shelfwise.plans.ordered`),
so a record of any size never has to fit in one task. Per-record scalar fields
come from one partially aggregated ``groupBy('record_seq')``. Line-level rows
(reviews, path nodes) get their record's attributes through a join on
(``record_seq``, ``block``): a record is replicated once per block it spans, so
even a record holding a third of all lines splits into bounded join keys.
"""

from __future__ import annotations

import gzip
import posixpath
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwise.functions import text as T
from shelfwise.plans.ordered import DEFAULT_BLOCK, running_counts
from shelfwise.session import materialize

DUMP_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

DUMP_FILES_SCHEMA = "file_name string, content binary"

# Line kinds, in the order the grammar tests them.
OPEN, ASIN, TITLE, GROUP, SALESRANK, SIMILAR = "open", "asin", "title", "group", "salesrank", "similar"
PATH, SUMMARY, REVIEW, OTHER = "path", "summary", "review", "other"


def read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored dump-lines table (Parquet) with its declared columns."""
    return spark.read.parquet(path).select(
        F.col("file_name").cast("string"), F.col("line_no").cast("long"), F.col("line").cast("string")
    )


# File-name endings of the compression codecs Spark reads transparently.
COMPRESSION_SUFFIX = r"\.(gz|bz2|zst|lz4|deflate|snappy)$"


def read_dump_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read dump text files into (``file_name``, ``line_no``, ``line``).

    Spark splits lines on LF, CRLF or CR; any CR left at a line end is removed
    by the stripping that every parser applies. Invalid UTF-8 becomes U+FFFD. The files are read once, into a table in the
    checkpoint folder. Line numbers come from the file split each line was
    read in: lines are counted per split, and a running sum over the small table
    of splits (one row per split) gives each split's first line number. The
    file name is the path below the folder that all files share, without a compression
    suffix, so files of the same name in different folders stay apart.
    """
    text = spark.read.text(paths)
    folders = {posixpath.dirname(re.sub("/+", "/", f)) for f in text.inputFiles()}
    shared = len(posixpath.commonpath(folders).split("/")) if folders else 0
    parts = F.split("path", "/+")
    name = F.array_join(F.slice(parts, shared + 1, F.size(parts)), "/")
    return number_text_lines(with_split(text)).select(F.regexp_replace(name, COMPRESSION_SUFFIX, "").alias("file_name"), "line_no", "line")


def with_split(text: DataFrame) -> DataFrame:
    """Lines read from text files (``value``) with their file's ``path`` and the start of the ``split`` that they were read in."""
    return text.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"))


def number_text_lines(text: DataFrame) -> DataFrame:
    """(``path``, ``line_no``, ``line``) for lines ``with_split``, which are read once, into a table in the checkpoint folder."""
    raw = text.select(F.make_valid_utf8(F.col("value")).alias("line"), "path", "split", F.monotonically_increasing_id().alias("_mono"))
    raw = materialize(raw, "text-lines")
    splits = raw.groupBy("path", "split").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "split", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    number = F.col("_before") + (F.col("_mono") - F.col("_first")) + 1
    return raw.join(offsets, ["path", "split"]).select("path", number.alias("line_no"), "line")


# Lines that a decoding task hands on at a time.
DECODED_LINES = 50_000


def decode_dump_files(files: DataFrame) -> DataFrame:
    """The lines of whole files (``file_name``, ``content``) as a dump line table.

    Content is gzip-compressed where the name ends in ``.gz``. LF, CRLF and a lone CR end a line,
    and invalid UTF-8 becomes U+FFFD. Files are dealt out to tasks, one being decoded at a time.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name"), batch.column("content"), strict=True):
                data = content.as_py() or b""
                lines = (gzip.decompress(data) if name.as_py().endswith(".gz") else data).splitlines()
                for start in range(0, len(lines), DECODED_LINES):
                    part = [line.decode("utf-8", "replace") for line in lines[start : start + DECODED_LINES]]
                    numbers = pa.array(range(start + 1, start + len(part) + 1), pa.int64())
                    columns = [pa.array([name.as_py()] * len(part), pa.string()), numbers, pa.array(part, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["file_name", "line_no", "line"])

    return files.select("file_name", "content").repartition("file_name").mapInArrow(decode, DUMP_LINES_SCHEMA)


def line_kind(text: Column) -> Column:
    """Classify a stripped line by the first grammar rule it meets."""
    low = F.lower(text)
    return (
        F.when(low.startswith(T.OPEN_PREFIX), F.lit(OPEN))
        .when(low.startswith(T.ASIN_PREFIX), F.lit(ASIN))
        .when(low.startswith(T.TITLE_PREFIX), F.lit(TITLE))
        .when(low.startswith(T.GROUP_PREFIX), F.lit(GROUP))
        .when(low.startswith(T.SALESRANK_PREFIX), F.lit(SALESRANK))
        .when(low.startswith(T.SIMILAR_PREFIX), F.lit(SIMILAR))
        .when(text.contains("|"), F.lit(PATH))
        .when(low.startswith(T.SUMMARY_PREFIX) & text.rlike(T.SUMMARY_PATTERN), F.lit(SUMMARY))
        .when(text.rlike(T.REVIEW_PATTERN), F.lit(REVIEW))
        .otherwise(F.lit(OTHER))
    )


def stripped_lines(dump_lines: DataFrame) -> DataFrame:
    """(``file_name``, ``line_no``, ``text``): every line, stripped."""
    return dump_lines.select(
        "file_name", "line_no", T.strip_ws(F.make_valid_utf8(F.col("line"))).alias("text")
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer splits than there are cores over all cores.

    A large dump arrives in many splits and is left alone; a small one (a single
    Parquet file, a gzip text) would otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


# Bounds of the lines per numbering block.
MIN_BLOCK, MAX_BLOCK = 1 << 10, 1 << 20


def auto_block_size(dump_lines: DataFrame) -> int:
    """Lines per numbering block: about four blocks per core, within [2^10, 2^20].

    Enough blocks keep every core busy on small dumps; the upper bound keeps
    the per-block offsets table (one row per block) small on huge ones.
    """
    cores = dump_lines.sparkSession.sparkContext.defaultParallelism
    n = dump_lines.count()
    return int(min(MAX_BLOCK, max(MIN_BLOCK, -(-n // (4 * cores)))))


def tag_lines(
    dump_lines: DataFrame, block_size: int = DEFAULT_BLOCK, store: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Stripped, classified lines with their record number.

    Columns: ``file_name``, ``line_no``, ``block``, ``text``, ``kind``,
    ``record_seq`` (NULL before a file's first record) and ``rev_cum``, the
    number of review lines up to and including this one in file order. ``store`` is
    used as in :func:`shelfwise.plans.ordered.running_counts`.
    """
    lines = stripped_lines(dump_lines).withColumn("kind", line_kind(F.col("text")))
    counted = running_counts(
        lines,
        "file_name",
        "line_no",
        {"_open": F.col("kind") == OPEN, "_rev": F.col("kind") == REVIEW},
        block_size,
        block_col="block",
        store=store,
    )
    return counted.select(
        "file_name",
        "line_no",
        "block",
        "text",
        "kind",
        F.when(F.col("_open_in_group") > 0, F.col("_open")).alias("record_seq"),
        F.col("_rev").alias("rev_cum"),
    )


def _last(kind: str, value: Column) -> Column:
    """Value on the record's last line of ``kind`` (NULL when there is none)."""
    return F.max(
        F.when(F.col("kind") == kind, F.struct(F.col("line_no"), value.alias("v")))
    ).getField("v")


def _last_where(cond: Column, value: Column) -> Column:
    return F.max(F.when(cond, F.struct(F.col("line_no"), value.alias("v")))).getField("v")


def path_node_arrays(text: Column) -> tuple[Column, Column]:
    """Names and ids of a line's category path nodes, left to right."""
    pat = F.lit(T.PATH_NODE_PATTERN)
    return F.regexp_extract_all(text, pat, 1), F.regexp_extract_all(text, pat, 2)


def record_table(tagged: DataFrame) -> DataFrame:
    """One row per record with its scalar fields, raw texts kept for checks.

    Columns: ``record_seq``, ``file_name``, ``first_block``, ``last_block``,
    ``id_text``, ``asin``, ``title``, ``group_name``, ``salesrank_text``,
    ``similar_count_text``, ``similar``, ``categories_count``, ``total_text``,
    ``downloaded_text``, ``avg_text``, ``n_malformed_averages``, ``rev_before``, ``n_review_lines``.

    Counts and block bounds come from a hash aggregate over every line; the
    "last line wins" text fields from an aggregate over the non-review lines
    only, a small share of the dump. Both are keyed by ``record_seq``, so the
    final join needs no further shuffle.
    """
    text = F.col("text")
    kind = F.col("kind")
    in_record = tagged.where(F.col("record_seq").isNotNull())
    counts = in_record.groupBy("record_seq").agg(
        F.min("block").alias("first_block"),
        F.max("block").alias("last_block"),
        F.max(F.when(kind == OPEN, F.col("rev_cum"))).alias("rev_before"),
        F.count_if(kind == REVIEW).alias("n_review_lines"),
    )
    tokens = T.ws_tokens(text)
    names, _ = path_node_arrays(text)
    average = F.regexp_extract(text, T.SUMMARY_PATTERN, 3)
    malformed = (kind == SUMMARY) & ~average_is_number(average)
    fields = (
        in_record.where(kind != REVIEW)
        .groupBy("record_seq")
        .agg(
            F.max("file_name").alias("file_name"),
            _last(OPEN, T.after_first_colon(text)).alias("id_text"),
            _last(ASIN, T.after_first_colon(text)).alias("asin"),
            _last(TITLE, T.after_first_colon(text)).alias("title"),
            _last(GROUP, T.after_first_colon(text)).alias("group_name"),
            _last(SALESRANK, T.after_first_colon(text)).alias("salesrank_text"),
            _last_where(
                (kind == SIMILAR) & T.is_ascii_digits(F.get(tokens, 1)), F.get(tokens, 1)
            ).alias("similar_count_text"),
            _last_where(
                (kind == SIMILAR) & (F.size(tokens) >= 3), F.slice(tokens, 3, F.size(tokens) - 2)
            ).alias("similar_list"),
            F.sum(F.when(kind == PATH, F.size(names)).otherwise(F.lit(0))).alias("categories_count"),
            _last(
                SUMMARY, F.array(*[F.regexp_extract(text, T.SUMMARY_PATTERN, i) for i in (1, 2, 3)])
            ).alias("_summary"),
            F.count_if(malformed).alias("n_malformed_averages"),
            F.min(F.when(malformed, average)).alias("_malformed"),
        )
    )
    return fields.join(counts, "record_seq").select(
        "record_seq",
        "file_name",
        "first_block",
        "last_block",
        "id_text",
        "asin",
        "title",
        "group_name",
        "salesrank_text",
        "similar_count_text",
        F.coalesce(F.col("similar_list"), F.array().cast("array<string>")).alias("similar"),
        F.col("categories_count").cast("int").alias("categories_count"),
        F.col("_summary")[0].alias("total_text"),
        F.col("_summary")[1].alias("downloaded_text"),
        # A malformed average stays visible when a later summary line follows.
        F.coalesce(F.col("_malformed"), F.col("_summary")[2]).alias("avg_text"),
        "n_malformed_averages",
        "rev_before",
        "n_review_lines",
    )


def first_seen_categories(lines: DataFrame) -> DataFrame:
    """Every category id on any line holding '|' and '[', with its first occurrence.

    ``lines`` are stripped; they need no record numbers.

    Preambles, titles and invalid records count too. Columns ``source_id``,
    ``name``, ``parent_source_id`` and the first position ``file_name``,
    ``line_no``, ``depth``. The minimum is taken with partial aggregation, so a
    category on every line is no hot key.
    """
    lines = lines.where(F.col("text").contains("|") & F.col("text").contains("["))
    nodes = path_nodes(lines, ["file_name", "line_no"]).where(F.col("source_id").isNotNull())
    first = nodes.groupBy("source_id").agg(
        F.min(F.struct("file_name", "line_no", "depth", "name", "parent_source_id")).alias("f")
    )
    return first.select(
        "source_id",
        F.col("f.name").alias("name"),
        F.col("f.parent_source_id").alias("parent_source_id"),
        F.col("f.file_name").alias("file_name"),
        F.col("f.line_no").alias("line_no"),
        F.col("f.depth").alias("depth"),
    )


def id_is_integer(id_text: Column) -> Column:
    return T.signed_int_text(id_text)


def source_id_value(id_text: Column) -> Column:
    """The record's integer id, NULL when not an integer or beyond int."""
    return F.when(id_is_integer(id_text), id_text.try_cast("int"))


def checked_source_id(id_text: Column) -> Column:
    """The record's integer id; a non-integer opening line fails the job."""
    return F.when(id_is_integer(id_text), id_text.try_cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("dump record id is not an integer: "), id_text))
    )


def salesrank_value(salesrank_text: Column) -> Column:
    return T.digits_to_int(salesrank_text)


def average_is_number(avg_text: Column) -> Column:
    return avg_text.rlike(T.DECIMAL_TEXT_PATTERN)


def average_value(avg_text: Column) -> Column:
    """Declared average rounded to 2 decimals; one that is malformed or too large fails the job."""
    return (
        F.when(avg_text.isNull(), F.lit(None).cast("decimal(3,2)"))
        .when(average_is_number(avg_text) & ~average_too_large(avg_text), avg_text.try_cast("decimal(3,2)"))
        .otherwise(F.raise_error(F.concat(F.lit("malformed or too large average rating: "), avg_text)))
    )


def average_too_large(avg_text: Column) -> Column:
    """Whether a number doesn't fit the stored average's type."""
    return average_is_number(avg_text) & avg_text.try_cast("decimal(3,2)").isNull()


def category_ids_too_large(text: Column) -> Column:
    """The number of category ids on a line that don't fit the stored type."""
    _, ids = path_node_arrays(text)
    return F.size(F.filter(ids, lambda x: x.try_cast("int").isNull()))


def average_value_or_null(avg_text: Column) -> Column:
    """Declared average rounded to 2 decimals, NULL when malformed."""
    return F.when(average_is_number(avg_text), avg_text.try_cast("decimal(3,2)"))


def is_valid_record() -> Column:
    """A record can become a product when its ASIN and title are non-empty."""
    return (
        F.col("asin").isNotNull()
        & F.col("title").isNotNull()
        & (F.length("asin") > 0)
        & (F.length("title") > 0)
    )


def record_blocks(records: DataFrame, *cols: str) -> DataFrame:
    """Each record once per block its lines span, keyed (``record_seq``, ``block``)."""
    return records.select(
        "record_seq",
        F.explode(F.sequence(F.col("first_block"), F.col("last_block"))).alias("block"),
        *cols,
    )


def attach(lines: DataFrame, records: DataFrame, *cols: str) -> DataFrame:
    """Join record attributes onto line-level rows without a hot join key."""
    return lines.join(record_blocks(records, *cols), ["record_seq", "block"])


def review_lines(tagged: DataFrame) -> DataFrame:
    """Parsed review lines of records: (``record_seq``, ``block``, ``rev_cum``, fields).

    One regex match per line rewrites it as its seven fields joined by tabs
    (no field can hold white space). Field texts are kept so that checks can
    tell an over-long or out-of-range value from a missing one.
    """
    joined = F.regexp_replace(
        F.col("text"), T.REVIEW_PATTERN + "(?s:.*)", "$1\t$2\t$3\t$4\t$5\t$6\t$7"
    )
    parts = F.split(joined, "\t")
    year, month, day, customer, rating, votes, helpful = [F.get(parts, i) for i in range(7)]
    date_text = F.concat_ws("-", year, month, day)
    return tagged.where((F.col("kind") == REVIEW) & F.col("record_seq").isNotNull()).select(
        "record_seq",
        "block",
        "rev_cum",
        F.when(year != "0000", F.try_to_date(date_text, "yyyy-M-d")).alias("review_date"),
        customer.alias("customer_id"),
        rating.alias("rating_text"),
        votes.alias("votes_text"),
        helpful.alias("helpful_text"),
    )


def path_nodes(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per category path node of each line, with its parent on the line.

    ``lines`` needs a ``text`` column. Adds ``depth`` (1-based among the line's
    matches), ``source_id``, ``name`` (stripped) and ``parent_source_id``.
    """
    names, ids = path_node_arrays(F.col("text"))
    nodes = F.transform(
        ids,
        lambda x, i: F.struct(
            (i + 1).alias("depth"),
            x.try_cast("int").alias("source_id"),
            T.strip_ws(F.get(names, i)).alias("name"),
            F.when(i > 0, F.get(ids, i - 1).try_cast("int")).alias("parent_source_id"),
        ),
    )
    return lines.select(*keep, F.explode(nodes).alias("n")).select(*keep, "n.*")
