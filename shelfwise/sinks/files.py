"""Writing catalog tables (Parquet), reports (CSV) and documents (JSON lines)."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schema import SORT_KEYS
from shelfwise.sinks import versioned as V
from shelfwise.sources.catalog import SUMMARY, read_table, table_path

# CSV dialect of exported reports: values untrimmed, quotes doubled inside
# quoted values, NULL as an empty field, an empty string quoted.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write one table as a new folder, files range-partitioned and sorted by its key.

    Each file then covers its own key range, so Parquet min/max statistics let
    a lookup or per-product report skip nearly every file. Keys end in a
    unique column (reviews: product, then review id), so even a product with a
    third of all reviews is split over several files.
    """
    keys = [k for k in SORT_KEYS.get(name, []) if k in df.columns]
    out = df
    if keys:
        # Without a number of partitions, adaptive execution joins small ones, so that file sizes follow the data.
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    out.write.mode("errorifexists").parquet(table_path(folder, name))


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Write every table as a new folder under ``folder``; returns row counts read back.

    The tables are independent, so they are written as concurrent Spark jobs;
    any failed write raises.
    """

    def one(name: str) -> int:
        write_table(tables[name], folder, name)
        return read_table(spark, folder, name, resolved=True).count()

    with ThreadPoolExecutor(max_workers=len(tables) or 1) as pool:
        futures = {name: pool.submit(one, name) for name in tables}
        return {name: f.result() for name, f in futures.items()}


def publish_catalog(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    folder: str,
    kind: str = "load",
    summarize: Callable[[dict[str, int]], DataFrame] | None = None,
) -> dict[str, int]:
    """Full refresh of a catalog under ``folder``: all tables at once, nothing deleted.

    The tables go to a new version folder, which is marked complete only after
    every table was written and read back; readers of ``folder`` then see the
    new tables and nothing of the earlier ones. ``kind`` is kept with the version, and so is the summary that ``summarize``
    makes of the row counts. Returns row counts read back.
    """
    version = V.new_version(spark, folder, kind)
    counts = write_tables(spark, tables, version)
    if summarize:
        summarize(counts).coalesce(1).write.parquet(f"{version}/{SUMMARY}")
    V.mark_complete(spark, version)
    return counts


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def export_csv(df: DataFrame, folder: str, name: str) -> tuple[int, bool]:
    """Write a bounded report as the single file ``folder/name.csv``.

    Returns (row count, written). An empty report writes nothing, and an
    existing file of that name is an error rather than being replaced. The rows go
    through one task, so this is for reports of bounded size (top-k, per-product
    results); a write error fails the job.
    """
    spark = df.sparkSession
    n = df.count()
    if n == 0:
        return 0, False
    fs, target, jvm = _hadoop_fs(spark, f"{folder.rstrip('/')}/{name}.csv")
    if fs.exists(target):
        raise FileExistsError(f"report file already exists: {target}")
    staging = f"{folder.rstrip('/')}/_staging_{name}_{uuid.uuid4().hex}"
    df.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(staging)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part for report {name}, found {len(parts)}")
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move the CSV of report {name} into place")
    fs.delete(staging_path, True)
    return n, True


def write_json_lines(df: DataFrame, folder: str) -> DataFrame:
    """Write one JSON object per row and line to the new folder ``folder``, and return the rows read back from it.

    NULL fields are written, so every object has all fields. An existing folder, a failed write and a
    line that does not fit the columns are errors.
    """
    df.write.mode("errorifexists").options(ignoreNullFields="false", encoding="UTF-8", lineSep="\n").json(folder)
    reader = df.sparkSession.read.schema(df.schema).options(mode="FAILFAST", encoding="UTF-8", lineSep="\n")
    return reader.json(folder)
