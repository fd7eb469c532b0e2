"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins at run
# time (broadcasting small sides, splitting skewed partitions even when that
# costs an extra shuffle, coalescing small ones), session time is UTC so
# dates never shift, and streaming state lives in RocksDB on local disk
# rather than on the executor heap, since per-product state grows with the
# catalog.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session for local use; on a cluster pass the cluster's own settings."""
    b = SparkSession.builder.master(master).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh temporary
    folder is used and registered as the checkpoint folder. On a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="shelfwise-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's output."""
    return f"{checkpoint_base(spark)}/shelfwise/{name}-{uuid.uuid4().hex}"


# Folders written in each open block of ``temporary_tables``, innermost last.
_open_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("open_blocks", default=())

# The table name of each folder that ``bucketed`` wrote.
_bucketed_tables: dict[str, str] = {}


def materialize(df: DataFrame, name: str, result: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    This cuts lineage like ``checkpoint()`` but stores compressed columns, so
    a parsed dump costs a fraction of its row-serialised size, and later jobs
    read only the columns they use. Each call writes a new folder. Inside
    ``temporary_tables`` the folder goes when the block ends; a ``result`` outlives the
    block and goes with the one around it, if any.
    """
    path = new_work_dir(df.sparkSession, name)
    blocks = _open_blocks.get()[: -1 if result else None]
    if blocks:
        blocks[-1].append(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def bucketed(df: DataFrame, name: str, key: str, result: bool = False) -> DataFrame:
    """Like ``materialize``, with the rows dealt to buckets by ``key``.

    A join on ``key`` then moves only the other side's rows. That pays where wide rows, such as whole texts, meet
    several lists of ids.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    blocks = _open_blocks.get()[: -1 if result else None]
    if blocks:
        blocks[-1].append(path)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = _bucketed_tables[path] = "shelfwise_" + path.rsplit("-", 1)[1]
    df.repartition(n, key).write.bucketBy(n, key).option("path", path).format("parquet").saveAsTable(table)
    return spark.table(table)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` and ``bucketed`` write inside the block, also when it fails.

    What the block returns must be a ``result`` or not depend on those tables.
    """
    made: list[str] = []
    token = _open_blocks.set((*_open_blocks.get(), made))
    try:
        yield
    finally:
        _open_blocks.reset(token)
        context = spark.sparkContext
        for folder in made:
            if folder in _bucketed_tables:
                spark.sql(f"DROP TABLE IF EXISTS {_bucketed_tables.pop(folder)}")
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
