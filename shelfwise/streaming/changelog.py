"""A restart-safe sink for streaming aggregations on plain Parquet.

A streaming aggregation in ``update`` mode emits, per micro-batch, the keys
whose values changed. The sink writes those rows to a new attempt folder of
the batch and then commits it. A batch replayed after a restart writes and
commits an identical attempt; readers use one committed attempt per batch, so
output is exactly once and nothing is overwritten. The current table is the
latest row per key.

Counts and sums need no running state: each batch is summed by itself, and the
current table is the total over all batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sinks import versioned as V


def batch_writer(target: str, summary: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing and committing each batch, or its ``summary(batch, batch_id)``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        rows = summary(batch, batch_id) if summary else batch
        rows.write.mode("errorifexists").parquet(V.attempt_path(target, batch_id, attempt))
        V.commit_batch(batch.sparkSession, f"{target.rstrip('/')}/_commits", batch_id, attempt)

    return write


def start_changelog(
    aggregated: DataFrame,
    target: str,
    checkpoint: str,
    name: str | None = None,
    summary: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Run ``aggregated`` over all data available now, writing changed rows, or each batch's ``summary``, to ``target``."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(batch_writer(target, summary))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_available(
    aggregated: DataFrame, target: str, checkpoint: str, summary: Callable[[DataFrame, int], DataFrame] | None = None
) -> None:
    """Process every input available now, then stop; raises if the stream failed."""
    q = start_changelog(aggregated, target, checkpoint, summary=summary)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_all(spark: SparkSession, target: str) -> DataFrame:
    """The rows of every committed batch, each once, with their ``batch_id``."""
    batches = V.committed_batches(spark, f"{target.rstrip('/')}/_commits")
    if not batches:
        raise ValueError(f"no committed batch under {target}")
    paths = [V.attempt_path(target, b, a) for b, a in sorted(batches.items())]
    return spark.read.option("basePath", target.rstrip("/")).parquet(*paths).drop("attempt")


def read_latest(spark: SparkSession, target: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current table: for each key, the values of its latest batch."""
    log = read_all(spark, target)
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_l"))
    return latest.select(*keys, *[F.col("_l." + v).alias(v) for v in values])


def read_total(spark: SparkSession, target: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current table where each batch holds its own sums: for each key, the total over all batches."""
    return read_all(spark, target).groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
