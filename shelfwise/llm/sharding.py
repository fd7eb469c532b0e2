"""Shards of near-equal size over fixed virtual slots.

Records are hashed into a fixed number of slots. A small map, stored in numbered versions,
gives the shard of every slot. Rebalancing sums the bytes of each slot and edits the map: slots
stay where they are as long as their shard has room, and only the others move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir
from shelfwise.sinks.versioned import children, exists

SLOTS = 4096


def slot_of(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS)).cast("int")


def first_map(spark: SparkSession, shards: int) -> DataFrame:
    """(``virtual_slot``, ``shard``) before any sizes are known: slots dealt out in turn."""
    return spark.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalanced(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The map edited for the slots' ``bytes`` (missing: 0) and a new number of shards.

    A shard keeps its largest slots while they fit into an equal share. The slots left over, largest
    first, go to whatever shard then holds least. All of it works on one row per slot.
    """
    known = slot_map.join(sizes.select("virtual_slot", "bytes"), "virtual_slot", "left").fillna(0, ["bytes"])
    in_shard = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    filled = known.withColumn("filled", F.sum("bytes").over(in_shard))
    total = known.agg((F.sum("bytes") / shards).alias("share"))
    filled = filled.crossJoin(F.broadcast(total)).withColumn("stays", (F.col("shard") < shards) & (F.col("filled") <= F.col("share")))

    slot = F.struct("bytes", "virtual_slot")
    kept = F.when(F.col("stays"), F.struct("shard", "bytes", "virtual_slot"))
    one = filled.agg(
        F.sort_array(F.collect_list(F.when(~F.col("stays"), slot)), asc=False).alias("loose"), F.collect_list(kept).alias("kept")
    )
    load = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate(F.filter("kept", lambda k: k["shard"] == s), F.lit(0).cast("long"), lambda a, k: a + k["bytes"]),
    )
    start = F.struct(load.alias("load"), F.array().cast("array<int>").alias("dealt"))

    def deal(state: Column, slot: Column) -> Column:
        least = F.array_position(state["load"], F.array_min(state["load"])).cast("int")
        grown = F.transform(state["load"], lambda v, i: v + F.when(i == least - 1, slot["bytes"]).otherwise(F.lit(0)))
        return F.struct(grown.alias("load"), F.concat(state["dealt"], F.array(least - 1)).alias("dealt"))

    dealt = one.select("kept", "loose", F.aggregate("loose", start, deal)["dealt"].alias("dealt"))
    moved = dealt.select(F.inline(F.arrays_zip("loose", "dealt"))).select(F.col("loose.virtual_slot").alias("virtual_slot"), F.col("dealt").alias("shard"))
    return dealt.select(F.inline("kept")).select("virtual_slot", "shard").unionByName(moved)


def save_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store a version of the map; an existing version is an error."""
    slot_map.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/version={version}")


def map_versions(spark: SparkSession, folder: str) -> tuple[int, int]:
    """The newest complete version of the map (0: none), and the highest number in use, also by a stopped write."""
    numbers = [int(name.split("=")[1]) for name in children(spark, folder) if name.startswith("version=")]
    return max((n for n in numbers if exists(spark, f"{folder}/version={n}/_SUCCESS")), default=0), max(numbers, default=0)


def slotted(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot``.

    The size is the text's UTF-8 bytes plus 8 for the id. A null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return rows.withColumn("virtual_slot", slot_of(F.col("doc_id"), F.col("text_crc32")))


def assign_shards(docs: DataFrame, shards: int = 24, folder: str | None = None) -> DataFrame:
    """Put every row into one of ``shards`` shards with nearly equal bytes in each.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` (the row's place in its shard, from 0
    without gaps) and ``virtual_slot``. The newest map in ``folder`` (default: a new one in the checkpoint folder) is edited for
    the rows' sizes and stored as its next version, so rows mostly stay in the shards of the last run. An empty folder first
    gets a map made before any sizes are known. Null ids and texts are
    placed like others; identical rows share a virtual slot.
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "slot-maps")
    rows = slotted(docs)
    sizes = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    sizes_path = new_work_dir(spark, "slot-sizes")
    sizes.write.parquet(sizes_path)
    sizes = spark.read.parquet(sizes_path)
    newest, used = map_versions(spark, folder)
    if not newest:
        newest = used = used + 1
        save_map(first_map(spark, shards), folder, newest)
    save_map(rebalanced(load_map(spark, folder, newest), sizes, shards), folder, used + 1)

    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = load_map(spark, folder, used + 1).join(sizes, "virtual_slot")
    placed = placed.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(in_slot))
        .join(F.broadcast(placed), "virtual_slot")  # one row per slot
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"), "virtual_slot"
        )
    )


def with_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` with the column ``shard`` (replacing one of that name), for writing one folder for each shard.

    Null ids and texts are placed like others.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "slot-maps")
    sizes = slotted(docs).groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    save_map(rebalanced(first_map(spark, shards), sizes, shards), folder, 1)
    slot_map = load_map(spark, folder, 1).select(F.col("virtual_slot").alias("shelfwise_slot"), F.col("shard").alias("shelfwise_shard"))
    own = slot_of(F.col("doc_id").cast("long"), F.crc32(F.coalesce("text", F.lit(""))))
    joined = docs.drop("shard").join(F.broadcast(slot_map), own == F.col("shelfwise_slot"))
    return joined.drop("shelfwise_slot").withColumnRenamed("shelfwise_shard", "shard")
