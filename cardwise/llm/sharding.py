"""Balanced output shards by longest-processing-time scheduling.

Rows with equal texts form a group and stay together. Groups go, largest first,
to the shard with the least bytes so far, through a heap. Only groups large
enough to matter for the balance are scheduled one by one; their number is
bounded because they share a fixed total. The many small groups are first
gathered by a hash of their text into bundles of falling width, and each bundle
is scheduled like one group: the last and smallest ones even out the shards.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.frames import ROW, pack, unpack

ROW_BYTES = 16
BUNDLE_LEVELS = 12
SLOT_BUCKETS = 512


def row_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none for null) and a fixed cost per row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def least_loaded(sizes: dict[str, int], n_shards: int) -> dict[str, int]:
    """Shard of each item: largest first, each to the least loaded shard."""
    heap = [(0, s) for s in range(n_shards)]
    out = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        out[item] = shard
    return out


def _bundle(key: Column, per_level: int) -> Column:
    """Bundle of a small group: each level holds half the keys of the one before."""
    h = F.pmod(F.xxhash64(key, F.lit(3)), F.lit(1 << 40)) / float(1 << 40)
    level = F.least(F.floor(-F.log2(F.lit(1.0) - h)), F.lit(BUNDLE_LEVELS - 1)).cast("int")
    within = F.pmod(F.xxhash64(key, F.lit(5)), F.lit(per_level))
    return F.concat_ws("/", level, within)


def assign_shards(docs: DataFrame, n_shards: int, bundles_per_shard: int = 8) -> DataFrame:
    """All rows and columns of docs with shard (int), slot (long) and size (long).

    Rows with equal text, nulls among themselves too, share a shard. Slots count
    the rows of a shard from 0 without gaps. Repeated rows each get a slot.
    """
    per_level = n_shards * bundles_per_shard
    keyed = pack(docs, key=F.coalesce(F.md5(F.col("text").cast("binary")), F.lit("null")),
                 size=row_size(F.col("text")), order=F.xxhash64("doc_id"))
    groups = keyed.groupBy("key").agg(F.sum("size").alias("size"))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    # a group above a quarter of the mean bundle is scheduled by itself; at most
    # 4 * per_level groups can be that large
    large = F.col("size") >= max(1, total // (4 * per_level))
    items = (groups.select(F.when(large, F.col("key")).otherwise(_bundle(F.col("key"), per_level)).alias("item"),
                           "size")
             .groupBy("item").agg(F.sum("size").alias("size")).collect())
    shards = least_loaded({r["item"]: r["size"] for r in items}, n_shards)
    spark = docs.sparkSession
    table = spark.createDataFrame(list(shards.items()), "item string, shard int")
    own = F.broadcast(table.select(F.col("item").alias("key"), F.col("shard").alias("own_shard")))
    shared = F.broadcast(table.withColumnRenamed("item", "bundle"))
    placed = (keyed.withColumn("bundle", _bundle(F.col("key"), per_level))
              .join(own, "key", "left").join(shared, "bundle", "left")
              .withColumn("shard", F.coalesce("own_shard", "shard"))
              .withColumn("bucket", F.pmod("order", F.lit(SLOT_BUCKETS))))
    # slots: rank within a slice of the shard, after the rows of the slices before it
    counts = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("order"))
    slotted = (placed.select(ROW, "size", "shard", "bucket", rank.alias("rank"))
               .join(F.broadcast(offsets), ["shard", "bucket"]))  # n_shards * SLOT_BUCKETS rows at most
    return unpack(slotted, docs.columns, size=F.col("size"), shard=F.col("shard"),
                  slot=(F.col("offset") + F.col("rank") - 1).cast("long"))
