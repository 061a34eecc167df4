"""Even shards of documents by longest-processing-time scheduling.

Equal texts stay together.  Groups are placed largest first, each on the least
loaded shard, with a heap.  Only groups that matter for balance are placed one
by one; the many small ones are first bundled by hash, so the heap sees a
number of parcels that depends on the number of shards and not on the data.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir

# Parcels per shard: a group is placed alone if it is at least this fraction of
# an even shard, so at most PARCELS groups per shard are.
PARCELS = 1000


def schedule(sizes: list[int], shards: int) -> list[int]:
    """Shard of each item: largest first, to the shard with the least so far
    (the lowest number on a tie)."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = loads[0]
        placed[item] = shard
        heapq.heapreplace(loads, (load + sizes[item], shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 8, rows_per_part: int = 1 << 14) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards of
    nearly equal bytes.

    A document weighs its UTF-8 bytes plus one.  Rows with equal texts share a
    shard, null counting as empty; a text copied so often that it outweighs a
    shard makes that shard larger.  Returns doc_id, size, text_crc32, shard and
    slot, a gapless number from 0 within the shard.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_a"),
        F.xxhash64(F.lit(1), text).alias("_b"),
    ).checkpoint()
    groups = rows.groupBy("_a", "_b").agg(F.sum("size").alias("_weight"))
    whole = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("n")).first()
    alone = F.col("_weight") * (shards * PARCELS) >= whole.bytes
    bundle = F.pmod("_a", F.lit(shards * PARCELS))
    # at most shards * PARCELS rows of either kind, whatever the input
    parcels = (
        groups.groupBy(F.when(alone, F.col("_a")).otherwise(bundle).alias("a"), F.when(alone, F.col("_b")).alias("b"))
        .agg(F.sum("_weight").alias("weight"))
        .orderBy("a", "b")
        .collect()
    )
    placed = schedule([p.weight for p in parcels], shards)
    schema = "_pa bigint, _pb bigint, _shard int"
    single = spark.createDataFrame([(p.a, p.b, s) for p, s in zip(parcels, placed) if p.b is not None], schema)
    bundled = spark.createDataFrame([(p.a, None, s) for p, s in zip(parcels, placed) if p.b is None], schema)
    sharded = (
        rows.join(F.broadcast(single), (F.col("_a") == F.col("_pa")) & (F.col("_b") == F.col("_pb")), "left")
        .withColumnRenamed("_shard", "_single")
        .drop("_pa", "_pb")
        .join(F.broadcast(bundled.drop("_pb")), bundle == F.col("_pa"), "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("_single", "_shard").alias("shard"), "_a")
    )
    # number the rows part by part, each part after the rows of those before it
    parts = max(1, -(-whole.n // (shards * rows_per_part)))
    sharded = sharded.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    counts = sharded.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n")
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id", "_a")) - 1
    return (
        sharded.withColumn("_within", within)
        .join(counts.withColumn("_before", before), ["shard", "_part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("_before") + F.col("_within")).cast("long").alias("slot"))
    )
