"""Small helpers about sizes, ranking and lineage that several operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir

# Largest dimension (in rows and in characters) that is ever sent whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_SIZE_LIMIT = 1 << 26


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows``
    rows and :data:`BROADCAST_SIZE_LIMIT` characters; a larger side is left to a
    shuffle join."""
    size = F.coalesce(F.sum(F.length(F.to_json(F.struct("*")))), F.lit(0))
    n, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), size).first()
    return F.broadcast(df) if n <= max_rows and size <= BROADCAST_SIZE_LIMIT else df


def saved(df: DataFrame, by: str | None = None) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.  Beside its
    lineage this also renews Spark's size estimate, which a loop of joins on
    checkpoints would multiply without end.  Rows are stored by the column ``by``,
    if given, so that reading one of its values leaves out the others."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/saved-{uuid.uuid4().hex}"
    if by is None:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    The limit runs as a distributed top-k (each task keeps k rows); numbering
    happens on those k rows only.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` without gathering rows in one task.

    Rows are range-partitioned and sorted, materialised with a reliable
    checkpoint (so row positions are stable if a task is retried), and each
    partition's offset is the running total of the partition sizes, a table
    with one row per partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    ).checkpoint()
    sizes = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")).alias(
            "_offset"
        ),
    )
    ranked = positioned.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("long")).drop(
        "_pid", "_pos", "_offset"
    )
