"""Keyed upserts into a Parquet table without rewriting it whole.

The table is partitioned on its key into ``bucket=<n>`` folders, by hash or by a
rule of the caller's that keeps keys changed together in few folders.  An
upsert reads only the buckets its incoming keys touch, keeps the greatest
version per key (by an order column stored with each row), drops deleted
keys, and replaces just those buckets (dynamic partition overwrite, which puts
new files in place of those it read once all are written).  Re-applying the same
batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.sources.tables import read_if_present

DEFAULT_BUCKETS = 64


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def bucket_of(key: str | list[str], n_buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in _keys(key)]), F.lit(n_buckets)).cast("int")


DELETED = "_deleted"


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str, least: str | None = None) -> DataFrame:
    """One row per key: the greatest ``order_col`` (a struct), deleted if any row
    of the key is, with the smallest ``least`` of all its rows (null smallest).  One
    partial and final aggregate."""
    keys = _keys(key)
    others = [c for c in df.columns if c not in (*keys, order_col, DELETED, least)]
    best = F.max(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in others])).alias("_b")
    # inside a struct a null counts as a value
    lowest = [] if least is None else [F.min(F.struct(least)).alias("_l")]
    merged = df.groupBy(*keys).agg(best, F.max(DELETED).alias(DELETED), *lowest)
    kept = [] if least is None else [F.col(f"_l.{least}").alias(least)]
    return merged.select(*keys, F.col("_b._o").alias(order_col), *[F.col(f"_b.{c}").alias(c) for c in others], *kept, DELETED)


def upsert(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    key: str | list[str],
    order_col: str,
    deletes: DataFrame | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
    bucket: Column | None = None,
    least: str | None = None,
) -> None:
    """Merge ``incoming`` rows (the table's columns without ``bucket`` and
    ``_deleted``) into the table at ``path``.

    ``bucket`` is a number computed from the key, by default one of ``n_buckets``
    by hash; it must stay the same over a table's life.  Keys in ``deletes`` (a
    DataFrame with the key columns) are kept as tombstones (``_deleted`` true)
    that stay deleted in later merges; :func:`live_rows` hides them.  Of the column
    ``least`` a key keeps the smallest value that it ever had; rows stored before the
    table had that column have none there, which counts as smallest.
    """
    bucket = bucket_of(key, n_buckets) if bucket is None else bucket
    changes = incoming.withColumn(DELETED, F.lit(False))
    if deletes is not None:
        # without an order a tombstone never replaces the values of its key
        gone = deletes.select(*_keys(key)).distinct().withColumn(DELETED, F.lit(True))
        changes = changes.unionByName(gone, allowMissingColumns=True)
    current = read_if_present(spark, path, merge_columns=least is not None)
    if current is None:
        _replace_buckets(latest_per_key(changes, key, order_col, least).withColumn("bucket", bucket), path)
        return
    # computed once, though read for the folders and for the merge
    changes = changes.persist()
    try:
        # one number per folder of the table
        touched = [r.b for r in changes.select(bucket.alias("b")).distinct().collect()]
        if touched:
            existing = current.where(F.col("bucket").isin(touched)).drop("bucket")
            if least is not None and least not in existing.columns:
                existing = existing.withColumn(least, F.lit(None))
            both = existing.unionByName(changes.select(*existing.columns))
            _replace_buckets(latest_per_key(both, key, order_col, least).withColumn("bucket", bucket), path)
    finally:
        changes.unpersist()


def _replace_buckets(merged: DataFrame, path: str) -> None:
    # every touched bucket holds at least the touching key, so each is replaced;
    # a large one is written by several tasks
    writer = merged.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket").parquet(path)


def live_rows(table: DataFrame) -> DataFrame:
    """Rows of a bucketed table that are not deleted, without bookkeeping columns."""
    return table.where(~F.col(DELETED)).drop(DELETED, "bucket")
