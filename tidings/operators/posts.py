"""Operators over raw post records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import full_text
from tidings.functions.time import post_time, utc_day
from tidings.schemas import TWEETS_COLUMNS


def flatten_posts(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One flat ``Tweets`` row per raw record: ten columns copied unchanged
    from their JSON paths (a null parent gives null).  No filter, no
    deduplication.  ``keep`` appends further raw columns such as ``source_file``."""
    cols = [F.col(path).alias(name) for name, path in TWEETS_COLUMNS.items()]
    return raw.select(*cols, *[F.col(c) for c in keep])


def with_post_time(raw: DataFrame, ts_col: str = "post_ts", day_col: str | None = "day") -> DataFrame:
    """Add the parsed post time and its UTC day."""
    out = raw.withColumn(ts_col, post_time("created_at"))
    if day_col:
        out = out.withColumn(day_col, utc_day(F.col(ts_col)))
    return out


def english(raw: DataFrame, lang: str = "en") -> DataFrame:
    """Rows whose ``lang`` equals ``lang`` exactly (case-sensitive); null drops."""
    return raw.where(F.col("lang") == F.lit(lang))


def with_full_text(raw: DataFrame, col: str = "full_text") -> DataFrame:
    return raw.withColumn(col, full_text())


_DISTINCT_ORDER = ["source_file", "created_at", "lang", "text"]


def distinct_posts(raw: DataFrame, columns: list[str] = ()) -> DataFrame:
    """One row per non-null ``id``: the copy with the greatest ``source_file``,
    then ``created_at``, ``lang``, ``text`` (null smallest); ``columns`` (other
    top-level raw columns to keep) break any remaining tie.

    Runs as a partial and final aggregate, so copies are reduced before the
    shuffle and a repeated id never gathers more than one row per task.  Only
    the listed columns travel through the shuffle; narrow struct columns
    before calling to prune further.
    """
    keep = _DISTINCT_ORDER + [c for c in columns if c not in _DISTINCT_ORDER]
    best = (
        raw.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct(*[F.col(c) for c in keep])).alias("_best"))
    )
    return best.select("id", *[F.col(f"_best.{c}").alias(c) for c in keep])
