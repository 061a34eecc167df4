"""Final results read from the tables the streaming jobs maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.time import delivery_week, utc_day
from tidings.operators.profiles import dedup_by_key
from tidings.plans.merges import current_users
from tidings.schemas import TWEETS_COLUMNS
from tidings.streaming.jobs import stored_counts

SESSION_GAP_SECONDS = 30 * 60


def ingested_posts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*TWEETS_COLUMNS, "source_file")


def first_deliveries(spark: SparkSession, out_path: str) -> DataFrame:
    """The posts that the deduplicating stream passed.  One that came again after its
    id was forgotten counts with its first delivery."""
    week = F.coalesce(delivery_week("source_file"), F.lit("1970-01-01").cast("date"))
    passed = ingested_posts(spark, out_path)
    return dedup_by_key(passed.withColumn("_week", week), ["tweet_id"], [F.asc("_week")]).drop("_week")


def streamed_users(spark: SparkSession, users_path: str) -> DataFrame:
    return current_users(spark, users_path)


def daily_english_counts(spark: SparkSession, table_path: str) -> DataFrame:
    counts = stored_counts(spark, table_path)
    return counts.select(utc_day("window_start").alias("day"), F.col("n_posts").cast("long").alias("n_posts"))


def hashtag_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return stored_counts(spark, table_path).select("window_start", "hashtag", F.col("n_posts").cast("long").alias("n_posts"))


def trending_hashtags(spark: SparkSession, table_path: str, k: int = 5) -> DataFrame:
    """Top ``k`` hashtags per sliding window, by count then tag."""
    counts = hashtag_counts(spark, table_path)
    w = Window.partitionBy("window_start").orderBy(F.col("n_posts").desc(), F.col("hashtag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "hashtag", "n_posts")


def join_sessions(pieces: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join pieces (``keys``, session_start, session_end, n_posts) that don't
    overlap and are at most ``gap_seconds`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    gap = F.unix_seconds("session_start") - F.unix_seconds(F.lag("session_end").over(in_order))
    begins = F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0)
    numbered = pieces.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_posts").alias("n_posts")
    ).drop("_session")


def sessions_of(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per author of ``events`` (user_id, post_ts): a new one starts when
    the gap to the previous post exceeds ``gap_seconds``.

    Sessions are made per day first and joined across midnight, so a very
    active account is spread over its days."""
    posts = events.select(
        "user_id", utc_day("post_ts").alias("_day"), F.col("post_ts").alias("session_start"), F.col("post_ts").alias("session_end"), F.lit(1).cast("long").alias("n_posts")
    )
    per_day = join_sessions(posts, ["user_id", "_day"], gap_seconds)
    return join_sessions(per_day.drop("_day"), ["user_id"], gap_seconds)


def author_sessions(spark: SparkSession, events_path: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """:func:`sessions_of` the distinct events stored so far."""
    return sessions_of(stored_counts(spark, events_path), gap_seconds)


def line_intake_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{out_dir}/file_counts")
    return counts.groupBy("file_name").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_lines", "n_posts", "n_notices", "n_quarantined")]
    )
