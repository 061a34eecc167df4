"""Hashtags and mentions in distinct posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import full_text, hashtags, mention_handles, strip_retweet_prefix
from tidings.functions.time import week_start
from tidings.operators.posts import distinct_posts, with_post_time
from tidings.sources.tables import read_raw_posts


def hashtag_weekly_top(raw: DataFrame, k: int = 10) -> DataFrame:
    """``(week, rank, hashtag, n_posts)``: the ``k`` hashtags used by most
    distinct posts each week (Monday-based, UTC)."""
    posts = with_post_time(distinct_posts(raw, ["extended_tweet"])).where(F.col("day").isNotNull())
    tags = posts.select(week_start("day").alias("week"), F.explode(F.array_distinct(hashtags(full_text()))).alias("hashtag"))
    counts = tags.groupBy("week", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    # the rank filter lets Spark keep only k rows per week before the shuffle
    w = Window.partitionBy("week").orderBy(F.col("n_posts").desc(), F.col("hashtag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("week", F.col("rank").cast("int").alias("rank"), "hashtag", "n_posts")


def mention_counts(raw: DataFrame) -> DataFrame:
    """``(handle, n_mentions, n_posts)`` over distinct posts; a retweet's
    leading 'RT @name:' is not a mention."""
    posts = distinct_posts(raw, ["extended_tweet", "retweeted_status"])
    text = F.when(F.col("retweeted_status").isNotNull(), strip_retweet_prefix(full_text())).otherwise(full_text())
    handles = posts.select("id", F.explode(mention_handles(text)).alias("handle"))
    per_post = handles.groupBy("handle", "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_post.groupBy("handle").agg(F.sum("_n").cast("long").alias("n_mentions"), F.count(F.lit(1)).alias("n_posts"))


def hashtag_weekly_top_job(spark: SparkSession, root: str) -> DataFrame:
    return hashtag_weekly_top(read_raw_posts(spark, root))


def mention_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return mention_counts(read_raw_posts(spark, root))
