"""Tables for analysts: clean posts by day, how messages spread, and what users
say about themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.config import fresh_output_dir
from tidings.functions.text import WHITESPACE_RUN, full_text, words
from tidings.functions.time import post_time, utc_day
from tidings.operators.words import remove_stopwords
from tidings.plans.etl import build_users
from tidings.sources.files import sink_parquet
from tidings.sources.tables import read_raw_posts, read_table

ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def any_post_time(created_at: str) -> Column:
    """Post time from the stream's own form or from ISO-8601 in UTC; else null."""
    iso = F.when(F.col(created_at).rlike(ISO_TIME), F.try_to_timestamp(F.col(created_at), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    return F.coalesce(post_time(created_at), iso)


def plain_text(text: Column) -> Column:
    """Text with the three escaped characters decoded once and single spaces."""
    for escaped, character in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        text = F.replace(text, F.lit(escaped), F.lit(character))
    return F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))


def original_text() -> Column:
    """Whole text of the post that a retweet repeats."""
    return full_text("retweeted_status.extended_tweet.full_text", "retweeted_status.text")


def clean_posts(raw: DataFrame) -> DataFrame:
    """One row per post id, from the copy delivered last; among copies in one
    file the greatest row.  A retweet has its original's text, which isn't cut."""
    retweet, quote = F.col("retweeted_status").isNotNull(), F.col("quoted_status").isNotNull()
    posted_at = any_post_time("created_at")
    row = [
        posted_at.alias("posted_at"),
        utc_day(posted_at).alias("day"),
        F.lower(F.trim("lang")).alias("lang"),
        F.when(retweet, "retweet").when(quote, "quote").otherwise("original").alias("kind"),
        plain_text(F.when(retweet, original_text()).otherwise(full_text())).alias("full_text"),
        F.col("user.id").alias("user_id"),
        F.col("retweeted_status.user.id").alias("retweeted_user_id"),
        F.col("quoted_status.user.id").alias("quoted_user_id"),
    ]
    best = raw.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("tweet_id")).agg(F.max(F.struct("source_file", *row)).alias("_row"))
    return best.select("tweet_id", "_row.*").drop("source_file")


def message_spread(posts: DataFrame) -> DataFrame:
    """Per retweeted message (its author and exact text): retweets, retweeters,
    first and last time, and minutes until half of the retweets were made.

    The half-way time is found in counts per day, then in counts per second of
    that day alone, so a message with very many retweets stays spread out."""
    message = ["author_id", "full_text"]
    shared = posts.select(
        F.col("retweeted_status.user.id").alias("author_id"),
        original_text().alias("full_text"),
        "id",
        F.col("user.id").alias("_user"),
        post_time("created_at").alias("_at"),
    ).where(F.col("id").isNotNull() & F.col("author_id").isNotNull() & F.col("full_text").isNotNull())
    retweeters = shared.groupBy(*message).agg(F.count_distinct("_user").alias("n_retweeters"))
    retweets = shared.groupBy(*message, "id").agg(F.min("_at").alias("_at"))
    per_second = retweets.groupBy(*message, "_at").agg(F.count(F.lit(1)).alias("_n")).withColumn("_day", utc_day("_at"))
    per_day = per_second.groupBy(*message, "_day").agg(
        F.sum("_n").alias("_n"), F.min("_at").alias("_first"), F.max("_at").alias("_last")
    )

    timed = F.when(F.col("_day").isNotNull(), F.col("_n")).otherwise(0)
    whole = Window.partitionBy(*message)
    until = whole.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        per_day.withColumn("_half", F.ceil(F.sum(timed).over(whole) / 2))
        .withColumn("_before", F.sum(timed).over(until) - timed)
        .withColumn("_holds", (F.col("_before") < F.col("_half")) & (F.col("_before") + timed >= F.col("_half")))
    )
    half_day = days.where("_holds").select(*message, "_day", (F.col("_half") - F.col("_before")).alias("_left"))
    seconds = per_second.join(half_day, [*message, "_day"]).withColumn("_upto", F.sum("_n").over(whole.orderBy("_at")))
    half_time = seconds.where(F.col("_upto") >= F.col("_left")).groupBy(*message).agg(F.min("_at").alias("_half_at"))

    totals = per_day.groupBy(*message).agg(
        F.sum("_n").cast("long").alias("n_retweets"), F.min("_first").alias("first_at"), F.max("_last").alias("last_at")
    )
    minutes = (F.unix_micros("_half_at") - F.unix_micros("first_at")) / F.lit(60e6)
    return (
        totals.join(retweeters, message)
        .join(half_time, message, "left")
        .select(*message, "n_retweets", "n_retweeters", "first_at", "last_at", minutes.alias("half_minutes"))
    )


def audience_backgrounds(raw: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per word of the users' profile descriptions: how many users have it, the
    share of verified ones, their followers, and the authors and posts among them."""
    authored = raw.where(F.col("id").isNotNull()).select(F.col("user.id").alias("user_id"), "id").distinct()
    posts = authored.groupBy("user_id").agg(F.count(F.lit(1)).alias("_posts"))
    users = build_users(raw).join(posts, "user_id", "left")
    described = users.select(
        F.explode(F.array_distinct(words("user_description"))).alias("word"),
        F.coalesce("user_verified", F.lit(False)).alias("_verified"),
        F.coalesce("user_followers_count", F.lit(0)).alias("_followers"),
        F.coalesce("_posts", F.lit(0)).alias("_posts"),
    )
    return remove_stopwords(described, stop_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(F.col("_verified").cast("double")).alias("verified_share"),
        F.sum("_followers").alias("followers"),
        F.count_if(F.col("_posts") > 0).alias("n_authors"),
        F.sum("_posts").alias("n_posts"),
    )


# -- jobs ---------------------------------------------------------------------


def clean_posts_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean posts, one folder per day, and return them as written."""
    rows = clean_posts(read_raw_posts(spark, root))
    path = sink_parquet(rows, out_dir or fresh_output_dir(spark, "clean_posts"), "clean_posts", partition_by="day")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def message_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """Spread of messages in the main collection and in the posts found by speaker name."""
    return message_spread(read_raw_posts(spark, root).unionByName(read_raw_posts(spark, root, "speaker_tweets")))


def audience_backgrounds_job(spark: SparkSession, root: str) -> DataFrame:
    return audience_backgrounds(read_raw_posts(spark, root), read_table(spark, root, "stop_words"))
