"""Whole texts for posts whose text was cut."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import full_text
from tidings.plans.publish import original_text
from tidings.sources.tables import read_raw_posts

ELLIPSIS = "…"
# Texts are looked up by this many first characters before whole beginnings are compared.
ANCHOR = 16


def shown_text() -> Column:
    """Text of a record; for a retweet that of its original."""
    return F.when(F.col("retweeted_status").isNotNull(), original_text()).otherwise(full_text())


def restore_cut_texts(raw: DataFrame) -> DataFrame:
    """``(tweet_id, cut_text, full_text)`` for every distinct post and text that
    ends in an ellipsis: the one known whole text that continues it, else null.

    Whole texts are cut to the lengths in which a visible part with the same first
    characters occurs, and meet the visible parts by equality, so no text is
    compared with all others.  Copies of a text count as one."""
    texts = raw.select("id", F.explode(F.array(shown_text(), full_text("quoted_status.extended_tweet.full_text", "quoted_status.text"))).alias("text"))
    whole = texts.where(~F.col("text").endswith(ELLIPSIS)).select("text").distinct()
    cut = raw.select(F.col("id").alias("tweet_id"), shown_text().alias("cut_text")).where(
        F.col("cut_text").endswith(ELLIPSIS) & F.col("tweet_id").isNotNull()
    ).distinct()
    cut = cut.withColumn("_seen", F.expr("substring(cut_text, 1, length(cut_text) - 1)"))

    parts = cut.where("_seen != ''").select("_seen", F.length("_seen").alias("_size"), F.substring("_seen", 1, ANCHOR).alias("_anchor")).distinct()
    long = parts.where(F.col("_size") >= ANCHOR).groupBy("_anchor").agg(F.collect_set("_size").alias("_sizes"))
    short = parts.where(F.col("_size") < ANCHOR).agg(F.collect_set("_size").alias("_few"))  # at most ANCHOR - 1 lengths
    beginnings = (
        whole.withColumn("_anchor", F.substring("text", 1, ANCHOR))
        .join(long, "_anchor", "left")
        .join(F.broadcast(short))
        .select("text", F.explode(F.concat(F.coalesce("_sizes", F.array().cast("array<int>")), "_few")).alias("_size"))
        .where(F.length("text") > F.col("_size"))
        .select(F.expr("substring(text, 1, _size)").alias("_seen"), "text")
    )
    # the least and the greatest continuation are enough to tell one from several
    known = (
        beginnings.join(parts.select("_seen"), "_seen", "left_semi")
        .groupBy("_seen")
        .agg(F.min("text").alias("_least"), F.max("text").alias("_most"))
        .where(F.col("_least") == F.col("_most"))
    )
    return cut.join(known, "_seen", "left").select("tweet_id", "cut_text", F.col("_least").alias("full_text"))


def restore_cut_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Cut texts of all three collections, restored from any of them."""
    posts = read_raw_posts(spark, root)
    for name in ("speaker_tweets", "theme_tweets"):
        posts = posts.unionByName(read_raw_posts(spark, root, name))
    return restore_cut_texts(posts)
