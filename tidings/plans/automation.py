"""Accounts that behave like automated posters, learned from reviewed accounts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import full_text
from tidings.functions.time import utc_hour
from tidings.operators.common import saved
from tidings.operators.posts import distinct_posts, with_post_time
from tidings.plans.etl import build_users
from tidings.sources.tables import read_raw_posts, read_table

FEATURES = ["posts_per_day", "active_hours", "regular_gaps", "repeated_texts", "retweet_share", "quick_retweets", "says_automated"]
# Retweets this soon after the original count as quick.
QUICK_SECONDS = 60
SELF_DESCRIBED = r"\b(automat\w*|auto|bots?|ticker|feed)\b|every few minutes"


def account_features(raw: DataFrame) -> DataFrame:
    """``(user_id, n_posts, *FEATURES)`` per author of distinct posts.

    Gaps between posts are taken within a day, so a very active account is spread
    over its days; everything else is an aggregate.  Texts are compared without
    links and numbers."""
    posts = with_post_time(distinct_posts(raw, ["user", "extended_tweet", "retweeted_status"])).where("user.id IS NOT NULL AND post_ts IS NOT NULL")
    rows = posts.select(
        F.col("user.id").alias("user_id"),
        "day",
        "post_ts",
        utc_hour("post_ts").alias("_hour"),
        F.xxhash64(F.regexp_replace(F.lower(full_text()), r"https?://\S+|[0-9]+", "")).alias("_text"),
        F.col("retweeted_status").isNotNull().alias("_retweet"),
        F.xxhash64("retweeted_status.user.id", "retweeted_status.text").alias("_original"),
        F.xxhash64("user.id", "text").alias("_own"),
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("post_ts")
    gaps = rows.withColumn("_gap", F.unix_seconds("post_ts") - F.unix_seconds(F.lag("post_ts").over(in_day))).where("_gap > 0")
    # gaps within about five per cent of each other are alike
    alike = gaps.groupBy("user_id", F.round(F.ln("_gap") / 0.05).alias("_like")).agg(F.count(F.lit(1)).alias("_n"))
    regular = alike.groupBy("user_id").agg(((F.max("_n") - 1) / F.sum("_n")).alias("regular_gaps"))

    texts = rows.groupBy("user_id", "_text").agg(F.count(F.lit(1)).alias("_n")).groupBy("user_id").agg(
        F.sum("_n").alias("n_posts"), (1 - F.count(F.lit(1)) / F.sum("_n")).alias("repeated_texts")
    )
    written = rows.groupBy(F.col("_own").alias("_original")).agg(F.min("post_ts").alias("_written"))
    delay = F.unix_seconds("post_ts") - F.unix_seconds("_written")
    quick = rows.where("_retweet").join(written, "_original", "left").groupBy("user_id").agg(F.avg(F.when(delay.between(0, QUICK_SECONDS), 1.0).otherwise(0.0)).alias("quick_retweets"))
    rhythm = rows.groupBy("user_id").agg(
        (F.count(F.lit(1)) / F.count_distinct("day")).alias("posts_per_day"),
        F.count_distinct("_hour").cast("double").alias("active_hours"),
        F.avg(F.col("_retweet").cast("double")).alias("retweet_share"),
    )
    about = F.lower(F.concat_ws(" ", F.regexp_replace("user_screen_name", "_", " "), "user_description"))
    profiles = build_users(raw).select("user_id", about.rlike(SELF_DESCRIBED).cast("double").alias("says_automated"))
    found = texts.join(rhythm, "user_id")
    for part in (regular, quick, profiles):
        found = found.join(part, "user_id", "left")
    return found.select("user_id", "n_posts", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in FEATURES])


def reviewed_accounts(reviews: DataFrame) -> DataFrame:
    """``(user_id, automated)``: 1.0 or 0.0 by most reviewers, each counting once with the
    latest clear verdict.  Accounts with a tie are left out."""
    verdict = F.lower(F.trim("verdict"))
    clear = reviews.where(verdict.isin("automated", "human")).groupBy("user_id", "reviewer").agg(F.max(F.struct("reviewed_at", verdict.alias("verdict"))).alias("_last"))
    share = clear.groupBy("user_id").agg(F.avg((F.col("_last.verdict") == "automated").cast("double")).alias("_share"))
    return share.where("_share != 0.5").select("user_id", (F.col("_share") > 0.5).cast("double").alias("automated"))


def fit_automation(features: DataFrame, reviewed: DataFrame, seed: int = 5) -> PipelineModel:
    """A random forest over the reviewed accounts among ``features``."""
    forest = RandomForestClassifier(labelCol="automated", featuresCol="_features", numTrees=100, maxDepth=5, seed=seed)
    known = features.join(reviewed, "user_id").orderBy("user_id")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="_features"), forest]).fit(known)


def bot_account_detection(features: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """``features`` with ``score``, the estimated chance that the account is automated,
    and ``is_bot`` where it reaches ``threshold``."""
    scored = model.transform(features).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*features.columns, "score", (F.col("score") >= threshold).alias("is_bot"))


def bot_account_detection_job(spark: SparkSession, root: str) -> DataFrame:
    """Every author of the main and the theme collection, judged by a model of the
    reviewed accounts."""
    posts = read_raw_posts(spark, root).unionByName(read_raw_posts(spark, root, "theme_tweets"))
    features = saved(account_features(posts))
    return bot_account_detection(features, fit_automation(features, reviewed_accounts(read_table(spark, root, "account_reviews"))))
