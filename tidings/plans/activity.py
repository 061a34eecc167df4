"""Per-day, per-language and per-file activity of distinct posts and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import full_text
from tidings.functions.time import delivery_week, post_time, utc_day, utc_hour, week_start, weekday_monday_first
from tidings.operators.posts import distinct_posts, with_post_time
from tidings.sources.tables import read_raw_posts


def _norm_lang(c: str = "lang"):
    return F.lower(F.trim(F.col(c)))


def daily_counts_by_lang(raw: DataFrame) -> DataFrame:
    """``(day, lang, n_posts, n_retweets)`` over distinct posts; ``lang`` is
    lower-cased and trimmed, null is its own group."""
    posts = with_post_time(distinct_posts(raw, ["retweeted_status"])).where(F.col("day").isNotNull())
    return posts.groupBy("day", _norm_lang().alias("lang")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("retweeted_status").isNotNull()).alias("n_retweets")
    )


def hourly_activity(raw: DataFrame) -> DataFrame:
    """``(weekday, hour, n_posts, share)`` of distinct posts by UTC weekday and hour."""
    posts = with_post_time(distinct_posts(raw)).where(F.col("post_ts").isNotNull())
    counts = posts.groupBy(weekday_monday_first("day").alias("weekday"), utc_hour("post_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_posts")
    )
    # at most 7 x 24 rows, so the total is a small unpartitioned window
    total = F.sum("n_posts").over(Window.partitionBy())
    return counts.select("weekday", "hour", "n_posts", (F.col("n_posts") / total).alias("share"))


def weekly_file_volume(raw: DataFrame) -> DataFrame:
    """``(delivery_week, n_files, n_rows, n_null_posts, n_corrupt, n_late)`` per delivery."""
    rows = raw.select(
        delivery_week("source_file").alias("delivery_week"),
        "source_file",
        "id",
        "_corrupt_record",
        utc_day(post_time("created_at")).alias("day"),
    )
    late = F.col("day") < F.date_sub(F.col("delivery_week"), 7)
    return rows.groupBy("delivery_week").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("id").isNull()).alias("n_null_posts"),
        F.count_if(F.col("_corrupt_record").isNotNull()).alias("n_corrupt"),
        F.count_if(late).alias("n_late"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """``(tweet_id, source_file, post_day, delivery_week, weeks_late)`` for copies
    delivered at least a week after the week of their post."""
    rows = raw.where(F.col("id").isNotNull()).select(
        F.col("id").alias("tweet_id"),
        "source_file",
        utc_day(post_time("created_at")).alias("post_day"),
        delivery_week("source_file").alias("delivery_week"),
    )
    weeks_late = (F.datediff("delivery_week", week_start("post_day")) / 7 - 1).cast("int")
    return (
        rows.withColumn("weeks_late", weeks_late)
        .where(F.col("weeks_late") >= 1)
        .dropDuplicates(["tweet_id", "source_file"])
    )


def duplicate_posts_report(raw: DataFrame) -> DataFrame:
    """``(tweet_id, n_copies, n_files, n_versions, first_file, last_file)`` for
    ids delivered more than once; versions compare every column but the file."""
    # a version is the whole row but the file; null fields compare equal
    version = F.struct(*[F.col(c) for c in raw.columns if c != "source_file"])
    rows = raw.where(F.col("id").isNotNull()).select(F.col("id").alias("tweet_id"), "source_file", version.alias("_v"))
    return (
        rows.groupBy("tweet_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("source_file").alias("n_files"),
            F.count_distinct("_v").alias("n_versions"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .where(F.col("n_copies") > 1)
    )


def post_length_stats(raw: DataFrame) -> DataFrame:
    """Length of the full text in code points per (lang, kind) of distinct posts."""
    posts = distinct_posts(raw, ["extended_tweet", "retweeted_status", "quoted_status"])
    text = full_text()
    kind = (
        F.when(F.col("retweeted_status").isNotNull(), "retweet")
        .when(F.col("quoted_status").isNotNull(), "quote")
        .otherwise("original")
    )
    rows = posts.where(text.isNotNull()).select(
        _norm_lang().alias("lang"),
        kind.alias("kind"),
        F.char_length(text).alias("len"),
        F.col("extended_tweet.full_text").isNotNull().alias("ext"),
    )
    # Exact lower median from a histogram of lengths: one row per (group,
    # length), so no group's values are ever gathered in one task.
    hist = rows.groupBy("lang", "kind", "len").agg(F.count(F.lit(1)).alias("_c"), F.count_if("ext").alias("_e"))
    w_cum = Window.partitionBy("lang", "kind").orderBy("len").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("lang", "kind")
    hist = hist.select(
        "*", F.sum("_c").over(w_cum).alias("_cum"), F.sum("_c").over(w_all).alias("_tot")
    )
    return hist.groupBy("lang", "kind").agg(
        F.sum("_c").alias("n_posts"),
        (F.sum(F.col("len") * F.col("_c")) / F.sum("_c")).alias("mean_len"),
        F.min("len").cast("int").alias("min_len"),
        F.max("len").cast("int").alias("max_len"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_tot"), F.col("len"))).cast("int").alias("median_len"),
        (F.sum("_e") / F.sum("_c")).alias("share_extended"),
    )


def retweet_share_daily(raw: DataFrame, lang: str = "en") -> DataFrame:
    """``(day, n_posts, n_retweets, n_quotes, retweet_share)`` of distinct English posts."""
    posts = with_post_time(distinct_posts(raw, ["retweeted_status", "quoted_status"]))
    posts = posts.where((F.col("lang") == lang) & F.col("day").isNotNull())
    out = posts.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("retweeted_status").isNotNull()).alias("n_retweets"),
        F.count_if(F.col("quoted_status").isNotNull()).alias("n_quotes"),
    )
    return out.withColumn("retweet_share", F.col("n_retweets") / F.col("n_posts"))


def verified_share_daily(raw: DataFrame, lang: str = "en") -> DataFrame:
    """``(day, n_posts, n_verified, n_unknown, verified_share)`` by the profile on each post."""
    posts = with_post_time(distinct_posts(raw, ["user"]))
    posts = posts.where((F.col("lang") == lang) & F.col("day").isNotNull())
    out = posts.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("user.verified")).alias("n_verified"),
        F.count_if(F.col("user.verified").isNull()).alias("n_unknown"),
    )
    return out.withColumn("verified_share", F.col("n_verified") / F.col("n_posts"))


def reach_daily(raw: DataFrame, lang: str = "en") -> DataFrame:
    """``(day, n_posts, reach, unique_reach, n_authors)``: follower counts of
    authors of distinct English posts.  Per-author maxima are reduced first, so
    a prolific account adds one row per day to the second aggregate."""
    posts = with_post_time(distinct_posts(raw, ["user"]))
    posts = posts.where((F.col("lang") == lang) & F.col("day").isNotNull()).select(
        "day", F.col("user.id").alias("uid"), F.coalesce(F.col("user.followers_count"), F.lit(0)).alias("f")
    )
    per_author = posts.groupBy("day", "uid").agg(F.count(F.lit(1)).alias("_n"), F.sum("f").alias("_sum"), F.max("f").alias("_max"))
    return per_author.groupBy("day").agg(
        F.sum("_n").cast("long").alias("n_posts"),
        F.sum("_sum").cast("long").alias("reach"),
        F.coalesce(F.sum(F.when(F.col("uid").isNotNull(), F.col("_max"))), F.lit(0)).cast("long").alias("unique_reach"),
        F.count("uid").alias("n_authors"),
    )


# -- jobs ---------------------------------------------------------------------


def daily_counts_by_lang_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_counts_by_lang(read_raw_posts(spark, root))


def hourly_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_activity(read_raw_posts(spark, root))


def weekly_file_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_file_volume(read_raw_posts(spark, root))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(read_raw_posts(spark, root))


def duplicate_posts_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_posts_report(read_raw_posts(spark, root))


def post_length_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return post_length_stats(read_raw_posts(spark, root))


def retweet_share_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return retweet_share_daily(read_raw_posts(spark, root))


def verified_share_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return verified_share_daily(read_raw_posts(spark, root))


def reach_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return reach_daily(read_raw_posts(spark, root))
