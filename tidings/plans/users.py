"""Who posts: accounts, their profiles over time, and their reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.time import week_start
from tidings.operators.common import top_k
from tidings.operators.posts import distinct_posts, with_post_time
from tidings.operators.profiles import dedup_by_key, profile_snapshots
from tidings.plans.etl import build_users
from tidings.sources.tables import read_raw_posts


def _by_count_then_id(count_col: str) -> list[Column]:
    return [F.col(count_col).desc(), F.col("user_id").asc()]


def most_retweeted_users(raw: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, user_id, screen_name, followers, n_retweets, n_retweeters)``."""
    posts = distinct_posts(raw, ["user", "retweeted_status"]).where(F.col("retweeted_status.user.id").isNotNull())
    counts = posts.groupBy(F.col("retweeted_status.user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_retweets"), F.count_distinct("user.id").alias("n_retweeters")
    )
    top = top_k(counts, _by_count_then_id("n_retweets"), k)
    # k rows: broadcasting them bounds the profile join by k
    profiles = build_users(raw).join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    out = top.join(profiles, "user_id", "left")
    return out.select(
        F.col("rank").cast("int").alias("rank"),
        "user_id",
        F.col("user_screen_name").alias("screen_name"),
        F.col("user_followers_count").alias("followers"),
        "n_retweets",
        "n_retweeters",
    )


def most_quoted_users(raw: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, user_id, n_quotes, n_quoters)``."""
    posts = distinct_posts(raw, ["user", "quoted_status"]).where(F.col("quoted_status.user.id").isNotNull())
    counts = posts.groupBy(F.col("quoted_status.user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_quotes"), F.count_distinct("user.id").alias("n_quoters")
    )
    top = top_k(counts, _by_count_then_id("n_quotes"), k)
    return top.select(F.col("rank").cast("int").alias("rank"), "user_id", "n_quotes", "n_quoters")


def user_activity_summary(raw: DataFrame) -> DataFrame:
    """Per author of distinct posts: counts by kind, languages and active days."""
    posts = with_post_time(distinct_posts(raw, ["user", "retweeted_status", "quoted_status"]))
    posts = posts.where(F.col("user.id").isNotNull())
    return posts.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("retweeted_status").isNotNull()).alias("n_retweets"),
        F.count_if(F.col("quoted_status").isNotNull()).alias("n_quotes"),
        F.count_if(F.col("lang") == "en").alias("n_english"),
        F.count_distinct(F.lower(F.trim("lang"))).alias("n_langs"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("active_days"),
    )


def top_influencers(raw: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, user_id, screen_name, verified, followers, n_authored)``: the
    ``k`` users with most followers by their latest profile."""
    users = build_users(raw)
    order = [F.col("user_followers_count").desc_nulls_last(), F.col("user_id").asc()]
    top = top_k(users, order, k)
    authored = (
        raw.where(F.col("id").isNotNull())
        .select(F.col("user.id").alias("user_id"), "id")
        .join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.count_distinct("id").alias("n_authored"))
    )
    out = top.join(authored, "user_id", "left")
    return out.select(
        F.col("rank").cast("int").alias("rank"),
        "user_id",
        F.col("user_screen_name").alias("screen_name"),
        F.col("user_verified").alias("verified"),
        F.col("user_followers_count").alias("followers"),
        F.coalesce("n_authored", F.lit(0)).cast("long").alias("n_authored"),
    )


def _author_days(raw: DataFrame) -> DataFrame:
    dated = with_post_time(raw).where(F.col("user.id").isNotNull() & F.col("day").isNotNull())
    return dated.select(F.col("user.id").alias("user_id"), "day").distinct()


def new_users_daily(raw: DataFrame) -> DataFrame:
    """``(day, n_active, n_new, cumulative_users)`` of authors."""
    days = _author_days(raw)
    first = days.groupBy("user_id").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("n_new"))
    active = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_active"))
    joined = active.join(new, "day", "left").withColumn("n_new", F.coalesce("n_new", F.lit(0)).cast("long"))
    # one row per active day, so the running total runs over a small series
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("day", "n_active", "n_new", F.sum("n_new").over(running).cast("long").alias("cumulative_users"))


def cohort_retention(raw: DataFrame) -> DataFrame:
    """``(cohort_week, week_offset, n_users, cohort_size, retention)`` of authors
    grouped by the week of their first post."""
    weeks = _author_days(raw).select("user_id", week_start("day").alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    tagged = weeks.join(cohorts, "user_id")
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = tagged.groupBy("cohort_week", offset.alias("week_offset")).agg(F.count(F.lit(1)).alias("n_users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort_week")
    return out.withColumn("retention", F.col("n_users") / F.col("cohort_size"))


def user_screen_name_changes(raw: DataFrame) -> DataFrame:
    """Users seen under several screen names, one row per name with its first
    and last sighting."""
    snaps = profile_snapshots(raw).where(F.col("user_screen_name").isNotNull() & F.col("post_ts").isNotNull())
    names = snaps.groupBy("user_id", F.col("user_screen_name").alias("screen_name")).agg(
        F.min("post_ts").alias("first_seen"), F.max("post_ts").alias("last_seen"), F.count(F.lit(1)).alias("n_sightings")
    )
    # after the aggregate a user has one row per name, so this window is small
    n_names = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return names.withColumn("_names", n_names).where(F.col("_names") >= 2).drop("_names")


def follower_growth(raw: DataFrame) -> DataFrame:
    """``(user_id, first_followers, last_followers, change, n_sightings)``."""
    snaps = profile_snapshots(raw).where(F.col("user_followers_count").isNotNull() & F.col("post_ts").isNotNull())
    sighting = F.struct(F.col("post_ts"), F.col("user_followers_count").alias("f"))
    agg = snaps.groupBy("user_id").agg(
        F.min(sighting).alias("_first"), F.max(sighting).alias("_last"), F.count(F.lit(1)).alias("n_sightings")
    )
    return agg.select(
        "user_id",
        F.col("_first.f").alias("first_followers"),
        F.col("_last.f").alias("last_followers"),
        (F.col("_last.f") - F.col("_first.f")).alias("change"),
        "n_sightings",
    )


_TRACKED = ["user_screen_name", "user_description", "user_verified"]


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.user_screen_name").eqNullSafe(F.col(f"{b}.user_screen_name")) & F.col(
        f"{a}.user_description"
    ).eqNullSafe(F.col(f"{b}.user_description")) & F.col(f"{a}.user_verified").eqNullSafe(F.col(f"{b}.user_verified"))


def user_history_scd2(raw: DataFrame) -> DataFrame:
    """Profile versions ``(user_id, screen name, description, verified,
    valid_from, valid_to, is_current)``.

    A version starts at each snapshot whose tracked fields differ from the
    previous snapshot's (nulls equal).  Of several snapshots of one time the one
    with the greatest post id counts, then the one delivered last.  To keep a very active account from
    landing in one task, snapshots are compared within (user, day) first;
    only one summary row per user and day crosses days.
    """
    snaps = profile_snapshots(raw, keep=("source_file",)).where(F.col("post_ts").isNotNull())
    latest = [F.desc_nulls_last(c) for c in ("post_id", "source_file")] + [F.asc("role")] + [F.desc_nulls_last(c) for c in _TRACKED]
    snaps = dedup_by_key(snaps, ["user_id", "post_ts"], latest).select(
        "user_id",
        F.to_date(F.col("post_ts")).alias("_d"),
        F.struct("post_ts", *_TRACKED).alias("s"),
    )
    in_day = Window.partitionBy("user_id", "_d").orderBy("s.post_ts")
    snaps = snaps.withColumn("_prev", F.lag("s").over(in_day))
    summary = snaps.groupBy("user_id", "_d").agg(F.max("s").alias("_last"))
    across = Window.partitionBy("user_id").orderBy("_d")
    summary = summary.select("user_id", "_d", F.lag("_last").over(across).alias("_prev_day"))
    joined = snaps.join(summary, ["user_id", "_d"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day"))
    starts = joined.withColumn("_p", prev).where(F.col("_p").isNull() | ~_same("s", "_p"))
    versions = starts.select("user_id", "s.*")
    nxt = Window.partitionBy("user_id").orderBy("post_ts")
    out = versions.withColumn("valid_to", F.lead("post_ts").over(nxt))
    return out.select(
        "user_id",
        "user_screen_name",
        "user_description",
        "user_verified",
        F.col("post_ts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


# -- jobs ---------------------------------------------------------------------


def most_retweeted_users_job(spark: SparkSession, root: str) -> DataFrame:
    return most_retweeted_users(read_raw_posts(spark, root))


def most_quoted_users_job(spark: SparkSession, root: str) -> DataFrame:
    return most_quoted_users(read_raw_posts(spark, root))


def user_activity_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return user_activity_summary(read_raw_posts(spark, root))


def top_influencers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_influencers(read_raw_posts(spark, root))


def new_users_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return new_users_daily(read_raw_posts(spark, root))


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(read_raw_posts(spark, root))


def user_screen_name_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return user_screen_name_changes(read_raw_posts(spark, root))


def follower_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return follower_growth(read_raw_posts(spark, root))


def user_history_scd2_job(spark: SparkSession, root: str) -> DataFrame:
    return user_history_scd2(read_raw_posts(spark, root))
