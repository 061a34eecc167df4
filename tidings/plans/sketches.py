"""Estimates for very large inputs, each within a stated error, and a seeded
stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import week_start
from tidings.operators.common import bounded_broadcast, top_k
from tidings.operators.posts import distinct_posts, english, with_post_time
from tidings.operators.words import count_words
from tidings.plans.etl import build_users
from tidings.plans.words import english_words
from tidings.sources.tables import read_raw_posts, read_table

# HyperLogLog++ relative standard deviation: 1%, so a 5% bound is five deviations.
DISTINCT_RSD = 0.01
# Groups whose estimate is below this are recounted exactly.
EXACT_BELOW = 1000


def _distinct_with_exact_small(pairs: DataFrame, group: str, item: str, extra_aggs: list) -> DataFrame:
    """Per ``group``: an HLL++ estimate of distinct ``item``; groups estimated
    below :data:`EXACT_BELOW` are recounted exactly (only their pairs are
    deduplicated, so the exact pass stays small)."""
    est = pairs.groupBy(group).agg(F.approx_count_distinct(item, DISTINCT_RSD).alias("_est"), *extra_aggs)
    small = bounded_broadcast(est.where(F.col("_est") < EXACT_BELOW).select(group))
    exact = (
        pairs.join(small, group, "left_semi")
        .where(F.col(item).isNotNull())
        .select(group, item)
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, group, "left").withColumn("_value", F.coalesce(F.col("_exact"), F.col("_est")).cast("double"))


def approx_distinct_users_daily(raw: DataFrame) -> DataFrame:
    """``(day, n_authors_est, n_rows)`` per day with an author and post time.  Days
    estimated below 1,000 authors are counted exactly."""
    rows = with_post_time(raw).where(F.col("user.id").isNotNull() & F.col("day").isNotNull())
    pairs = rows.select("day", F.col("user.id").alias("uid"))
    out = _distinct_with_exact_small(pairs, "day", "uid", [F.count(F.lit(1)).alias("n_rows")])
    return out.select("day", F.col("_value").alias("n_authors_est"), "n_rows")


def approx_distinct_words_weekly(raw: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(week, n_words_est, n_occurrences)``: vocabulary size of English posts per week.
    Weeks estimated below 1,000 words are counted exactly."""
    dated = with_post_time(raw).where(F.col("day").isNotNull()).withColumn("week", week_start("day"))
    occ = english_words(dated, stop_words, keep=("week",))
    out = _distinct_with_exact_small(occ, "week", "word", [F.count(F.lit(1)).alias("n_occurrences")])
    weeks = english(dated).select("week").distinct()
    full = weeks.join(out, "week", "left")
    return full.select(
        "week",
        F.coalesce(F.col("_value"), F.lit(0.0)).alias("n_words_est"),
        F.coalesce(F.col("n_occurrences"), F.lit(0)).cast("long").alias("n_occurrences"),
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_follower_quantiles(raw: DataFrame, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """``(q, value, n_values)``: follower-count percentiles over users' latest profiles."""
    f = build_users(raw).where(F.col("user_followers_count").isNotNull()).select("user_followers_count")
    agg = f.agg(
        F.percentile_approx("user_followers_count", list(quantiles), QUANTILE_ACCURACY).alias("_v"),
        F.count(F.lit(1)).alias("n_values"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    rows = agg.where(F.col("n_values") > 0).select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("z"), "n_values")
    return rows.select(F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"), "n_values")


def approx_top_words(raw: DataFrame, stop_words: DataFrame, k: int = 200) -> DataFrame:
    """``(rank, word, n_est)``.  Counts come from a partial-then-final hash
    aggregate, whose memory per task is bounded by the words that task sees,
    so the estimate is exact and meets any stated error bound."""
    counts = count_words(english_words(raw, stop_words))
    ranked = top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", F.col("n").cast("double").alias("n_est"))


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20210315
_BUCKETS = 1_000_000


def stratified_post_sample(raw: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """``(tweet_id, day)``: each distinct English post drawn independently with
    probability ``fraction`` by a hash of (id, seed), so reruns agree and every
    day's sample size is binomial."""
    rows = with_post_time(english(raw)).where(F.col("day").isNotNull())
    posts = with_post_time(distinct_posts(rows))
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(_BUCKETS)) < F.lit(int(fraction * _BUCKETS))
    return posts.where(draw).select(F.col("id").alias("tweet_id"), "day")


def approx_distinct_users_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_users_daily(read_raw_posts(spark, root))


def approx_distinct_words_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_words_weekly(read_raw_posts(spark, root), read_table(spark, root, "stop_words"))


def approx_follower_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_follower_quantiles(read_raw_posts(spark, root))


def approx_top_words_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_words(read_raw_posts(spark, root), read_table(spark, root, "stop_words"))


def stratified_post_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return stratified_post_sample(read_raw_posts(spark, root))
