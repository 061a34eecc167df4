"""Small stored summaries of posts, and totals at every level of detail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir, fresh_output_dir
from tidings.functions.time import week_start
from tidings.operators.posts import with_post_time
from tidings.plans.publish import clean_posts
from tidings.sources.tables import read_if_present, read_raw_posts

# Sketch sizes.  2^14 HyperLogLog registers have a standard error of 0.8%, so 5%
# are six of them; with k = 2000 a median's rank is off by under 0.2%.
HLL_BITS = 14
KLL_SIZE = 2000


def weekly_summary(raw: DataFrame) -> DataFrame:
    """One row per week (Monday, UTC) of the records with an author and a time:
    their number, a sketch of the distinct authors and one of the follower counts."""
    rows = with_post_time(raw).where(F.col("user.id").isNotNull() & F.col("day").isNotNull())
    narrow = rows.select(week_start("day").alias("week"), F.col("user.id").alias("_author"), F.col("user.followers_count").alias("_followers"))
    return narrow.groupBy("week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg("_author", HLL_BITS).alias("authors"),
        F.kll_sketch_agg_bigint("_followers", KLL_SIZE).alias("followers"),
    )


def merged_summaries(rows: DataFrame, key: Column) -> DataFrame:
    """Summaries of the same ``key`` put together; an author in several counts once."""
    return rows.groupBy(key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_union_agg("authors").alias("authors"),
        F.kll_merge_agg_bigint("followers", KLL_SIZE).alias("followers"),
    )


def add_to_weekly_summary(spark: SparkSession, path: str, raw: DataFrame) -> None:
    """Bring the records of a new delivery into the summary stored at ``path``,
    one folder and one row per week.

    Older posts are not read again: the new records are summarised and merged with
    the stored rows of their weeks, and only those weeks are replaced.  Each
    delivery must be added once."""
    ensure_checkpoint_dir(spark)
    new = weekly_summary(raw).checkpoint()
    stored = read_if_present(spark, path)
    if stored is not None:
        touched = [r.week for r in new.select("week").collect()]
        new = merged_summaries(new.unionByName(stored.where(F.col("week").isin(touched))), F.col("week")).checkpoint()
    new.repartition("week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(path)


def author_totals_monthly(weeks: DataFrame) -> DataFrame:
    """``(month, n_rows, n_authors_est, median_followers)`` from stored weekly
    summaries alone.  A week belongs to the month of its Monday."""
    months = merged_summaries(weeks, F.trunc("week", "month").alias("month"))
    known = F.kll_sketch_get_n_bigint("followers") > 0
    return months.select(
        "month",
        "n_rows",
        F.hll_sketch_estimate("authors").cast("double").alias("n_authors_est"),
        F.when(known, F.kll_sketch_get_quantile_bigint("followers", F.lit(0.5))).alias("median_followers"),
    )


def activity_subtotals(posts: DataFrame) -> DataFrame:
    """Posts and distinct authors for every combination of week, language and kind
    that occurs, with all subtotals and the grand total.

    ``by_week``, ``by_lang`` and ``by_kind`` tell which columns a row keeps apart, so
    posts without a language differ from all languages together.  Posts are first
    counted per author, and only these counts are repeated for the subtotals."""
    levels = ["week", "lang", "kind"]
    per_author = posts.groupBy(week_start("day").alias("week"), "lang", "kind", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_author.cube(*levels).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in levels], F.sum("_n").alias("n_posts"), F.count_distinct("user_id").alias("n_authors")
    )
    # the grand total is there even without posts
    none = posts.sparkSession.range(1).select(
        *[F.lit(None).cast("date" if c == "week" else "string").alias(c) for c in levels],
        *[F.lit(False).alias(f"by_{c}") for c in levels],
        *[F.lit(0).cast("long").alias(c) for c in ("n_posts", "n_authors")],
    )
    keys = [f"by_{c}" for c in levels] + levels
    return totals.unionByName(none).groupBy(*keys).agg(F.max("n_posts").alias("n_posts"), F.max("n_authors").alias("n_authors"))


# -- jobs ---------------------------------------------------------------------


def author_totals_monthly_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the weekly summary and return the months made from it."""
    path = f"{out_dir or fresh_output_dir(spark, 'author_totals_monthly')}/weekly_summary"
    add_to_weekly_summary(spark, path, read_raw_posts(spark, root))
    return author_totals_monthly(spark.read.parquet(path))


def activity_subtotals_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_subtotals(clean_posts(read_raw_posts(spark, root)))
