"""Posts that their authors deleted, taken out of all stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.common import global_rank, saved
from tidings.operators.posts import english, flatten_posts, with_post_time
from tidings.operators.profiles import profile_snapshots
from tidings.operators.series import fill_day_gaps
from tidings.operators.words import count_words, remove_stopwords, word_rows
from tidings.plans.etl import build_users
from tidings.plans.timeline import daily_post_counts
from tidings.plans.words import word_counts
from tidings.sources.files import scan_parquet, sink_parquet

KEYS = {"Tweets": None, "Users": "user_id", "WordCounts": "word", "DailyCounts": "day"}


class DeletionError(RuntimeError):
    """Raised when a deleted post is still stored."""


def store_tables(raw: DataFrame, stop_words: DataFrame, folder: str) -> None:
    """Write the four tables that :func:`honour_deletions` keeps free of deleted posts."""
    tables = {"Tweets": flatten_posts(raw), "Users": build_users(raw), "WordCounts": word_counts(raw, stop_words), "DailyCounts": daily_post_counts(raw)}
    for name, table in tables.items():
        sink_parquet(table, folder, name)


def changed_rows(before: DataFrame, after: DataFrame, key: str | None) -> int:
    """Rows whose ``key`` is in both tables with other values.  A word's rank isn't compared."""
    if key is None:
        return 0
    values = F.struct(*[c for c in before.columns if c not in (key, "rank")])
    old, new = (t.select(F.col(key).alias("_key"), values.alias(name)) for t, name in ((before, "_old"), (after, "_new")))
    return old.join(new, "_key").where(~F.col("_old").eqNullSafe(F.col("_new"))).count()


def honour_deletions(spark: SparkSession, folder: str, raw: DataFrame, deleted: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Take the posts in ``deleted`` (tweet_id) out of the tables under ``folder``, which
    were made from ``raw``.  Returns (table_name, n_before, n_after, n_changed).

    Only users, words and days of deleted posts are worked out anew, from the records
    that are left.  So a stopped run can be repeated, and a second run changes
    nothing.  Every table is replaced as a whole and keeps no old file.  Fails with
    :class:`DeletionError` if a deleted id is still there."""
    ids = saved(deleted.select(F.col("tweet_id").alias("_gone")).where("_gone IS NOT NULL").distinct())
    # few records, of which users, words and days are read
    gone = saved(raw.join(ids, F.col("id") == F.col("_gone"), "left_semi"))
    left = raw.join(ids, F.col("id") == F.col("_gone"), "left_anti")

    # What is worked out anew is limited to the keys of ``gone`` after its aggregate.
    # Spark does that before it if the keys are few enough to be broadcast; otherwise
    # a key with very many records is reduced before it is shuffled.

    def users(stored: DataFrame) -> DataFrame:
        seen = saved(profile_snapshots(gone).select(F.col("user_id").alias("_user")).distinct())
        anew = build_users(left).join(seen, F.col("user_id") == F.col("_user"), "left_semi")
        return stored.join(seen, F.col("user_id") == F.col("_user"), "left_anti").unionByName(anew)

    def words(stored: DataFrame) -> DataFrame:
        used = saved(word_rows(english(gone)).select(F.col("word").alias("_word")).distinct())
        anew = count_words(word_rows(english(left))).join(used, F.col("word") == F.col("_word"), "left_semi")
        others = stored.select("word", "n").join(used, F.col("word") == F.col("_word"), "left_anti")
        return global_rank(others.unionByName(remove_stopwords(anew, stop_words)), [F.desc("n"), F.asc("word")])

    def days(stored: DataFrame) -> DataFrame:
        touched = saved(with_post_time(gone).where("day IS NOT NULL").select(F.col("day").alias("_day")).distinct())
        counts = [F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("lang") == "en").alias("n_english")]
        anew = with_post_time(left).groupBy("day").agg(*counts).join(touched, F.col("day") == F.col("_day"), "left_semi")
        others = stored.where("n_posts > 0").join(touched, F.col("day") == F.col("_day"), "left_anti")
        # saved, as filling the gaps reads the series twice
        return fill_day_gaps(saved(others.unionByName(anew)), ["n_posts", "n_english"])

    def posts(stored: DataFrame) -> DataFrame:
        return stored.join(ids, F.col("tweet_id") == F.col("_gone"), "left_anti")

    steps: dict[str, Callable[[DataFrame], DataFrame]] = {"Users": users, "WordCounts": words, "DailyCounts": days, "Tweets": posts}
    report = []
    for name, step in steps.items():
        before = scan_parquet(spark, folder, name)
        after = saved(step(before).select(*before.columns))
        report.append((name, before.count(), after.count(), changed_rows(before, after, KEYS[name])))
        sink_parquet(after, folder, name)
    if not scan_parquet(spark, folder, "Tweets").join(ids, F.col("tweet_id") == F.col("_gone"), "left_semi").isEmpty():
        raise DeletionError("deleted posts are still stored")
    return spark.createDataFrame(report, "table_name string, n_before bigint, n_after bigint, n_changed bigint")
