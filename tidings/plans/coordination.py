"""Accounts that again and again pass on the same messages at nearly the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import post_time
from tidings.operators.common import saved
from tidings.operators.graph import connected_components
from tidings.sources.tables import read_raw_posts

SECONDS = 60
LEAST_MESSAGES = 3


def message_retweets(raw: DataFrame) -> DataFrame:
    """``(user_id, message, second)``: who passed on which message when, repeats
    removed.  A message is its author and exact text."""
    message = F.sha2(F.concat_ws(" ", F.col("retweeted_status.user.id").cast("string"), "retweeted_status.text"), 256)
    rows = raw.select(F.col("id"), F.col("user.id").alias("user_id"), "retweeted_status", F.unix_seconds(post_time("created_at")).alias("second"))
    known = "id IS NOT NULL AND user_id IS NOT NULL AND second IS NOT NULL AND retweeted_status.user.id IS NOT NULL AND retweeted_status.text IS NOT NULL"
    return rows.where(known).select("user_id", message.alias("message"), "second").distinct()


def partners(retweets: DataFrame, seconds: int = SECONDS, least_messages: int = LEAST_MESSAGES) -> DataFrame:
    """``(one, other)``: users who passed on at least ``least_messages`` common
    messages within ``seconds`` of each other.

    Users with fewer messages are left out first.  The others meet by message and
    stretch of ``seconds``, so a message that very many pass on is spread over time."""
    active = retweets.groupBy(F.col("user_id").alias("_user")).agg(F.count_distinct("message").alias("_n")).where(F.col("_n") >= least_messages)
    rows = saved(retweets.join(active, F.col("user_id") == F.col("_user"), "left_semi"))
    stretch = F.floor(F.col("second") / seconds)
    one = rows.select(F.col("user_id").alias("one"), "message", F.col("second").alias("_at"), stretch.alias("_stretch"))
    near = F.explode(F.sequence(stretch - 1, stretch + 1)).alias("_stretch")
    other = rows.select(F.col("user_id").alias("other"), "message", "second", near)
    close = one.join(other, ["message", "_stretch"]).where((F.col("one") < F.col("other")) & (F.abs(F.col("_at") - F.col("second")) <= seconds))
    common = close.select("one", "other", "message").distinct().groupBy("one", "other").agg(F.count(F.lit(1)).alias("_n"))
    return common.where(F.col("_n") >= least_messages).select("one", "other")


def coordinated_accounts(raw: DataFrame) -> DataFrame:
    """``(user_id, group_id, group_size, n_partners)`` of every user with a partner
    (see :func:`partners`); partners of partners are one group, named by its smallest id."""
    pairs = saved(partners(message_retweets(raw)))
    own = pairs.select(F.explode(F.array("one", "other")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_partners"))
    groups = saved(connected_components(own, pairs.select(F.col("one").alias("src"), F.col("other").alias("dst"))))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").join(own, "node").select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size", "n_partners"
    )


def coordinated_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Coordinated accounts among the authors of all three collections."""
    posts = read_raw_posts(spark, root)
    for name in ("speaker_tweets", "theme_tweets"):
        posts = posts.unionByName(read_raw_posts(spark, root, name))
    return coordinated_accounts(posts)
