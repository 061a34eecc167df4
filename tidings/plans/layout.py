"""Posts stored so that one day or one author is read from few places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.config import fresh_output_dir
from tidings.functions.time import post_time, utc_day
from tidings.operators.posts import flatten_posts
from tidings.operators.snake import snake_ordered
from tidings.sources.files import scan_parquet, sink_parquet
from tidings.sources.tables import read_raw_posts

ROWS_PER_FILE = 1_000_000


def store_by_day_and_author(raw: DataFrame, out_dir: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write the flat posts plus ``day`` to ``out_dir/Tweets``, replacing the table.

    Files follow a winding path through days and authors, so the least and greatest values
    kept with each file let a filter on either column skip most of them."""
    posts = flatten_posts(raw).withColumn("day", utc_day(post_time("tweet_created_at")))
    placed = snake_ordered(posts.withColumn("_day", F.unix_date("day")), "_day", "user_id", rows_per_file)
    return sink_parquet(placed.drop("_day"), out_dir, "Tweets")


def tweets_by_day_and_author_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_output_dir(spark, "tweets_by_day_and_author")
    store_by_day_and_author(read_raw_posts(spark, root), out_dir)
    return scan_parquet(spark, out_dir, "Tweets")
