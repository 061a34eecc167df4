"""A later weekly drop delivered as raw JSON lines: parse posts, set aside bad
lines, and follow delete notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.config import fresh_output_dir
from tidings.operators.posts import flatten_posts
from tidings.sources.files import sink_parquet
from tidings.sources.lines import BLANK, MALFORMED, NOT_A_POST, classify_lines, delete_notices, parse_post_lines
from tidings.sources.tables import read_raw_posts, read_table

LINE_KEYS = ("file_name", "line_no")


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Flat ``Tweets`` rows of the post lines, keyed by ``(file_name, line_no)``."""
    posts = parse_post_lines(classify_lines(lines.select(*LINE_KEYS, "line")))
    return _flat_with_keys(posts)


def _flat_with_keys(posts: DataFrame) -> DataFrame:
    flat = flatten_posts(posts, keep=LINE_KEYS)
    cols = [c for c in flat.columns if c not in LINE_KEYS]
    return flat.select(*LINE_KEYS, *cols)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line, reason)`` for lines that are neither posts
    nor notices; reason is 'blank', 'malformed' or 'not_a_post'."""
    classified = classify_lines(lines.select(*LINE_KEYS, "line"))
    bad = classified.where(F.col("kind").isin(BLANK, MALFORMED, NOT_A_POST))
    return bad.select(*LINE_KEYS, "line", F.col("kind").alias("reason"))


def deleted_posts(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """``(tweet_id, user_id, n_notices, seen_in_raw)`` per id named in a delete notice."""
    notices = delete_notices(classify_lines(lines.select(*LINE_KEYS, "line")))
    per_id = notices.groupBy(F.col("deleted_id").alias("tweet_id")).agg(
        F.count(F.lit(1)).alias("n_notices"),
        F.min(F.struct("file_name", "line_no", "deleted_user_id")).alias("_first"),
    )
    seen = raw.where(F.col("id").isNotNull()).select(F.col("id").alias("tweet_id")).join(
        per_id.select("tweet_id"), "tweet_id", "left_semi"
    ).distinct().withColumn("seen_in_raw", F.lit(True))
    out = per_id.join(seen, "tweet_id", "left")
    return out.select(
        "tweet_id",
        F.col("_first.deleted_user_id").alias("user_id"),
        "n_notices",
        F.coalesce("seen_in_raw", F.lit(False)).alias("seen_in_raw"),
    )


# -- jobs ---------------------------------------------------------------------


def parse_json_lines_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse the drop's post lines; bad lines are written to a quarantine
    table in the same run and never stop the job."""
    lines = read_table(spark, root, "tweet_lines")
    out_dir = out_dir or fresh_output_dir(spark, "parse_json_lines")
    sink_parquet(quarantine_bad_lines(lines), out_dir, "quarantine")
    return parse_json_lines(lines)


def quarantine_bad_lines_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table and return it as written."""
    out_dir = out_dir or fresh_output_dir(spark, "quarantine_bad_lines")
    path = sink_parquet(quarantine_bad_lines(read_table(spark, root, "tweet_lines")), out_dir, "quarantine")
    return spark.read.parquet(path)


def deleted_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return deleted_posts(read_raw_posts(spark, root), read_table(spark, root, "tweet_lines"))
