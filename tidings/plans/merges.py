"""Keeping stored tables current as new drops arrive: post and user upserts,
and an incremental ingest that resumes where it stopped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.config import ensure_checkpoint_dir, fresh_output_dir
from tidings.functions.time import delivery_week
from tidings.operators.common import saved
from tidings.operators.posts import flatten_posts
from tidings.operators.profiles import latest_profiles, profile_snapshots
from tidings.operators.upsert import live_rows, upsert
from tidings.plans.etl import build_users
from tidings.schemas import TWEETS_COLUMNS, USERS_COLUMNS
from tidings.sources.lines import classify_lines, delete_notices, parse_post_lines
from tidings.sources.tables import read_if_present, read_raw_posts, read_table

_VERSION = "_version"
_ORDER = "_order"
SOURCE_RAW, SOURCE_DROP = 0, 1
# Post ids rise with time.  Those that agree above this many bits, a few days of
# posts at most, share a folder, so a later drop touches few of them.
ID_BITS_PER_FOLDER = 48


def raw_post_versions(raw: DataFrame) -> DataFrame:
    """``Tweets`` rows of the raw records with a version key: delivery week."""
    rows = raw.where(F.col("id").isNotNull()).withColumn("_week", delivery_week("source_file").cast("string"))
    flat = flatten_posts(rows, keep=("_week",))
    version = F.struct(F.lit(SOURCE_RAW).alias("src"), F.col("_week").alias("a"), F.lit(0).cast("long").alias("b"))
    return flat.withColumn(_VERSION, version).drop("_week")


def drop_post_versions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Post versions of a drop's lines keyed by (file_name, line_no), and the
    ids named in its delete notices."""
    classified = classify_lines(lines.select("file_name", "line_no", "line"))
    posts = parse_post_lines(classified)
    flat = flatten_posts(posts, keep=("file_name", "line_no"))
    version = F.struct(F.lit(SOURCE_DROP).alias("src"), F.col("file_name").alias("a"), F.col("line_no").alias("b"))
    versions = flat.withColumn(_VERSION, version).drop("file_name", "line_no")
    deletes = delete_notices(classified).select(F.col("deleted_id").alias("tweet_id")).distinct()
    return versions, deletes


def merge_posts(spark: SparkSession, path: str, versions: DataFrame, deletes: DataFrame | None = None) -> None:
    """Upsert post versions into the current posts table at ``path``."""
    upsert(spark, path, versions, key="tweet_id", order_col=_VERSION, deletes=deletes, bucket=F.shiftright("tweet_id", ID_BITS_PER_FOLDER))


def current_posts(spark: SparkSession, path: str) -> DataFrame:
    return live_rows(spark.read.parquet(path)).select(*TWEETS_COLUMNS)


def user_versions(snapshots: DataFrame, source_rank: int | Column, least: str | None = None) -> DataFrame:
    """Latest profile per user with the order key kept for later merges, and the
    user's smallest value of the column ``least``, if given."""
    snaps = snapshots.withColumn("_src", F.lit(source_rank))
    return latest_profiles(snaps, extra_order=[F.col("_src")], keep_order=True, least=least)


def merge_users(spark: SparkSession, path: str, profiles: DataFrame, least: str | None = None) -> None:
    """Upsert profiles (from :func:`user_versions`) into the stored ``Users``."""
    upsert(spark, path, profiles, key="user_id", order_col=_ORDER, least=least)


def current_users(spark: SparkSession, path: str) -> DataFrame:
    return live_rows(spark.read.parquet(path)).select(*USERS_COLUMNS)


# -- incremental ingest -------------------------------------------------------


def pending_files(raw: DataFrame, done: DataFrame | None) -> DataFrame:
    """``(source_file, week)`` of the files of ``raw`` not yet in ``done``."""
    files = raw.select("source_file").distinct().withColumn("week", delivery_week("source_file"))
    return files if done is None else files.join(done, "source_file", "left_anti")


def incremental_ingest(spark: SparkSession, raw: DataFrame, out_dir: str, max_batches: int | None = None) -> int:
    """Ingest ``raw`` one delivery week at a time into ``out_dir``.

    The files are listed once and those to ingest are read once, into a folder per
    week.  Each batch reads its week's folder, writes its ``Tweets`` rows (plus ``source_file``) into its
    own ``batch_id`` partition (replaced if the batch is redone), merges its
    profiles into ``Users``, and only then records its files as processed.
    Such a file is not ingested again, so stopping after any batch and
    restarting neither loses nor repeats rows.  Files without a readable week
    come first.  Returns the number of batches run.
    """
    ensure_checkpoint_dir(spark)
    state_path = f"{out_dir}/_processed_files"
    done = read_if_present(spark, state_path)
    next_id = 0 if done is None else done.agg(F.max("batch_id")).first()[0] + 1
    pending = pending_files(raw, done).checkpoint()
    weeks = [r.week for r in pending.select("week").distinct().orderBy(F.col("week").asc_nulls_first()).collect()][:max_batches]
    if not weeks:
        return 0
    # a missing week comes first, so it is always among those to ingest
    due = pending.where(F.col("week").isNull() | (F.col("week") <= F.lit(weeks[-1])))
    arrived = saved(raw.join(due.withColumnRenamed("week", "_week"), "source_file"), by="_week")
    for batch_id, week in enumerate(weeks, next_id):
        files = pending.where(F.col("week").eqNullSafe(F.lit(week))).select("source_file")
        batch = arrived.where(F.col("_week").eqNullSafe(F.lit(week))).drop("_week")
        (
            flatten_posts(batch, keep=("source_file",))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{out_dir}/Tweets")
        )
        merge_users(spark, f"{out_dir}/Users", user_versions(profile_snapshots(batch), SOURCE_RAW))
        # commit: the batch's files are processed once this append lands
        files.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(state_path)
    return len(weeks)


# -- jobs ---------------------------------------------------------------------


def merge_posts_upsert_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the current posts table from the raw records, then upsert the
    later drop into it (newer versions win, deleted posts go)."""
    out_dir = out_dir or fresh_output_dir(spark, "merge_posts_upsert")
    path = f"{out_dir}/posts_current"
    merge_posts(spark, path, raw_post_versions(read_raw_posts(spark, root)))
    versions, deletes = drop_post_versions(read_table(spark, root, "tweet_lines"))
    merge_posts(spark, path, versions, deletes)
    return current_posts(spark, path)


def merge_users_upsert_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build ``Users`` from the raw records, then upsert the later drop's profiles."""
    out_dir = out_dir or fresh_output_dir(spark, "merge_users_upsert")
    path = f"{out_dir}/Users"
    merge_users(spark, path, user_versions(profile_snapshots(read_raw_posts(spark, root)), SOURCE_RAW))
    classified = classify_lines(read_table(spark, root, "tweet_lines").select("file_name", "line_no", "line"))
    drop_profiles = user_versions(profile_snapshots(parse_post_lines(classified)), SOURCE_DROP)
    merge_users(spark, path, drop_profiles)
    return current_users(spark, path)


def incremental_ingest_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the incremental ingest to the end and return the final ``Users``."""
    out_dir = out_dir or fresh_output_dir(spark, "incremental_ingest")
    raw = read_raw_posts(spark, root)
    if not incremental_ingest(spark, raw, out_dir) and read_if_present(spark, f"{out_dir}/Users") is None:
        return build_users(raw)  # nothing has been delivered yet
    return current_users(spark, f"{out_dir}/Users")
