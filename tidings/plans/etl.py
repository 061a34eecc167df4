"""ETL: raw posts to the ``Tweets`` and ``Users`` tables, the calendar to
``Events``, and the whole rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.config import fresh_folder, fresh_output_dir
from tidings.operators.posts import flatten_posts
from tidings.operators.profiles import latest_profiles, profile_snapshots
from tidings.plans.calendar import event_calendar
from tidings.sources.files import sink_csv, sink_parquet
from tidings.sources.tables import read_raw_posts, read_table


RUNS = "_finished_runs"


def build_users(raw: DataFrame) -> DataFrame:
    """One current profile per user seen as author, retweeted or quoted user.

    The three roles are read in one scan and reduced by a single aggregate;
    see :func:`tidings.operators.profiles.profile_order` for the winner.  Null
    ids are dropped.
    """
    return latest_profiles(profile_snapshots(raw))


def events_table(calendar: DataFrame) -> DataFrame:
    """The calendar with ``date`` as ``yyyy-MM-dd`` text."""
    return calendar.select(F.col("date").cast("string").alias("date"), "type", "speakers")


def ingest_posts(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write ``Tweets`` (one row per record) and ``Users``, replacing both."""
    return {
        "Tweets": sink_parquet(flatten_posts(raw), out_dir, "Tweets"),
        "Users": sink_parquet(build_users(raw), out_dir, "Users"),
    }


def ingest_events(spark: SparkSession, pages: DataFrame, speeches: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the calendar as the ``Events`` table and as CSV with a header."""
    calendar = events_table(event_calendar(pages, speeches))
    path = sink_parquet(calendar, out_dir, "Events")
    sink_csv(spark.read.parquet(path), f"{out_dir}/events_csv")
    return {"Events": path}


def run_etl(spark: SparkSession, raw: DataFrame, pages: DataFrame, speeches: DataFrame, out_dir: str) -> dict[str, str]:
    """Rebuild all three tables under ``out_dir`` and return their paths.

    A run writes into a folder of its own and is recorded when all of it is there,
    so :func:`current_tables` changes from the old three tables to the new ones at
    once, and a stopped run leaves the old ones in place."""
    folder = fresh_folder(out_dir, "run")
    paths = ingest_posts(spark, raw, folder)
    paths.update(ingest_events(spark, pages, speeches, folder))
    finished = spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("finished_at"))
    finished.coalesce(1).write.mode("append").parquet(f"{out_dir}/{RUNS}")
    return paths


def current_tables(spark: SparkSession, out_dir: str) -> str:
    """Folder of the tables that the last finished run of :func:`run_etl` left in ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/{RUNS}").agg(F.max_by("folder", "finished_at")).first()[0]


# -- jobs ---------------------------------------------------------------------


def flatten_posts_job(spark: SparkSession, root: str) -> DataFrame:
    """Flat ``Tweets`` rows of every raw record."""
    return flatten_posts(read_raw_posts(spark, root))


def build_users_job(spark: SparkSession, root: str) -> DataFrame:
    """The ``Users`` rows built from every raw record."""
    return build_users(read_raw_posts(spark, root))


def ingest_posts_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write ``Tweets`` and ``Users`` and return ``Users`` as written."""
    out_dir = out_dir or fresh_output_dir(spark, "ingest_posts")
    paths = ingest_posts(spark, read_raw_posts(spark, root), out_dir)
    return spark.read.parquet(paths["Users"])


def ingest_events_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write ``Events`` (and its CSV copy) and return the table as written."""
    out_dir = out_dir or fresh_output_dir(spark, "ingest_events")
    paths = ingest_events(spark, read_table(spark, root, "decision_pages"), read_table(spark, root, "speeches"), out_dir)
    return spark.read.parquet(paths["Events"])


def run_etl_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the three tables and return ``(table_name, n_rows)`` as written."""
    out_dir = out_dir or fresh_output_dir(spark, "run_etl")
    paths = run_etl(
        spark,
        read_raw_posts(spark, root),
        read_table(spark, root, "decision_pages"),
        read_table(spark, root, "speeches"),
        out_dir,
    )
    counts = None
    for name, path in paths.items():
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts
