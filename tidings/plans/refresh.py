"""The whole project from its source files: load posts, decisions and speeches
into stored tables, check them, and analyse the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.time import parse_event_date
from tidings.operators.quality import check_id_columns, check_required_columns, gate_report
from tidings.plans.calendar import speech_events
from tidings.plans.etl import events_table, ingest_posts
from tidings.plans.timeline import timeline_with_events
from tidings.plans.words import top_words
from tidings.schemas import DECISION_TYPE, REQUIRED_COLUMNS
from tidings.sources.files import scan_csv, scan_delimited, scan_json, scan_parquet, sink_parquet, sink_text


def stored_posts(tweets: DataFrame) -> DataFrame:
    """Rows of a stored ``Tweets`` table under the names raw posts have, so word
    and activity analyses take either."""
    return tweets.select(
        F.col("tweet_id").alias("id"),
        F.col("tweet_created_at").alias("created_at"),
        F.col("tweet_lang").alias("lang"),
        F.col("tweet_text").alias("text"),
        F.struct(F.col("tweet_extended_text").alias("full_text")).alias("extended_tweet"),
    )


def decision_days(events: DataFrame) -> DataFrame:
    """``day`` of each decision in a stored ``Events`` table."""
    return events.where(F.col("type") == DECISION_TYPE).select(parse_event_date("date").alias("day")).distinct()


def load_events(spark: SparkSession, decisions_file: str, speeches_file: str) -> DataFrame:
    """``Events`` rows from a decisions CSV (date, type) and a pipe-separated
    speeches list.  An empty speakers field is null."""
    decisions = scan_csv(spark, decisions_file).select(parse_event_date("date").alias("date"), "type", F.lit(None).cast("string").alias("speakers"))
    speeches = scan_delimited(spark, speeches_file).withColumn("speakers", F.nullif(F.col("speakers"), F.lit("")))
    return events_table(decisions.unionByName(speech_events(speeches)))


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """``(table_name, column_name, n_rows, n_filled, n_distinct)`` per column."""
    counts = [x for c in table.columns for x in (F.count(c).alias(f"{c}__filled"), F.count_distinct(F.col(c)).alias(f"{c}__distinct"))]
    per_column = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__filled").alias("n_filled"), F.col(f"{c}__distinct").alias("n_distinct"))
        for c in table.columns
    ]
    totals = table.agg(F.count(F.lit(1)).alias("n_rows"), *counts)
    return totals.select(F.lit(name).alias("table_name"), "n_rows", F.explode(F.array(*per_column)).alias("c")).select(
        "table_name", "c.column_name", "n_rows", "c.n_filled", "c.n_distinct"
    )


def refresh_from_files(
    spark: SparkSession, posts_dir: str, decisions_file: str, speeches_file: str, stop_words: DataFrame, out_dir: str
) -> DataFrame:
    """Rebuild everything under ``out_dir`` and describe the tables' columns.

    Writes ``Tweets``, ``Users`` and ``Events``, the report ``quality_report``
    (a failed check doesn't stop the run), and from the stored tables alone
    ``TopWords`` (also as text) and ``Timeline``."""
    ingest_posts(spark, scan_json(spark, posts_dir), out_dir)
    sink_parquet(load_events(spark, decisions_file, speeches_file), out_dir, "Events")
    stored = {name: scan_parquet(spark, out_dir, name) for name in REQUIRED_COLUMNS}
    report = gate_report(check_required_columns(spark, stored, REQUIRED_COLUMNS), check_id_columns(stored["Tweets"]))
    sink_parquet(report, out_dir, "quality_report")

    posts = stored_posts(stored["Tweets"])
    sink_parquet(top_words(posts, stop_words), out_dir, "TopWords")
    sink_parquet(timeline_with_events(posts, decision_days(stored["Events"])), out_dir, "Timeline")
    for name in ("TopWords", "Timeline"):
        stored[name] = scan_parquet(spark, out_dir, name)
    sink_text(stored["TopWords"], f"{out_dir}/top_words_txt", order=["rank"], columns=["word", "n"])
    return reduce(DataFrame.unionByName, [column_profile(name, table) for name, table in stored.items()])
