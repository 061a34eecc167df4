"""Weekly drops brought into the stored tables, with the word ranking and the daily
series kept current and nothing rebuilt."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tidings.config import ensure_checkpoint_dir, fresh_output_dir
from tidings.functions.time import delivery_week
from tidings.operators.common import global_rank, saved
from tidings.operators.posts import flatten_posts, with_post_time
from tidings.operators.profiles import profile_snapshots
from tidings.operators.series import fill_day_gaps
from tidings.operators.upsert import live_rows
from tidings.plans.merges import SOURCE_DROP, SOURCE_RAW, current_users, merge_users, user_versions
from tidings.plans.words import english_word_counts
from tidings.schemas import RAW_POST_SCHEMA, TWEETS_COLUMNS
from tidings.sources.lines import classify_lines, parse_post_lines
from tidings.sources.tables import read_if_present, read_table

DROPS = "_drops"
# number of the drop that first showed a user
FIRST_DROP = "_first_drop"
DROP_COLUMNS = ["drop_date", "n_records", "n_tweets", "n_users", "top_word", "top_word_n", "peak_day", "peak_posts"]


def conform(value: Column, found: DataType, wanted: DataType) -> Column:
    """``value`` with exactly the fields of ``wanted``, at every depth: fields it lacks
    are null and new ones are left out."""
    if not isinstance(wanted, StructType) or not isinstance(found, StructType):
        return value.cast(wanted)
    have = {f.name: f.dataType for f in found.fields}
    fields = [
        (conform(value[f.name], have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name) for f in wanted.fields
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def drop_records(posts: DataFrame | None, lines: DataFrame | None, keep: tuple[str, ...] = ()) -> list[tuple[int, DataFrame]]:
    """Records of a drop in the raw post shape and the columns ``keep``, each with the
    rank of its source."""
    found = []
    if posts is not None:
        have = {f.name: f.dataType for f in posts.schema.fields}
        columns = [conform(F.col(f.name), have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType) for f in RAW_POST_SCHEMA.fields]
        found.append((SOURCE_RAW, posts.select(*[c.alias(f.name) for c, f in zip(columns, RAW_POST_SCHEMA.fields)], *keep)))
    if lines is not None:
        found.append((SOURCE_DROP, parse_post_lines(classify_lines(lines.select("file_name", "line_no", "line", *keep)))))
    return found


def add_counts(spark: SparkSession, path: str, slot: int, new: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Add the counts in ``new``, one row per ``drop`` and key, to the table at ``path``.
    Returns the totals that each drop left for the keys it has.

    The table has two slots.  A run reads the one that the run before it wrote and
    replaces the other, so repeating a stopped run adds nothing twice."""
    rows = new.select("drop", key, *values)
    stored = read_if_present(spark, f"{path}/slot={1 - slot}")
    if stored is not None:
        rows = rows.unionByName(stored.select(F.lit(None).cast("int").alias("drop"), key, *values))
    # what was stored has no drop and so comes first
    so_far = Window.partitionBy(key).orderBy("drop")
    sums = [F.sum(v).over(so_far).cast("long").alias(v) for v in values]
    totals = saved(rows.select("drop", key, *sums, F.lead("drop").over(so_far).isNull().alias("_last")))
    totals.where("_last").select(key, *values).write.mode("overwrite").parquet(f"{path}/slot={slot}")
    return totals.where("drop IS NOT NULL")


def leaders(totals: DataFrame, key: str, value: str, before: tuple | None, drops: Iterable[int]) -> dict[int, tuple | None]:
    """The greatest ``value`` after each of ``drops`` as (minus value, key), the first key
    of equal ones.  Totals only grow, so it is the leader ``before`` or one of a drop's own."""
    order = F.struct((-F.col(value)).alias("_minus"), key)
    own = {r.drop: tuple(r.best) for r in totals.where(F.col(value) > 0).groupBy("drop").agg(F.min(order).alias("best")).collect()}
    found = {}
    for drop in drops:
        before = found[drop] = min((x for x in (before, own.get(drop)) if x), default=None)
    return found


def finished_drops(spark: SparkSession, out_dir: str) -> list:
    """The log of finished drops, oldest first."""
    log = read_if_present(spark, f"{out_dir}/{DROPS}")
    return [] if log is None else log.orderBy("number").collect()


def add_drop(spark: SparkSession, out_dir: str, date: dt.date | None, stop_words: DataFrame, posts: DataFrame | None = None, lines: DataFrame | None = None) -> None:
    """:func:`add_drops` for one drop.  A drop in the log is left alone."""
    if any(d.drop_date == date for d in finished_drops(spark, out_dir)):
        return
    add_drops(spark, out_dir, stop_words, *[t if t is None else t.withColumn("_drop", F.lit(date).cast("date")) for t in (posts, lines)])


def add_drops(spark: SparkSession, out_dir: str, stop_words: DataFrame, posts: DataFrame | None = None, lines: DataFrame | None = None) -> None:
    """Bring new drops, ``posts`` (raw records) and ``lines`` (raw JSON lines) with the
    drop's date in ``_drop``, into the tables under ``out_dir``.

    However many drops are due, their records are parsed once and each table is
    updated once.  Each step replaces what a stopped run of the same drops may have
    left; until they are brought in again, ``Users`` may already show their profiles.
    The drops count once their rows are in the log, which is written last."""
    ensure_checkpoint_dir(spark)
    done = finished_drops(spark, out_dir)
    fields = [*RAW_POST_SCHEMA.fieldNames()[:-1], "_drop"]
    parts = [part.select(*fields, F.lit(rank).alias("_source")) for rank, part in drop_records(posts, lines, keep=("_drop",))]
    records = saved(reduce(DataFrame.unionByName, parts))
    counts = [F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("lang") == "en").alias("n_english")]
    per_day = saved(with_post_time(records).groupBy("_drop", "day").agg(*counts))
    sizes = {r[0]: r[1] for r in per_day.groupBy("_drop").agg(F.sum("n_posts")).collect()}
    if not sizes:
        return
    dates = sorted(sizes, key=lambda d: (d is not None, d))
    # the last number's parity names the slot of the counts, so it has to change
    last = done[-1].number if done else -1
    first = last + 1 + (len(dates) + 1) % 2
    numbers = range(first, first + len(dates))
    position = F.array_position(F.array(*[F.lit(str(d)) for d in dates]), F.coalesce(F.col("_drop").cast("string"), F.lit(str(None))))
    number, slot = (position + first - 1).cast("int"), numbers[-1] % 2

    numbered = records.withColumn("drop", number)
    writer = flatten_posts(numbered, keep=("drop",)).hint("rebalance", "drop").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("drop").parquet(f"{out_dir}/Tweets")
    words = add_counts(spark, f"{out_dir}/WordCounts", slot, english_word_counts(numbered, stop_words, keep=("drop",)), "word", ["n"])
    days = add_counts(spark, f"{out_dir}/DailyCounts", slot, per_day.where("day IS NOT NULL").withColumn("drop", number), "day", ["n_posts", "n_english"])
    snapshots = profile_snapshots(numbered.withColumn(FIRST_DROP, F.col("drop")), keep=("_source", FIRST_DROP))
    merge_users(spark, f"{out_dir}/Users", user_versions(snapshots, F.col("_source"), least=FIRST_DROP), least=FIRST_DROP)

    users = read_if_present(spark, f"{out_dir}/Users", merge_columns=True)
    joined = [] if users is None else live_rows(users).groupBy(FIRST_DROP).count().collect()
    before = done[-1] if done else None
    tops = leaders(words, "word", "n", before and before.top_word and (-before.top_word_n, before.top_word), numbers)
    peaks = leaders(days, "day", "n_english", before and before.peak_day and (-before.peak_posts, before.peak_day), numbers)
    n_tweets, rows = before.n_tweets if before else 0, []
    for i, date in zip(numbers, dates):
        n_tweets += sizes[date]
        n_users = sum(r["count"] for r in joined if r[FIRST_DROP] is None or r[FIRST_DROP] <= i)
        (top_n, top), (peak_n, peak) = tops[i] or (None, None), peaks[i] or (None, None)
        rows.append((i, date, sizes[date], n_tweets, n_users, top, top_n and -top_n, peak, peak_n and -peak_n))
    schema = "number int, drop_date date, n_records bigint, n_tweets bigint, n_users bigint, top_word string, top_word_n bigint, peak_day date, peak_posts bigint"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{out_dir}/{DROPS}")


def current_state(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The stored tables after the last finished drop: ``Tweets``, ``Users``, the ranked
    ``WordCounts`` and the gap-free ``DailyCounts``."""
    numbers = [d.number for d in finished_drops(spark, out_dir)]
    slot = f"slot={numbers[-1] % 2}"
    tweets = spark.read.option("basePath", f"{out_dir}/Tweets").parquet(*[f"{out_dir}/Tweets/drop={i}" for i in numbers])
    return {
        "Tweets": tweets.select(*TWEETS_COLUMNS),
        "Users": current_users(spark, f"{out_dir}/Users"),
        "WordCounts": global_rank(spark.read.parquet(f"{out_dir}/WordCounts/{slot}"), [F.desc("n"), F.asc("word")]),
        "DailyCounts": fill_day_gaps(spark.read.parquet(f"{out_dir}/DailyCounts/{slot}"), ["n_posts", "n_english"]),
    }


def weekly_update(spark: SparkSession, posts: DataFrame, lines: DataFrame, stop_words: DataFrame, out_dir: str, most: int | None = None) -> DataFrame:
    """Bring all drops in ``posts`` (by ``source_file``) and ``lines`` (by ``file_name``)
    that are not in the log into ``out_dir``, in order of date, at most ``most`` of them.

    Returns the log, one row per drop.  All due drops are brought in together."""
    sources = [("source_file", posts), ("file_name", lines)]
    found = {name: {r.date for r in table.select(delivery_week(name).alias("date")).distinct().collect()} for name, table in sources}
    known = {d.drop_date for d in finished_drops(spark, out_dir)}
    dates = sorted(set().union(*found.values()) - known, key=lambda d: (d is not None, d))[:most]
    arrived = []
    for name, table in sources:
        due = found[name] & set(dates)
        wanted = F.coalesce(F.col("_drop").isin([d for d in due if d is not None]), F.lit(None in due))
        arrived.append(table.withColumn("_drop", delivery_week(name)).where(wanted) if due else None)
    if dates:
        add_drops(spark, out_dir, stop_words, *arrived)
    return spark.read.parquet(f"{out_dir}/{DROPS}").select(*DROP_COLUMNS)


def weekly_update_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    tables = [read_table(spark, root, t) for t in ("tweet_raw", "tweet_lines", "stop_words")]
    return weekly_update(spark, *tables, out_dir or fresh_output_dir(spark, "weekly_update"))
