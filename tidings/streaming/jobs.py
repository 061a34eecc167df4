"""Streaming jobs over folders of arriving raw post files and raw line files.

``landing`` folders hold files with the raw post columns plus ``source_file``
(Parquet by default; JSON lines with ``fmt="json"``).  Every ``run_*``
function starts the query with ``Trigger.AvailableNow`` semantics (process
what has arrived, then stop) unless ``available_now=False``, in which case
it returns the running query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidings.functions.text import full_text, hashtags
from tidings.functions.time import delivery_week
from tidings.operators.asof import DAY_MICROS
from tidings.operators.posts import flatten_posts, with_post_time
from tidings.operators.profiles import dedup_by_key, profile_snapshots
from tidings.operators.upsert import live_rows, upsert
from tidings.schemas import RAW_POST_SCHEMA
from tidings.sources.lines import MALFORMED, NOT_A_POST, BLANK, NOTICE, POST, classify_lines, parse_post_lines

# A row arrives in the week after the one it was written in or up to six weeks later,
# and may be collected again within three more.  The watermark can be eight days past
# the start of a delivery week (see with_window_time), so a window is final after 7 + 42 + 21 + 8 days.
LATENESS = "78 days"
# A post may be delivered again up to this long after its first delivery.
REPEATED_WITHIN_DAYS = 50
# Delivery of files without a readable week, which come first.
NO_WEEK = dt.date(1970, 1, 1)
LINE_BATCH_BYTES = 256 << 20
STREAM_POST_SCHEMA = StructType(RAW_POST_SCHEMA.fields + [StructField("source_file", StringType())])
LINE_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)


def read_post_stream(
    spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream of raw post rows from files arriving in ``landing`` (oldest first).

    Every batch has a fixed cost for its state and tables, so take more files at a
    time to catch up with many."""
    reader = spark.readStream.schema(STREAM_POST_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise RuntimeError(f"streaming query failed: {exc}")
    return query


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def run_writer(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a query, and wait for its end if it only takes what has arrived."""
    return _finish(_trigger(writer, available_now).start(), available_now)


def run_ingest_posts(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append flat ``Tweets`` rows plus ``source_file`` to a Parquet file sink.
    The sink's commit log makes the output exactly-once across restarts."""
    rows = flatten_posts(stream, keep=("source_file",))
    writer = rows.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return run_writer(writer, available_now)


def run_dedup_posts(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each non-null post id once: the first delivery wins, also among the
    weeks of one batch.

    Each batch writes what it passes into its own ``batch_id`` folder, replaced on
    replay, and these folders tell later batches which ids are known.  A batch looks
    back only as far as a post may be repeated (a post comes in its own week or up
    to six weeks later, counted by delivery)."""
    known = stream.where(F.col("id").isNotNull()).withColumn("delivered", F.coalesce(delivery_week("source_file"), F.lit(NO_WEEK)))

    def pass_first(batch: DataFrame, batch_id: int) -> None:
        first = dedup_by_key(batch, ["tweet_id"], [F.asc("delivered")])
        if batch_id:
            since = batch.agg(F.date_sub(F.min("delivered"), REPEATED_WITHIN_DAYS)).first()[0]
            passed = batch.sparkSession.read.parquet(out_path).where((F.col("batch_id") < batch_id) & (F.col("delivered") >= F.lit(since)))
            first = first.join(passed.select("tweet_id"), "tweet_id", "left_anti")
        first.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = flatten_posts(known, keep=("source_file", "delivered")).writeStream.foreachBatch(pass_first)
    return run_writer(writer.option("checkpointLocation", checkpoint), available_now)


def run_users_upsert(stream: DataFrame, users_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch's profiles into the bucketed ``Users`` table.
    The merge keeps the greatest profile order, so replaying a batch after a
    restart has no further effect and a late row never overrides a newer one."""
    from tidings.plans.merges import SOURCE_RAW, merge_users, user_versions

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_users(batch.sparkSession, users_path, user_versions(profile_snapshots(batch), SOURCE_RAW))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return run_writer(writer, available_now)


def week_number(time: str) -> Column:
    """Weeks since 1970, to store rows by."""
    return F.floor(F.unix_seconds(time) / (7 * 86400)).cast("int")


def _upsert_counts(table_path: str, keys: list[str]):
    """foreachBatch sink: the updated running counts of a batch replace the
    stored ones (the later batch wins; a replayed batch writes the same values).
    Counts are stored by week, so a batch rewrites the weeks it has news of."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        versioned = batch.withColumn("_order", F.struct(F.lit(batch_id).cast("long").alias("batch_id")))
        upsert(batch.sparkSession, table_path, versioned, key=keys, order_col="_order", bucket=week_number("window_start"))

    return sink


def with_window_time(rows: DataFrame) -> DataFrame:
    """Add ``window_ts`` to rows with ``post_ts``: the post time, moved back by
    ``days_back`` whole days if it lies after the row's delivery.

    The watermark follows ``window_ts``, so a post dated in the future doesn't make
    the posts that really arrive next count as late."""
    delivered = F.unix_date(F.date_add(delivery_week("source_file"), 8)).cast("long") * 86400
    ahead = F.ceil((F.unix_seconds("post_ts") - delivered) / 86400)
    dated = rows.withColumn("days_back", F.greatest(F.coalesce(ahead, F.lit(0)), F.lit(0)))
    return dated.withColumn("window_ts", F.timestamp_micros(F.unix_micros("post_ts") - F.col("days_back") * DAY_MICROS))


def window_start() -> Column:
    """Start of window ``w`` at the post's own time."""
    return F.timestamp_micros(F.unix_micros("w.start") + F.col("days_back") * DAY_MICROS).alias("window_start")


def run_daily_english_counts(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of English rows per UTC day.  State for a day is kept
    until the watermark (latest post time minus :data:`LATENESS`) passes it."""
    rows = with_post_time(stream.where(F.col("lang") == "en")).where(F.col("post_ts").isNotNull())
    counts = (
        with_window_time(rows)
        .withWatermark("window_ts", LATENESS)
        .groupBy(F.window("window_ts", "1 day").alias("w"), "days_back")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select(window_start(), "n_posts")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_upsert_counts(table_path, ["window_start"]))
    writer = writer.option("checkpointLocation", checkpoint)
    return run_writer(writer, available_now)


def _tag_rows(stream: DataFrame) -> DataFrame:
    rows = stream.select(
        "id", "created_at", "source_file", F.explode(F.array_distinct(hashtags(full_text()))).alias("hashtag")
    )
    return with_post_time(rows, day_col=None).where(F.col("post_ts").isNotNull())


def run_hashtag_windows(
    stream: DataFrame, table_path: str, checkpoint: str, size: str = "1 hour", slide: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Hashtag counts per event-time window (tumbling, or sliding when
    ``slide`` is given); a row counts a tag once."""
    window = F.window("window_ts", size, slide) if slide else F.window("window_ts", size)
    counts = (
        with_window_time(_tag_rows(stream))
        .withWatermark("window_ts", LATENESS)
        .groupBy(window.alias("w"), "days_back", "hashtag")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select(window_start(), "hashtag", "n_posts")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_upsert_counts(table_path, ["window_start", "hashtag"]))
    writer = writer.option("checkpointLocation", checkpoint)
    return run_writer(writer, available_now)


def run_author_events(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the distinct (author, post id, post time) events, merged per batch."""
    rows = with_post_time(stream, day_col=None).select(
        F.col("user.id").alias("user_id"), F.col("id").alias("post_id"), "post_ts"
    )
    rows = rows.where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull() & F.col("post_ts").isNotNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        versioned = batch.withColumn("_order", F.struct(F.lit(0).alias("v")))
        upsert(batch.sparkSession, table_path, versioned, key=["user_id", "post_id", "post_ts"], order_col="_order", bucket=week_number("post_ts"))

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run_writer(writer, available_now)


def read_line_stream(spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw lines from files arriving in ``landing``.  Lines need no order,
    so without ``max_files_per_trigger`` a batch takes files up to
    :data:`LINE_BATCH_BYTES`, however many and small they are."""
    reader = spark.readStream.schema(LINE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", LINE_BATCH_BYTES)
    return reader.load(landing)


def run_line_intake(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Route each batch of raw lines: posts to ``posts`` (as parsed lines),
    unusable lines to ``quarantine``, and per-file counts to ``file_counts``.
    Each batch writes its own ``batch_id`` partition, replaced on replay."""
    from tidings.plans.lines import _flat_with_keys

    def route(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = classify_lines(batch).checkpoint()

        def put(df: DataFrame, name: str) -> None:
            (
                df.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{out_dir}/{name}")
            )

        put(_flat_with_keys(parse_post_lines(classified)), "posts")
        bad = classified.where(F.col("kind").isin(BLANK, MALFORMED, NOT_A_POST))
        put(bad.select("file_name", "line_no", "line", F.col("kind").alias("reason")), "quarantine")
        counts = classified.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("kind") == POST).alias("n_posts"),
            F.count_if(F.col("kind") == NOTICE).alias("n_notices"),
            F.count_if(F.col("kind").isin(BLANK, MALFORMED, NOT_A_POST)).alias("n_quarantined"),
        )
        put(counts, "file_counts")
        del spark

    writer = stream.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return run_writer(writer, available_now)


# -- reading results -----------------------------------------------------------


def stored_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return live_rows(spark.read.parquet(table_path)).drop("_order")
