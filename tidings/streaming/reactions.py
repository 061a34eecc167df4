"""Posts matched with their quick retweets and quotes while files of all searches arrive."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.time import delivery_week, post_time
from tidings.streaming.jobs import run_writer

MOST_MINUTES = 60
# A record arrives in the week it was written or up to six weeks later, so a post and
# its reaction arrive within seven weeks and an hour of each other.
APART = "INTERVAL 50 DAYS"
# Files come in order of their delivery week; one may be this much behind.
BEHIND = "7 days"
# State that holds every record of some weeks outgrows the executors' memory, so it is kept on
# their disks, in one store per task instead of four.  What is out of date goes with the next
# records: a batch without any would read all state and find no pair.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk.  One that continues from a
    checkpoint keeps the kind of store that it began with."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def arrival(source_file: str, posted: Column) -> Column:
    """Time of delivery, which unlike a post's own time can't lie in the future."""
    return F.coalesce(F.to_timestamp(delivery_week(source_file)), posted)


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text, 256))


def run_quick_reactions(
    posts: DataFrame, reactions: DataFrame, out_path: str, checkpoint: str, minutes: int = MOST_MINUTES, available_now: bool = True
) -> StreamingQuery:
    """Append a row (tweet_id, reaction_id, minutes) for every reaction at most
    ``minutes`` after its post.  Both streams read the same arriving files.

    Records are kept until nothing that arrives can still match them, counted from
    their delivery: a wrong post time neither drops nor keeps others.  The state
    and the sink's log continue after a stop without losing or doubling pairs.  Records
    meet by the hour of the post, which spreads a message with very many reactions
    over its hours; a reaction comes under each hour in which its post can lie."""
    written = posts.withColumn("_at", post_time("created_at")).where("id IS NOT NULL AND _at IS NOT NULL AND user.id IS NOT NULL AND text IS NOT NULL")
    hour = F.floor(F.unix_seconds("_at") / 3600)
    hours = F.sequence(F.floor((F.unix_seconds("_at") - 60 * minutes) / 3600), hour)
    waiting = written.select(
        F.col("id").alias("tweet_id"), F.col("user.id").alias("author"), _digest("text").alias("digest"), F.col("_at").alias("posted_at"),
        hour.alias("hour"), arrival("source_file", F.col("_at")).alias("arrived"),
    ).withWatermark("arrived", BEHIND)

    originals = F.explode(F.array_distinct(F.array(*[F.struct(F.col(f"{o}.user.id").alias("id"), F.col(f"{o}.text").alias("text")) for o in ("retweeted_status", "quoted_status")])))
    answered = reactions.withColumn("_at", post_time("created_at")).where("id IS NOT NULL AND _at IS NOT NULL").select("id", "_at", "source_file", originals.alias("_to"))
    coming = answered.where("_to.id IS NOT NULL AND _to.text IS NOT NULL").select(
        F.col("id").alias("reaction_id"), F.col("_to.id").alias("_author"), _digest("_to.text").alias("_digest"), F.col("_at").alias("reacted_at"),
        F.explode(hours).alias("_hour"), arrival("source_file", F.col("_at")).alias("_arrived"),
    ).withWatermark("_arrived", BEHIND)

    same = (F.col("author") == F.col("_author")) & (F.col("digest") == F.col("_digest")) & (F.col("hour") == F.col("_hour"))
    soon = F.expr(f"reacted_at >= posted_at AND reacted_at <= posted_at + INTERVAL {minutes} MINUTES AND tweet_id != reaction_id")
    in_reach = F.expr(f"_arrived >= arrived - {APART} AND _arrived <= arrived + {APART}")
    pairs = waiting.join(coming, same & soon & in_reach).select(
        "tweet_id", "reaction_id", ((F.unix_micros("reacted_at") - F.unix_micros("posted_at")) / F.lit(60e6)).alias("minutes")
    )
    writer = pairs.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    with state_on_disk(posts.sparkSession):
        return run_writer(writer, available_now)


def quick_reactions(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per post and reaction found so far; of differing copies the quickest."""
    return spark.read.parquet(out_path).groupBy("tweet_id", "reaction_id").agg(F.min("minutes").alias("minutes"))
