"""As-of join: the latest event at or before each row's time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
ROWS_PER_PART = 2_000_000
# Rows without a time are spread over this many parts.
UNTIMED_PARTS = 4096


def latest_before(
    rows: DataFrame, at: Column, events: DataFrame, event_at: Column, bucket: int = DAY_MICROS, part_rows: int = ROWS_PER_PART
) -> DataFrame:
    """Add ``event``, the struct of the latest row of ``events`` whose time is not
    after that of the row, or null.

    ``at`` and ``event_at`` are whole numbers of one unit, such as microseconds.
    Of events at one time the greatest counts.  Rows without a time get no event.

    Rows and events are sorted together within buckets of time, and the last event
    before a bucket is handed to it, so no row meets more than its bucket's events.
    A crowded bucket is dealt into parts of about ``part_rows`` rows, each with all
    of its events."""
    event = F.struct(*[F.col(c) for c in events.columns]).alias("event")
    timed = events.select(event_at.alias("_at"), event).where(F.col("_at").isNotNull())
    timed = timed.groupBy("_at").agg(F.max("event").alias("event")).withColumn("_bucket", F.floor(F.col("_at") / bucket))
    posed = rows.select(F.struct("*").alias("_row"), at.cast("long").alias("_at")).withColumn("_bucket", F.floor(F.col("_at") / bucket))

    # one row per bucket of time: its number of parts, and the last event before it
    sizes = posed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    lasts = timed.groupBy("_bucket").agg(F.max_by("event", "_at").alias("_last"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        sizes.where(F.col("_bucket").isNotNull())
        .join(lasts, "_bucket", "full")
        .withColumn("event", F.last("_last", ignorenulls=True).over(earlier))
        .where(F.col("_n").isNotNull())
        .select("_bucket", F.ceil(F.col("_n") / part_rows).cast("int").alias("_parts"), "event")
    )
    parts = buckets.select("_bucket", "_parts")
    every_part = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")
    handed = buckets.where(F.col("event").isNotNull()).select("_bucket", every_part, F.lit(None).cast("long").alias("_at"), "event")
    within = timed.join(parts, "_bucket").select("_bucket", every_part, "_at", "event")
    dealt = posed.join(parts, "_bucket", "left").select(
        "_bucket", F.pmod(F.xxhash64("_row"), F.coalesce("_parts", F.lit(UNTIMED_PARTS))).cast("int").alias("_part"), "_at", "_row"
    )
    both = dealt.unionByName(handed.unionByName(within), allowMissingColumns=True)
    # the event handed over has no time and comes first; an event comes before the rows of its time
    order = [F.asc_nulls_first("_at"), F.col("_row").isNotNull()]
    until = Window.partitionBy("_bucket", "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("event", F.last("event", ignorenulls=True).over(until)).where(F.col("_row").isNotNull())
    return found.select("_row.*", "event")
